"""What a streaming job keeps from one micro-batch to the next, as tables.

A table has two halves that take turns: a micro-batch replaces one and reads the
other, which the micro-batch before it wrote. So a batch that runs again after a stop
finds what it found at first, and the tables never hold more than two batches' state,
however long the job runs. Rows are spread over tasks like those of any table, so no
single key's state has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pulseboard.sources.tables import overwrite_table

#: Every 64-bit number lies between these.
LEAST, MOST = -(2**63), 2**63 - 1


def bigint(number: int) -> F.Column:
    """A literal, moved into the 64-bit range where it lies outside."""
    return F.lit(min(max(number, LEAST), MOST)).cast("long")


class BatchState:
    """The tables under ``folder``, as micro-batch ``batch_id`` sees them."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id

    def _half(self, table: str, schema, batch_id: int) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        return rows.where((F.col("half") == batch_id % 2) & (F.col("batch") == batch_id)).drop("half", "batch")

    def keep(self, table: str, rows: DataFrame, split: list[str] | None = None) -> DataFrame:
        """Store rows for the next micro-batch, in a folder for each value of ``split``; returns them as stored."""
        marked = rows.withColumns({"batch": F.lit(self.batch_id).cast("long"), "half": F.lit(self.batch_id % 2)})
        overwrite_table(marked, f"{self.folder}/{table}", ["half", *(split or [])])
        return self._half(table, marked.schema, self.batch_id)

    def earlier(self, table: str, like: DataFrame) -> DataFrame:
        """What the micro-batch before this one stored; ``like`` has the same columns."""
        marked = like.withColumns({"batch": F.lit(0).cast("long"), "half": F.lit(0)})
        try:
            return self._half(table, marked.schema, self.batch_id - 1)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return like.where(F.lit(False))

    def largest_time(self) -> int | None:
        """The largest event time of all micro-batches before this one, null if there was none."""
        return self.earlier("marks", self.spark.createDataFrame([], "max_t long")).agg(F.max("max_t")).first()[0]

    def keep_largest_time(self, seconds: int | None) -> None:
        self.keep("marks", self.spark.createDataFrame([(seconds,)], "max_t long"))
