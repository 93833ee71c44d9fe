"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.tables import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps survive lost executors.

    The files lie in a fresh folder under ``spark.checkpoint.dir``.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(written: DataFrame) -> DataFrame:
    """Add ``position``, by which the rows of a table that was read from files sort as they were written.

    Reading alone does not keep their order, since large files are read first.
    """
    name = F.col("_metadata.file_name")
    task, piece = (F.regexp_extract(name, p, 1).try_cast("int") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    return written.withColumn("position", F.struct(task.alias("task"), piece.alias("file"), F.col("_metadata.row_index").alias("row")))
