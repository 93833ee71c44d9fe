"""Publishing raw lines as message-topic records.

A record is ``key`` and ``value`` (both text). Lines keep their exact text.
Records are arranged before the write so that one task sends each key's
records in sequence order; the topic's default partitioner then places
equal keys in one partition, which keeps their order. Servers and topic are
always arguments. Writing needs the Kafka connector on the class path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unkeyed_records(lines: DataFrame, order: list[str]) -> DataFrame:
    """Every line as one record with a null key.

    ``order`` starts with the file: files follow each other over the tasks,
    and one task sends all lines of a file in their order.
    """
    return lines.repartitionByRange(order[0]).sortWithinPartitions(*order).select(
        F.lit(None).cast("string").alias("key"), F.col("line").alias("value")
    )


def first_field(line: Column, separator: str = ",") -> Column:
    """Text before the first separator, or the whole line when there is none."""
    return F.substring_index(line, separator, 1)


def keyed_records(lines: DataFrame, key: Column, order: list[str]) -> DataFrame:
    """Records keyed by ``key``; each key's records sit in one task, in ``order``."""
    keyed = lines.withColumn("key", key)
    return keyed.repartition("key").sortWithinPartitions("key", *order).select(
        "key", F.col("line").alias("value")
    )


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` records to ``topic`` on the brokers at ``servers``."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
