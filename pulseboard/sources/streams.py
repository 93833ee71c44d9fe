"""Streaming sources: landed record folders and message topics.

Raw lines arrive as files of records (``line`` plus the columns that place
it: file and line number, or feed sequence); each new file is read once and
offsets live in the query's checkpoint. The schema is always given, never
inferred, so a stream starts with a fixed layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_LINES_SCHEMA = "file_name string, line_no bigint, line string"
ACCESS_LINES_SCHEMA = "log_file string, line_no bigint, line string"
LOGIN_LINES_SCHEMA = "line_no bigint, received_at timestamp, line string"
BEHAVIOR_SCHEMA = (
    "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"
)
LOGIN_EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, ip string, event_type string, event_time bigint"
)


def record_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New parquet files under ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def topic_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """A message topic's records as text lines: ``line``, ``topic``, ``partition``, ``offset``.

    Starts at the latest offsets on the first run; afterwards the query's
    checkpoint carries the offsets across restarts. Needs the Kafka
    connector on the cluster's class path.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr(
        "CAST(value AS STRING) AS line", "topic", "partition", "offset", "timestamp"
    )
