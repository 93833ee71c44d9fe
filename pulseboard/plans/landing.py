"""Land the raw feeds as typed tables by day, next to their quarantines.

Each feed (behaviour dumps, access logs, logins) becomes two tables under one
folder: ``{feed}/typed``, split by the UTC date of the event time, and
``{feed}/quarantine`` with the lines the parse did not accept. A run replaces
both, so it can be repeated at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.sliding import floor_div
from pulseboard.plans import ingest
from pulseboard.sources.formats import ACCESS_TYPED, BEHAVIOR_TYPED, LOGIN_TYPED, rejected_lines, typed
from pulseboard.sources.tables import new_run_dir

# Epoch seconds of the first and last second of the years 1 to 9999.
FIRST_DATED_SECOND = -62135596800
LAST_DATED_SECOND = 253402300799


def utc_date(seconds: str) -> Column:
    """UTC date of an epoch-second expression; null outside the years 1 to 9999."""
    dated = F.expr(seconds).between(FIRST_DATED_SECOND, LAST_DATED_SECOND)
    return F.when(dated, F.date_from_unix_date(floor_div(seconds, 86400).cast("int")))


def replace_table(rows: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the whole table at ``path`` and return it as stored, even if it has no rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def land_by_date(
    parsed: DataFrame, columns: list[str], position: list[str], seconds: str, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write one parsed feed to its typed table and quarantine; returns both as stored.

    Rows are gathered by date first, in parts of even size, so that a busy date
    is spread over tasks and late rows do not leave a small file for every task.
    """
    rows = typed(parsed, columns).withColumn("event_date", utc_date(seconds)).hint("rebalance", "event_date")
    return (
        replace_table(rows, f"{path}/typed", ["event_date"]),
        replace_table(rejected_lines(parsed, position), f"{path}/quarantine", []),
    )


def land_raw_feeds(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Land all three feeds under ``out_dir``; rows per feed, outcome and event date as stored."""
    feeds = {
        "behavior": (ingest.behavior_parsed, BEHAVIOR_TYPED, ingest.BEHAVIOR_POSITION, "unix_seconds(event_time)"),
        "access_log": (ingest.access_parsed, ACCESS_TYPED, ingest.ACCESS_POSITION, "unix_seconds(event_time)"),
        "login": (ingest.login_parsed, LOGIN_TYPED, ingest.LOGIN_POSITION, "event_time"),
    }
    held = None
    for feed, (parse, columns, position, seconds) in feeds.items():
        accepted, rejected = land_by_date(parse(spark, source_dir), columns, position, seconds, f"{out_dir}/{feed}")
        rejected = rejected.withColumn("event_date", F.lit(None).cast("date"))
        for outcome, table in (("accepted", accepted), ("rejected", rejected)):
            rows = table.select(F.lit(feed).alias("feed"), F.lit(outcome).alias("outcome"), "event_date")
            held = rows if held is None else held.unionByName(rows)
    return held.groupBy("feed", "outcome", "event_date").agg(F.count(F.lit(1)).alias("row_count"))


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw feeds in a fresh shared folder, run again over it, and report what it holds."""
    run = new_run_dir(spark, "raw-landing")
    land_raw_feeds(spark, source_dir, run)
    return land_raw_feeds(spark, source_dir, run)


# Plain SQL (DuckDB dialect) over the raw tables; tests compare with it.

_DATE = (
    f"CASE WHEN {{0}} BETWEEN {FIRST_DATED_SECOND} AND {LAST_DATED_SECOND} "
    "THEN CAST(make_timestamp({0} * 1000000) AS DATE) END"
)

RAW_LANDING_SQL = f"""
SELECT feed, outcome, event_date, count(*) AS row_count FROM (
  SELECT 'behavior' AS feed, 'accepted' AS outcome, {_DATE.format("ts")} AS event_date
  FROM ({ingest.BEHAVIOR_PARSE_SQL}) WHERE {ingest.BEHAVIOR_ACCEPTED}
  UNION ALL SELECT 'behavior', 'rejected', NULL FROM ({ingest.BEHAVIOR_REJECTS_SQL})
  UNION ALL SELECT 'access_log', 'accepted', CAST(event_time AS DATE) FROM ({ingest.ACCESS_LOG_INGEST_SQL})
  UNION ALL SELECT 'access_log', 'rejected', NULL FROM ({ingest.ACCESS_LOG_REJECTS_SQL})
  UNION ALL SELECT 'login', 'accepted', {_DATE.format("event_time")} FROM ({ingest.LOGIN_INGEST_SQL})
  UNION ALL SELECT 'login', 'rejected', NULL FROM ({ingest.LOGIN_REJECTS_SQL})
) GROUP BY ALL
"""
