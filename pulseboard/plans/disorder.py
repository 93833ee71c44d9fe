"""How much event-time disorder each raw feed has, to choose a stream's allowed lateness.

An event's delay is how far it lies behind the largest event time that came before
it in its sequence: its file, or the whole login feed. A stream that waits that many
seconds still counts the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators.lateness import max_before
from pulseboard.plans.ingest import (
    ACCESS_ACCEPTED, ACCESS_PARSE_SQL, BEHAVIOR_ACCEPTED, BEHAVIOR_PARSE_SQL, LOGIN_INGEST_SQL,
    access_parsed, behavior_parsed, login_parsed)
from pulseboard.plans.hot_items import select_page_views


def event_delays(events: DataFrame, feed: str, seconds: Column, file_col: str | None = None) -> DataFrame:
    """``feed, delay, events``: how many events of a feed have each delay, in whole seconds."""
    files = [file_col] if file_col else []
    timed = events.select(*files, "line_no", seconds.alias("_t"))
    seen = max_before(timed, files, "line_no", "_t", "_seen", dense_positions=bool(files))
    # Decimals, since the difference of two extreme times does not fit a bigint.
    behind = F.col("_seen").cast("decimal(20,0)") - F.col("_t").cast("decimal(20,0)")
    delay = F.coalesce(F.greatest(behind, F.lit(0)), F.lit(0)).cast("decimal(20,0)")
    return seen.groupBy(F.lit(feed).alias("feed"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("events"))


def delay_report(delays: DataFrame) -> DataFrame:
    """Per feed, the smallest delays that cover 99%, 99.9% and all of its events, exactly.

    Only the number of events at each delay is put in order, never the events.
    """
    feed = Window.partitionBy("feed")
    upto = feed.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = delays.withColumn("_upto", F.sum("events").over(upto)).withColumn("_all", F.sum("events").over(feed))

    def covering(per_mille: int) -> Column:
        return F.min(F.when(F.col("_upto") * 1000 >= F.col("_all") * per_mille, F.col("delay")))

    return covered.groupBy("feed").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("delay") > 0, F.col("events")).otherwise(0)).alias("late_events"),
        covering(990).alias("delay_99"),
        covering(999).alias("delay_999"),
        F.max("delay").alias("delay_all"),
    )


def feed_disorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disorder of the behaviour files (page views), the access log files and the login feed."""
    views = select_page_views(behavior_parsed(spark, source_dir).where("accepted"))
    requests = access_parsed(spark, source_dir).where("accepted")
    logins = login_parsed(spark, source_dir).where("accepted")
    return delay_report(
        event_delays(views, "behavior", F.col("ts"), "file_name")
        .unionByName(event_delays(requests, "access_log", F.unix_seconds("event_time"), "log_file"))
        .unionByName(event_delays(logins, "login", F.col("event_time"))))


# Plain SQL (DuckDB dialect): every event's delay, sorted per feed.
FEED_DISORDER_SQL = f"""
WITH e AS (
  SELECT 'behavior' AS feed, file_name AS f, line_no, CAST(ts AS HUGEINT) AS t
  FROM ({BEHAVIOR_PARSE_SQL}) WHERE {BEHAVIOR_ACCEPTED} AND behavior = 'pv'
  UNION ALL
  SELECT 'access_log', log_file, line_no, CAST(epoch(event_time) AS HUGEINT) FROM ({ACCESS_PARSE_SQL}) WHERE {ACCESS_ACCEPTED}
  UNION ALL
  SELECT 'login', '', line_no, CAST(event_time AS HUGEINT) FROM ({LOGIN_INGEST_SQL})
), d AS (
  SELECT feed, greatest(0, coalesce(max(t) OVER (PARTITION BY feed, f ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0)) AS delay FROM e
), r AS (
  SELECT feed, delay, row_number() OVER (PARTITION BY feed ORDER BY delay) AS i, count(*) OVER (PARTITION BY feed) AS n FROM d
)
SELECT feed, count(*) AS events, count(*) FILTER (delay > 0) AS late_events,
  CAST(min(delay) FILTER (i * 1000 >= n * 990) AS DECIMAL(20,0)) AS delay_99,
  CAST(min(delay) FILTER (i * 1000 >= n * 999) AS DECIMAL(20,0)) AS delay_999,
  CAST(max(delay) AS DECIMAL(20,0)) AS delay_all
FROM r GROUP BY feed
"""
