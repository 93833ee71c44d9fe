"""Login failure detection: burst, anchored and consecutive rules.

A failure is an event whose type is exactly ``fail``; every other event,
null type included, is a non-failure but still an event of its account.
Each account's events are ordered by (event time, event id); ip plays no
part. The three rules give different answers on the same events:

* burst (2 s): failures grouped by the deadline that would flush them;
* anchored (2 s): each failure paired with its episode's first failure;
* consecutive (20 s): two adjacent events that both fail.

Daily alert counts per rule and account let the detectors be watched over
time, e.g. to spot an account whose alerts jump from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.text import (
    ANCHORED_MESSAGE,
    BURST_MESSAGE,
    CONSECUTIVE_MESSAGE,
    alert_line,
)
from pulseboard.operators.lateness import max_before
from pulseboard.operators.sliding import floor_div
from pulseboard.operators.sequences import anchored_pairs, bursts, consecutive_pairs
from pulseboard.plans.ingest import LOGIN_INGEST_SQL
from pulseboard.sources.formats import is_failure
from pulseboard.sources.tables import append_table, new_run_dir, read_table

BURST_GAP = 2
ANCHOR_GAP = 2
CONSECUTIVE_WITHIN = 20
DISORDER_SECONDS = 1


def flagged(events: DataFrame) -> DataFrame:
    return events.withColumn("is_fail", is_failure(F.col("event_type")))


def fail_bursts(events: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """``user_id, first_time, last_time, fail_count`` per burst of 2 or more."""
    return bursts(flagged(events), "user_id", "event_time", "is_fail", gap=gap)


def fail_anchored(events: DataFrame, seq: str = "event_id", gap: int = ANCHOR_GAP) -> DataFrame:
    """``user_id, <seq>, first_time, last_time`` per failure paired with its anchor."""
    return anchored_pairs(flagged(events), "user_id", "event_time", seq, "is_fail", gap=gap)


def fail_consecutive(
    events: DataFrame, seq: str = "event_id", within: int = CONSECUTIVE_WITHIN
) -> DataFrame:
    """``user_id, first_<seq>, <seq>, first_time, last_time`` per adjacent failure pair."""
    return consecutive_pairs(flagged(events), "user_id", "event_time", seq, "is_fail", within)


def alert_lines(events: DataFrame) -> DataFrame:
    """``detector, user_id, line`` for the alerts of all three detectors."""
    burst = fail_bursts(events).select(
        F.lit("burst").alias("detector"), "user_id",
        alert_line(F.col("first_time"), F.col("last_time"), BURST_MESSAGE).alias("line"),
    )
    anchored = fail_anchored(events).select(
        F.lit("anchored").alias("detector"), "user_id",
        alert_line(F.col("first_time"), F.col("last_time"), ANCHORED_MESSAGE).alias("line"),
    )
    consecutive = fail_consecutive(events).select(
        F.lit("consecutive").alias("detector"), "user_id",
        alert_line(F.col("first_time"), F.col("last_time"), CONSECUTIVE_MESSAGE).alias("line"),
    )
    return burst.unionByName(anchored).unionByName(consecutive)


def alert_daily_counts(events: DataFrame) -> DataFrame:
    """``detector, user_id, alert_date, alert_count``: alerts per rule, account and UTC day.

    An alert is dated by the failure that fires it (``last_time``). The count
    is combined map-side before the shuffle, so an account holding a large
    share of the alerts moves one row per map task and day, not one per alert.
    """
    fired = (
        fail_bursts(events).select(F.lit("burst").alias("detector"), "user_id", "last_time")
        .unionByName(fail_anchored(events).select(
            F.lit("anchored").alias("detector"), "user_id", "last_time"))
        .unionByName(fail_consecutive(events).select(
            F.lit("consecutive").alias("detector"), "user_id", "last_time"))
    )
    day = F.date_from_unix_date(floor_div("last_time", 86400).try_cast("int"))
    return (
        fired.select("detector", "user_id", day.alias("alert_date"))
        .groupBy("detector", "user_id", "alert_date")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )


def with_alert_line(alerts: DataFrame, message: str) -> DataFrame:
    """Add ``line`` = ``{first_time},{last_time},{message}``."""
    return alerts.withColumn("line", alert_line(F.col("first_time"), F.col("last_time"), message))


def run_alert_job(alerts: DataFrame, sink_path: str) -> None:
    """Append alert rows to the append-only table at ``sink_path``."""
    append_table(alerts, sink_path)


def late_events(events: DataFrame, delay: int = DISORDER_SECONDS) -> DataFrame:
    """Events a watermark of ``max seen - delay`` would drop, in event id order."""
    seen = max_before(events, [], "event_id", "event_time", "_seen")
    return seen.where(F.col("event_time") < F.col("_seen") - delay).select(
        "event_id", "user_id", "event_time", (F.col("_seen") - delay).alias("watermark")
    )


# ---------------------------------------------------------------- queries


def login_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "login_events")


def login_fail_burst(spark: SparkSession, source_dir: str) -> DataFrame:
    return fail_bursts(login_events(spark, source_dir))


def login_fail_anchored(spark: SparkSession, source_dir: str) -> DataFrame:
    return fail_anchored(login_events(spark, source_dir))


def login_fail_consecutive(spark: SparkSession, source_dir: str) -> DataFrame:
    return fail_consecutive(login_events(spark, source_dir))


def login_alert_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_lines(login_events(spark, source_dir))


def login_alert_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_daily_counts(login_events(spark, source_dir))


def late_login_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_events(login_events(spark, source_dir))


def login_burst_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Burst alerts with their text line, appended to an alert table and read back."""
    path = new_run_dir(spark, "login_burst_job") + "/alerts"
    run_alert_job(with_alert_line(login_fail_burst(spark, source_dir), BURST_MESSAGE), path)
    return spark.read.parquet(path).select(
        "user_id", "first_time", "last_time", "fail_count", "line")


def login_anchored_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchored alerts with their text line, appended to an alert table and read back."""
    path = new_run_dir(spark, "login_anchored_job") + "/alerts"
    run_alert_job(with_alert_line(login_fail_anchored(spark, source_dir), ANCHORED_MESSAGE), path)
    return spark.read.parquet(path).select("user_id", "event_id", "first_time", "last_time", "line")


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL (DuckDB dialect) forms of the detectors, each over one account's
# whole ordered history; the anchored rule is a recursive walk over row
# numbers. Tests compare the chunked Spark detectors with them.

_FLAGGED = """
SELECT event_id, user_id, event_time AS t, coalesce(event_type = 'fail', false) AS f
FROM login_events
"""

LOGIN_FAIL_BURST_SQL = f"""
SELECT user_id, min(t) AS first_time, max(t) AS last_time, count(*) AS fail_count
FROM (
  SELECT *, min(t) OVER (PARTITION BY user_id ORDER BY t
    RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) + 2 AS deadline
  FROM ({_FLAGGED})
) WHERE f GROUP BY user_id, deadline HAVING count(*) >= 2
"""

LOGIN_FAIL_CONSECUTIVE_SQL = f"""
SELECT user_id, prev_id AS first_event_id, event_id, prev_t AS first_time, t AS last_time
FROM (
  SELECT *, lag(f) OVER w AS prev_f, lag(t) OVER w AS prev_t, lag(event_id) OVER w AS prev_id
  FROM ({_FLAGGED})
  WINDOW w AS (PARTITION BY user_id ORDER BY t, event_id)
) WHERE f AND prev_f AND t - prev_t < 20
"""

LOGIN_FAIL_ANCHORED_SQL = f"""
WITH RECURSIVE e AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS rn
  FROM ({_FLAGGED})
), walk(user_id, rn, event_id, t, anchor, emit) AS (
  SELECT user_id, rn, event_id, t, CASE WHEN f THEN t END, false FROM e WHERE rn = 1
  UNION ALL
  SELECT e.user_id, e.rn, e.event_id, e.t,
    CASE WHEN NOT e.f THEN NULL
         WHEN w.anchor IS NULL OR e.t > w.anchor + 2 THEN e.t
         ELSE w.anchor END,
    e.f AND w.anchor IS NOT NULL AND e.t <= w.anchor + 2
  FROM walk w JOIN e ON e.user_id = w.user_id AND e.rn = w.rn + 1
)
SELECT user_id, event_id, anchor AS first_time, t AS last_time FROM walk WHERE emit
"""

LOGIN_ALERT_LINES_SQL = f"""
SELECT 'burst' AS detector, user_id, first_time || ',' || last_time || ',连续失败两次' AS line
FROM ({LOGIN_FAIL_BURST_SQL})
UNION ALL
SELECT 'anchored', user_id, first_time || ',' || last_time || ',连续两次登录失败'
FROM ({LOGIN_FAIL_ANCHORED_SQL})
UNION ALL
SELECT 'consecutive', user_id, first_time || ',' || last_time || ',连续失败两次'
FROM ({LOGIN_FAIL_CONSECUTIVE_SQL})
"""

LOGIN_ALERT_DAILY_COUNTS_SQL = f"""
SELECT detector, user_id,
  CAST(DATE '1970-01-01' + CAST(floor(last_time / 86400) AS INTEGER) AS DATE) AS alert_date,
  count(*) AS alert_count
FROM (
  SELECT 'burst' AS detector, user_id, last_time FROM ({LOGIN_FAIL_BURST_SQL})
  UNION ALL
  SELECT 'anchored', user_id, last_time FROM ({LOGIN_FAIL_ANCHORED_SQL})
  UNION ALL
  SELECT 'consecutive', user_id, last_time FROM ({LOGIN_FAIL_CONSECUTIVE_SQL})
)
GROUP BY ALL
"""

LOGIN_BURST_JOB_SQL = f"""
SELECT *, first_time || ',' || last_time || ',连续失败两次' AS line FROM ({LOGIN_FAIL_BURST_SQL})
"""

LOGIN_ANCHORED_JOB_SQL = f"""
SELECT *, first_time || ',' || last_time || ',连续两次登录失败' AS line
FROM ({LOGIN_FAIL_ANCHORED_SQL})
"""

LOGIN_CONSECUTIVE_JOB_SQL = f"""
SELECT user_id, prev_no AS first_line_no, line_no, prev_t AS first_time, t AS last_time,
  prev_t || ',' || t || ',连续失败两次' AS line
FROM (
  SELECT *, lag(f) OVER w AS prev_f, lag(t) OVER w AS prev_t, lag(line_no) OVER w AS prev_no
  FROM (SELECT line_no, user_id, event_time AS t, coalesce(event_type = 'fail', false) AS f
        FROM ({LOGIN_INGEST_SQL}))
  WINDOW w AS (PARTITION BY user_id ORDER BY t, line_no)
) WHERE f AND prev_f AND t - prev_t < 20
"""

LATE_LOGIN_EVENTS_SQL = """
SELECT event_id, user_id, event_time, w - 1 AS watermark
FROM (
  SELECT *, max(event_time) OVER (ORDER BY event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM login_events
) WHERE event_time < w - 1
"""
