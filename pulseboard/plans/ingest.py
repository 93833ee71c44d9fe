"""Raw line ingest: typed tables, quarantines, per-file summaries and lateness.

Each raw format (behaviour CSV dumps, access logs, the login feed) is parsed
once by column expressions; accepted lines become typed rows, the others go
unchanged to a quarantine with their position. Every line lands in exactly
one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.parsing import has_instant
from pulseboard.operators.lateness import max_before
from pulseboard.sources.formats import (
    ACCESS_TYPED,
    BEHAVIOR_TYPED,
    LOGIN_TYPED,
    is_page_view,
    parse_access_log,
    parse_behavior,
    parse_login,
    rejected_lines,
    typed,
)
from pulseboard.sources.tables import new_run_dir, overwrite_table, read_table
from pulseboard.sources.topics import first_field, keyed_records, publish, unkeyed_records

BEHAVIOR_POSITION = ["file_name", "line_no"]
ACCESS_POSITION = ["log_file", "line_no"]
LOGIN_POSITION = ["line_no", "received_at"]

ITEM_WINDOWS = (3600, 300)
URL_WINDOWS = (600, 5)


def land(parsed: DataFrame, typed_cols: list[str], position: list[str],
         typed_path: str, quarantine_path: str) -> None:
    """Write one parse to the typed table and the quarantine.

    The input is parsed once for each table, which is cheaper than keeping all
    parsed lines between the two writes.
    """
    overwrite_table(typed(parsed, typed_cols), typed_path)
    overwrite_table(rejected_lines(parsed, position), quarantine_path)


def landed(parsed: DataFrame, typed_cols: list[str], position: list[str], job: str) -> DataFrame:
    """Land one parse in a fresh shared folder and return the typed table."""
    run = new_run_dir(parsed.sparkSession, job)
    land(parsed, typed_cols, position, f"{run}/typed", f"{run}/quarantine")
    return parsed.sparkSession.read.parquet(f"{run}/typed")


def file_summary(parsed: DataFrame, file_col: str, page_views: bool = False) -> DataFrame:
    """Per file: line count, accepted, rejected and the span of accepted times."""
    acc = F.col("accepted")
    aggs = [
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(acc, 1)).alias("accepted"),
        F.count(F.when(~acc, 1)).alias("rejected"),
    ]
    if page_views:
        aggs.append(F.count(F.when(acc & is_page_view(F.col("behavior")), 1)).alias("page_views"))
    aggs += [
        F.min(F.when(acc, F.col("event_time"))).alias("first_event_time"),
        F.max(F.when(acc, F.col("event_time"))).alias("last_event_time"),
    ]
    return parsed.groupBy(file_col).agg(*aggs)


def missed_windows(
    rows: DataFrame, file_col: str, t: str, size: int, slide: int
) -> DataFrame:
    """Rows whose windows a watermark of "largest earlier time in the file" had closed.

    ``t`` is epoch seconds. A row at ``t`` belongs to the windows ending at
    ``(floor(t / slide) + i) * slide``, ``i = 1 .. size / slide``; it misses
    those with end <= W, W being the largest earlier ``t`` in its file.
    """
    n = size // slide
    seen = max_before(rows, [file_col], "line_no", t, "_w", dense_positions=True)
    first_end = F.expr(f"(({t}) - pmod({t}, {slide})) div {slide} + 1")
    last_closed = F.expr(f"(_w - pmod(_w, {slide})) div {slide}")
    missed = F.least(F.lit(n), F.greatest(F.lit(0), last_closed - first_end + 1))
    return seen.withColumn("missed_windows", missed.cast("int")).where(
        F.col("missed_windows") > 0
    )


# ---------------------------------------------------------------- queries


def behavior_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_behavior(read_table(spark, source_dir, "behavior_files"))


def access_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, source_dir, "access_log_lines"))


def login_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_login(read_table(spark, source_dir, "login_lines"))


def behavior_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed(behavior_parsed(spark, source_dir), BEHAVIOR_TYPED, BEHAVIOR_POSITION, "behavior-ingest")


def behavior_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_lines(behavior_parsed(spark, source_dir), BEHAVIOR_POSITION)


def access_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed(access_parsed(spark, source_dir), ACCESS_TYPED, ACCESS_POSITION, "access-log-ingest")


def access_log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_lines(access_parsed(spark, source_dir), ACCESS_POSITION)


def login_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed(login_parsed(spark, source_dir), LOGIN_TYPED, LOGIN_POSITION, "login-ingest")


def login_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_lines(login_parsed(spark, source_dir), LOGIN_POSITION)


def untimed_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted page-view lines at times that no timestamp can hold, with their position.

    No window can end near such a time, so the rankings leave these lines out.
    """
    parsed = behavior_parsed(spark, source_dir)
    views = parsed.where(F.col("accepted") & is_page_view(F.col("behavior")))
    return views.where(~has_instant(F.col("ts"))).select(*BEHAVIOR_POSITION, "item_id", "ts", "line")


def behavior_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_summary(behavior_parsed(spark, source_dir), "file_name", page_views=True)


def access_log_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_summary(access_parsed(spark, source_dir), "log_file")


def late_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page-view lines a per-file stream without lateness would drop from closed windows."""
    parsed = behavior_parsed(spark, source_dir)
    views = parsed.where(
        F.col("accepted") & is_page_view(F.col("behavior")) & has_instant(F.col("ts"))
    ).select("file_name", "line_no", "event_time", F.col("ts").alias("t"))
    late = missed_windows(views, "file_name", "t", *ITEM_WINDOWS)
    return late.select(
        "file_name", "line_no", "event_time",
        F.timestamp_seconds(F.col("_w")).alias("watermark"), "missed_windows",
    )


def late_access_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests a per-file hot-URL stream (1 ms disorder) would drop from closed windows."""
    reqs = typed(access_parsed(spark, source_dir), ACCESS_TYPED).select(
        "log_file", "line_no", "event_time", F.unix_seconds("event_time").alias("t")
    )
    late = missed_windows(reqs, "log_file", "t", *URL_WINDOWS)
    return late.select(
        "log_file", "line_no", "event_time",
        F.timestamp_seconds(F.col("_w")).alias("watermark"), "missed_windows",
    )


# ---------------------------------------------------------------- reference SQL
#
# The same parse rules written in plain SQL (DuckDB dialect) over the raw
# tables; tests compare the queries above with them.

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_LONG = r"CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"
_INT = r"CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"

BEHAVIOR_PARSE_SQL = f"""
SELECT file_name, line_no, line, n,
  {_LONG.format('f0')} AS user_id, {_LONG.format('f1')} AS item_id,
  {_INT.format('f2')} AS category_id, f3 AS behavior, {_LONG.format('f4')} AS ts
FROM (
  SELECT file_name, line_no, line, len(parts) AS n,
    {_TRIM.format('parts[1]')} AS f0, {_TRIM.format('parts[2]')} AS f1,
    {_TRIM.format('parts[3]')} AS f2, {_TRIM.format('parts[4]')} AS f3,
    {_TRIM.format('parts[5]')} AS f4
  FROM (SELECT *, string_split(rtrim(line, ','), ',') AS parts FROM behavior_files)
)
"""

BEHAVIOR_ACCEPTED = (
    "n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL "
    "AND category_id IS NOT NULL AND ts IS NOT NULL"
)

BEHAVIOR_INGEST_SQL = f"""
SELECT file_name, line_no, user_id, item_id, category_id, behavior,
  make_timestamp(ts * 1000000) AS event_time
FROM ({BEHAVIOR_PARSE_SQL}) WHERE {BEHAVIOR_ACCEPTED}
"""

BEHAVIOR_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM ({BEHAVIOR_PARSE_SQL})
WHERE NOT coalesce({BEHAVIOR_ACCEPTED}, false)
"""

ACCESS_PARSE_SQL = f"""
SELECT log_file, line_no, line, n, ip, user_id, method, url,
  CASE WHEN regexp_full_match(f3, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(f3, '%d/%m/%Y:%H:%M:%S') END AS event_time
FROM (
  SELECT log_file, line_no, line, len(parts) AS n,
    {_TRIM.format('parts[1]')} AS ip, {_TRIM.format('parts[2]')} AS user_id,
    parts[4] AS f3, {_TRIM.format('parts[6]')} AS method, {_TRIM.format('parts[7]')} AS url
  FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS parts FROM access_log_lines)
)
"""

ACCESS_ACCEPTED = "n >= 7 AND length(url) > 0 AND event_time IS NOT NULL"

ACCESS_LOG_INGEST_SQL = f"""
SELECT log_file, line_no, ip, user_id, event_time, method, url
FROM ({ACCESS_PARSE_SQL}) WHERE {ACCESS_ACCEPTED}
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT log_file, line_no, line FROM ({ACCESS_PARSE_SQL})
WHERE NOT coalesce({ACCESS_ACCEPTED}, false)
"""

LOGIN_PARSE_SQL = f"""
SELECT line_no, received_at, line, len(parts) AS n,
  {_LONG.format('parts[1]')} AS user_id, parts[2] AS ip, parts[3] AS event_type,
  {_LONG.format('parts[4]')} AS event_time
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS parts FROM login_lines)
"""

LOGIN_ACCEPTED = "n >= 4 AND user_id IS NOT NULL AND event_time IS NOT NULL"

LOGIN_INGEST_SQL = f"""
SELECT line_no, received_at, user_id, ip, event_type, event_time
FROM ({LOGIN_PARSE_SQL}) WHERE {LOGIN_ACCEPTED}
"""

LOGIN_REJECTS_SQL = f"""
SELECT line_no, received_at, line FROM ({LOGIN_PARSE_SQL})
WHERE NOT coalesce({LOGIN_ACCEPTED}, false)
"""

BEHAVIOR_FILE_VALIDATION_SQL = f"""
SELECT file_name, count(*) AS line_count,
  count(*) FILTER (WHERE coalesce({BEHAVIOR_ACCEPTED}, false)) AS accepted,
  count(*) FILTER (WHERE NOT coalesce({BEHAVIOR_ACCEPTED}, false)) AS rejected,
  count(*) FILTER (WHERE coalesce({BEHAVIOR_ACCEPTED}, false) AND behavior = 'pv') AS page_views,
  min(make_timestamp(ts * 1000000)) FILTER (WHERE coalesce({BEHAVIOR_ACCEPTED}, false))
    AS first_event_time,
  max(make_timestamp(ts * 1000000)) FILTER (WHERE coalesce({BEHAVIOR_ACCEPTED}, false))
    AS last_event_time
FROM ({BEHAVIOR_PARSE_SQL}) GROUP BY file_name
"""

ACCESS_LOG_FILE_VALIDATION_SQL = f"""
SELECT log_file, count(*) AS line_count,
  count(*) FILTER (WHERE coalesce({ACCESS_ACCEPTED}, false)) AS accepted,
  count(*) FILTER (WHERE NOT coalesce({ACCESS_ACCEPTED}, false)) AS rejected,
  min(event_time) FILTER (WHERE coalesce({ACCESS_ACCEPTED}, false)) AS first_event_time,
  max(event_time) FILTER (WHERE coalesce({ACCESS_ACCEPTED}, false)) AS last_event_time
FROM ({ACCESS_PARSE_SQL}) GROUP BY log_file
"""

LATE_PAGE_VIEWS_SQL = f"""
SELECT file_name, line_no, make_timestamp(ts * 1000000) AS event_time,
  make_timestamp(w * 1000000) AS watermark,
  CAST(least(12, greatest(0, (w - ((w % 300) + 300) % 300) // 300
    - (ts - ((ts % 300) + 300) % 300) // 300)) AS INTEGER) AS missed_windows
FROM (
  SELECT *, max(ts) OVER (PARTITION BY file_name ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM ({BEHAVIOR_PARSE_SQL}) WHERE {BEHAVIOR_ACCEPTED} AND behavior = 'pv'
) WHERE w IS NOT NULL
  AND (w - ((w % 300) + 300) % 300) // 300 - (ts - ((ts % 300) + 300) % 300) // 300 > 0
"""

LATE_ACCESS_LINES_SQL = f"""
SELECT log_file, line_no, event_time, make_timestamp(w * 1000000) AS watermark,
  CAST(least(120, greatest(0, (w - ((w % 5) + 5) % 5) // 5
    - (t - ((t % 5) + 5) % 5) // 5)) AS INTEGER) AS missed_windows
FROM (
  SELECT *, max(t) OVER (PARTITION BY log_file ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM (SELECT *, epoch(event_time)::BIGINT AS t FROM ({ACCESS_PARSE_SQL})
        WHERE {ACCESS_ACCEPTED})
) WHERE w IS NOT NULL
  AND (w - ((w % 5) + 5) % 5) // 5 - (t - ((t % 5) + 5) % 5) // 5 > 0
"""

LOGIN_INPUT_AUDIT_SQL = f"""
SELECT 'input' AS label, line_no, user_id, ip, event_type, event_time FROM ({LOGIN_INGEST_SQL})
"""


# ---------------------------------------------------------------- publishing


def behavior_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw behaviour lines as unkeyed topic records, file by file in line order."""
    return unkeyed_records(read_table(spark, source_dir, "behavior_files"),
                           ["file_name", "line_no"])


def login_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw login lines as records keyed by account text, each key in line order."""
    lines = read_table(spark, source_dir, "login_lines")
    return keyed_records(lines, first_field(F.col("line")), ["line_no"])


def publish_behavior_lines(spark: SparkSession, source_dir: str, servers: str, topic: str) -> None:
    publish(behavior_records(spark, source_dir), servers, topic)


def publish_login_lines(spark: SparkSession, source_dir: str, servers: str, topic: str) -> None:
    publish(login_records(spark, source_dir), servers, topic)

BEHAVIOR_RECORDS_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, line AS value FROM behavior_files"

LOGIN_RECORDS_SQL = "SELECT split_part(line, ',', 1) AS key, line AS value FROM login_lines"
