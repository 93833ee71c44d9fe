"""Hot items: every 5 minutes, the 3 most viewed items of the past hour.

Page views are behaviour rows whose behavior is exactly ``pv``. Each counts
in the 12 one-hour windows (sliding by 5 minutes) that contain it. Per
window end the items are ranked by view count, ties by item id, and the
first 3 are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.text import item_report
from pulseboard.operators.heavy import approx_top_n
from pulseboard.operators.sliding import sliding_window_counts, top_n_per_window, with_window_end
from pulseboard.plans.ingest import BEHAVIOR_ACCEPTED, BEHAVIOR_PARSE_SQL
from pulseboard.plans.merges import merge_rankings
from pulseboard.sources.formats import is_page_view, parse_behavior, rejected_lines
from pulseboard.sources.tables import new_run_dir, overwrite_table, read_table

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 300
TOP_N = 3

RANKING_COLUMNS = ["window_end", "rank", "item_id", "view_count"]


def select_page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly ``pv``; everything else is dropped."""
    return behavior.where(is_page_view(F.col("behavior")))


def item_counts(views: DataFrame, seconds: str = "ts") -> DataFrame:
    """(window_end_s, item_id, view_count) for page views with epoch-second times."""
    timed = views.where(F.col(seconds).isNotNull()).select("item_id", seconds)
    return sliding_window_counts(
        timed, "item_id", seconds, WINDOW_SECONDS, SLIDE_SECONDS, count_name="view_count"
    )


def rank_items(views: DataFrame, seconds: str = "ts", n: int = TOP_N) -> DataFrame:
    """Top-``n`` items per window end: ``window_end, rank, item_id, view_count``."""
    ranked = top_n_per_window(item_counts(views, seconds), "item_id", "view_count", n)
    return with_window_end(ranked).select(*RANKING_COLUMNS)


def window_date(df: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date of ``window_end`` (session zone ignored)."""
    days = F.expr("(unix_seconds(window_end) - pmod(unix_seconds(window_end), 86400)) div 86400")
    return df.withColumn("window_date", F.date_from_unix_date(days.cast("int")))


# ---------------------------------------------------------------- queries


def page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed behaviour rows that are page views, unchanged."""
    return select_page_views(read_table(spark, source_dir, "user_behavior"))


def item_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views per item and window end."""
    views = page_views(spark, source_dir)
    return with_window_end(item_counts(views)).select("window_end", "item_id", "view_count")


def hot_items_topn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 3 items per 5-minute step over the preceding hour."""
    return rank_items(page_views(spark, source_dir))


def hot_items_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item report text block of every ranked window."""
    return item_report(hot_items_topn(spark, source_dir))


def write_item_rankings(rankings: DataFrame, path: str) -> None:
    """Write rankings partitioned by UTC window date; reruns replace those dates."""
    overwrite_table(window_date(rankings), path, partition_by=["window_date"])


def read_item_rankings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RANKING_COLUMNS)


def hot_items_table_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rankings table twice (a rerun) and read it back."""
    path = new_run_dir(spark, "hot_items_table") + "/rankings"
    rankings = hot_items_topn(spark, source_dir)
    write_item_rankings(rankings, path)
    write_item_rankings(rankings, path)
    return read_item_rankings(spark, path)


def backfill_from_lines(lines: DataFrame, rankings_path: str, quarantine_path: str) -> None:
    """Parse raw behaviour lines, quarantine rejects and overwrite the rankings table."""
    parsed = parse_behavior(lines).persist()
    try:
        overwrite_table(rejected_lines(parsed, ["file_name", "line_no"]), quarantine_path)
        views = select_page_views(parsed.where(F.col("accepted")))
        overwrite_table(rank_items(views, "ts"), rankings_path)
    finally:
        parsed.unpersist()


def hot_items_file_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the rankings from all raw behaviour files, replacing earlier output."""
    run = new_run_dir(spark, "hot_items_backfill")
    lines = read_table(spark, source_dir, "behavior_files")
    backfill_from_lines(lines, f"{run}/rankings", f"{run}/rejects")
    return spark.read.parquet(f"{run}/rankings").select(*RANKING_COLUMNS)


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL (DuckDB dialect) forms of the queries above, written the direct
# way: every view is copied to each of its 12 windows. Tests compare with them.

PAGE_VIEWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

_ITEM_COUNTS = """
SELECT (((ts - ((ts % 300) + 300) % 300) // 300) + i) * 300 AS end_s, item_id,
  count(*) AS view_count
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ALL
"""

ITEM_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, view_count
FROM ({_ITEM_COUNTS})
"""

_ITEM_RANKS = f"""
SELECT end_s, CAST(row_number() OVER (PARTITION BY end_s
    ORDER BY view_count DESC, item_id) AS INTEGER) AS rank, item_id, view_count
FROM ({_ITEM_COUNTS}) QUALIFY rank <= 3
"""

HOT_ITEMS_TOPN_SQL = f"""
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, view_count
FROM ({_ITEM_RANKS})
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT make_timestamp(end_s * 1000000) AS window_end,
  repeat('=', 35) || chr(10) || '时间：  '
  || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No' || rank || '商品:' || item_id || '浏览量:' || view_count || chr(10), ''
                ORDER BY rank)
  || repeat('=', 24) || chr(10) AS report
FROM ({_ITEM_RANKS}) GROUP BY end_s
"""


def top_items_sql(parsed_lines: str) -> str:
    """SQL of the ranking over parsed behaviour lines."""
    return f"""
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, view_count
FROM (
  SELECT end_s, CAST(row_number() OVER (PARTITION BY end_s
      ORDER BY view_count DESC, item_id) AS INTEGER) AS rank, item_id, view_count
  FROM (
    SELECT (((ts - ((ts % 300) + 300) % 300) // 300) + i) * 300 AS end_s, item_id,
      count(*) AS view_count
    FROM ({parsed_lines}), range(1, 13) AS r(i)
    WHERE {BEHAVIOR_ACCEPTED} AND behavior = 'pv'
    GROUP BY ALL
  ) QUALIFY rank <= 3
)
"""


HOT_ITEMS_FILE_BACKFILL_SQL = top_items_sql(BEHAVIOR_PARSE_SQL)


def merge_behavior_lines(spark: SparkSession, store: str, lines: DataFrame, batch: str) -> None:
    """Merge newly arrived raw behaviour lines into the ranking store at ``store``."""
    parsed = parse_behavior(lines)
    views = select_page_views(parsed.where(F.col("accepted"))).select("item_id", F.col("ts").alias("t"))
    merge_rankings(spark, store, views, batch, "item_id", "view_count",
                   WINDOW_SECONDS, SLIDE_SECONDS, TOP_N)


def approx_hot_items_topn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 3 items per window by bounded-error counts (error at most 0.1% of the window)."""
    views = page_views(spark, source_dir).where(F.col("ts").isNotNull()).select("item_id", "ts")
    ranked = approx_top_n(views, "item_id", "ts", WINDOW_SECONDS, SLIDE_SECONDS, TOP_N)
    return with_window_end(ranked).select("window_end", "rank", "item_id", "est_count")
