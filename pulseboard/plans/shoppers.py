"""What shoppers do on the site: visitors, visits that end in a purchase, next views, return visits.

All read typed behaviour events. Shoppers' histories are cut by time
before anything is ordered, since one account (a crawler, say) can hold a
large share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.parsing import MAX_EPOCH_SECONDS
from pulseboard.operators.cells import with_carry
from pulseboard.operators.sliding import floor_div
from pulseboard.plans.hot_items import select_page_views
from pulseboard.sources.tables import new_run_dir, overwrite_table, read_table

VISIT_GAP = 1800
VIEW_CELL = 10800
NEXT_ITEMS = 3

# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896


def period_start(number: Column, length: int) -> Column:
    """Start of the ``number``-th period since 1970, null where no timestamp can hold it."""
    most = MAX_EPOCH_SECONDS // length
    return F.when(number.between(-most, most), F.timestamp_seconds(number * length))


def visitors_by_period(views: DataFrame) -> DataFrame:
    """``level, period_start, page_views, visitors`` per hour, per day and overall.

    Views are first counted per shopper and hour; the three levels share that
    one shuffle of the table. Visitors are exact.
    """
    hours = (
        views.where(F.col("ts").isNotNull())
        .select("user_id", floor_div("ts", 3600).alias("_hour"))
        .groupBy("user_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    )

    def level(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), start.alias("period_start"))

    levels = F.array(
        level("hour", period_start(F.col("_hour"), 3600)),
        level("day", period_start(floor_div("_hour", 24), 86400)),
        level("total", F.lit(None).cast("timestamp")),
    )
    return (
        hours.select("user_id", "_n", F.inline(levels))
        .where(F.col("period_start").isNotNull() | (F.col("level") == "total"))
        .groupBy("level", "period_start", "user_id").agg(F.sum("_n").alias("_n"))
        .groupBy("level", "period_start")
        .agg(F.sum("_n").alias("page_views"), F.count("user_id").alias("visitors"))
    )


def visits(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """One row per visit: ``user_id, first_time, last_time, events, viewed, carted, bought``.

    An event ``gap`` seconds or more after the shopper's previous one starts a
    new visit. Events within one aligned stretch of ``gap`` seconds always
    belong together, so they are summed up first; only those sums are put in
    order per shopper. Repeated rows count once: in order they share a rank, so
    no set of a stretch's events or carts has to be held.
    """
    behavior, ts = F.col("behavior"), F.col("ts")
    stretch = Window.partitionBy("user_id", "_cell").orderBy("ts", "item_id", "category_id", "behavior")
    whole = stretch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = (
        events.where(ts.isNotNull())
        .select("user_id", floor_div("ts", gap).alias("_cell"), "item_id", "category_id", "behavior", "ts")
        .repartition("user_id", "_cell")
        .select(
            "user_id", "_cell", "behavior", "ts", F.dense_rank().over(stretch).alias("_nth"),
            F.min(F.when(behavior == "pv", ts)).over(whole).alias("_view"))
        .groupBy("user_id", "_cell")
        .agg(
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            F.max("_nth").cast("long").alias("_n"),
            F.min("_view").alias("_view"),
            F.min(F.when(behavior == "cart", ts)).alias("_any_cart"),
            F.min(F.when((behavior == "cart") & (ts >= F.col("_view")), ts)).alias("_cart_after_view"),
            F.max(F.when(behavior == "buy", ts)).alias("_buy"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("_cell")
    before = F.lag("_last").over(in_order)
    # Decimals, since the difference of two extreme times does not fit a bigint.
    starts = before.isNull() | (F.col("_first").cast("decimal(20,0)") - before.cast("decimal(20,0)") >= gap)
    numbered = stretches.withColumn("_starts", starts.cast("long")).withColumn(
        "_visit", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy("user_id", "_visit").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cart = F.when(F.col("_seen").isNotNull(), F.col("_any_cart")).otherwise(F.col("_cart_after_view"))
    return (
        numbered.withColumn("_seen", F.min("_view").over(earlier))
        .withColumn("_cart", cart)
        .groupBy("user_id", "_visit")
        .agg(
            F.min("_first").alias("first_time"),
            F.max("_last").alias("last_time"),
            F.sum("_n").alias("events"),
            (F.count("_view") > 0).alias("viewed"),
            (F.count("_cart") > 0).alias("carted"),
            F.coalesce(F.max("_buy") >= F.min("_cart"), F.lit(False)).alias("bought"),
        )
        .drop("_visit")
    )


def funnel_by_day(visit_rows: DataFrame) -> DataFrame:
    """Per UTC date on which visits start, how many viewed, then carted, then bought."""
    day = floor_div("first_time", 86400)
    date = F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))
    return visit_rows.groupBy(date.alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("carted").alias("carted"),
        F.count_if("bought").alias("bought"),
    )


def next_views(views: DataFrame, within: int = VISIT_GAP, n: int = NEXT_ITEMS) -> DataFrame:
    """The ``n`` items most often viewed right after each item: ``item_id, rank, next_item_id, step_count``.

    A view delivered twice sits beside its copy in the order, and two views of
    one item are no step, so copies change nothing.
    """
    timed = views.where(F.col("ts").isNotNull()).select("user_id", "item_id", "ts")
    cells = with_carry(timed, "ts", VIEW_CELL, within - 1)
    in_order = Window.partitionBy("user_id", "_cell").orderBy("ts", "item_id")
    steps = (
        cells.select(
            "_own", "ts", F.col("item_id").alias("next_item_id"),
            F.lag("item_id").over(in_order).alias("item_id"), F.lag("ts").over(in_order).alias("_before"))
        .where(F.col("_own") & (F.col("item_id") != F.col("next_item_id")) & (F.col("ts") - F.col("_before") < within))
        .groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("step_count"))
    )
    best = Window.partitionBy("item_id").orderBy(F.col("step_count").desc(), "next_item_id")
    return (
        steps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        .select("item_id", "rank", "next_item_id", "step_count")
    )


def retention(events: DataFrame) -> DataFrame:
    """How many shoppers of each first day came back on each later day.

    ``cohort_date, days_after, shoppers, cohort_shoppers``. Events at or before
    1970-01-01 00:00:00 (an unset clock) or after the year 9999, and events without
    a shopper, are left out. Events are reduced to days before a shopper's first
    day is looked up.
    """
    days = (
        events.where((F.col("ts") > 0) & (F.col("ts") < (LAST_DAY + 1) * 86400) & F.col("user_id").isNotNull())
        .select("user_id", floor_div("ts", 86400).cast("int").alias("_day")).distinct())
    first = F.min("_day").over(Window.partitionBy("user_id"))
    active = (
        days.withColumn("_first", first)
        .groupBy("_first", (F.col("_day") - F.col("_first")).alias("days_after"))
        .agg(F.count(F.lit(1)).alias("shoppers")))
    # Every shopper is active on their first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("shoppers"))).over(Window.partitionBy("_first"))
    return active.select(
        F.date_from_unix_date("_first").alias("cohort_date"), "days_after", "shoppers", size.alias("cohort_shoppers"))


# ---------------------------------------------------------------- queries


def unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views and unique visitors per hour, per day and overall."""
    return visitors_by_period(select_page_views(read_table(spark, source_dir, "user_behavior")))


def visit_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all visits as a table, then count per day how far they went."""
    path = new_run_dir(spark, "visit_funnel") + "/visits"
    overwrite_table(visits(read_table(spark, source_dir, "user_behavior")), path)
    return funnel_by_day(spark.read.parquet(path))


def next_viewed_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each item, the 3 items that shoppers most often view next."""
    return next_views(select_page_views(read_table(spark, source_dir, "user_behavior")))


def shopper_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return visits by the day on which shoppers first came."""
    return retention(read_table(spark, source_dir, "user_behavior"))


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL (DuckDB dialect) over each shopper's whole ordered history.

_HOUR_START = "(ts - ((ts % 3600) + 3600) % 3600)"
_DAY_START = "(ts - ((ts % 86400) + 86400) % 86400)"

UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT * FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL)
SELECT 'hour' AS level, make_timestamp({_HOUR_START} * 1000000) AS period_start,
  count(*) AS page_views, count(DISTINCT user_id) AS visitors FROM v GROUP BY ALL
UNION ALL
SELECT 'day', make_timestamp({_DAY_START} * 1000000), count(*), count(DISTINCT user_id) FROM v GROUP BY ALL
UNION ALL
SELECT 'total', NULL, count(*), count(DISTINCT user_id) FROM v HAVING count(*) > 0
"""

VISIT_FUNNEL_SQL = """
WITH e AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < 1800 THEN 0 ELSE 1 END AS starts
        FROM user_behavior WHERE ts IS NOT NULL)
), p AS (
  SELECT user_id, visit, min(ts) AS first_time, min(ts) FILTER (behavior = 'pv') AS seen FROM e GROUP BY ALL
), c AS (
  SELECT p.user_id, p.visit, p.first_time, p.seen, min(e.ts) FILTER (e.behavior = 'cart' AND e.ts >= p.seen) AS cart
  FROM p JOIN e USING (user_id, visit) GROUP BY ALL
), b AS (
  SELECT c.*, count(*) FILTER (e.behavior = 'buy' AND e.ts >= c.cart) AS buys
  FROM c JOIN e USING (user_id, visit) GROUP BY ALL
)
SELECT CASE WHEN first_time BETWEEN -62135596800 AND 253402300799
    THEN CAST(make_timestamp(first_time * 1000000) AS DATE) END AS visit_date,
  count(*) AS visits, count(seen) AS viewed, count(cart) AS carted, count(*) FILTER (buys > 0) AS bought
FROM b GROUP BY 1
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL
), s AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)
), n AS (
  SELECT item_id, next_item_id, count(*) AS step_count FROM s
  WHERE next_item_id <> item_id AND next_ts - ts < 1800 GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
    ORDER BY step_count DESC, next_item_id) AS INTEGER) AS rank, next_item_id, step_count
FROM n QUALIFY rank <= 3
"""

SHOPPER_RETENTION_SQL = """
WITH e AS (
  SELECT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior
  WHERE ts > 0 AND ts < 253402300800 AND user_id IS NOT NULL
), c AS (SELECT user_id, min(day) AS cohort_date FROM e GROUP BY ALL)
SELECT cohort_date, CAST(datediff('day', cohort_date, day) AS INTEGER) AS days_after,
  count(DISTINCT user_id) AS shoppers, any_value(n) AS cohort_shoppers
FROM e JOIN c USING (user_id) JOIN (SELECT cohort_date, count(*) AS n FROM c GROUP BY ALL) USING (cohort_date)
GROUP BY ALL
"""
