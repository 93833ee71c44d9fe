"""Reviews of login attacks that the per-account failure rules cannot give alone.

* which client addresses try the most accounts, per 5-minute step;
* which logins succeeded right after repeated failures, and what was bought then;
* which live alerts were wrong or missing because late logins had been dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.parsing import has_instant
from pulseboard.operators.cells import with_carry
from pulseboard.operators.lateness import max_before
from pulseboard.operators.sliding import floor_div, with_window_end
from pulseboard.plans.ingest import LOGIN_INGEST_SQL, login_parsed
from pulseboard.plans.logins import CONSECUTIVE_WITHIN, DISORDER_SECONDS, fail_consecutive, login_events
from pulseboard.sources.formats import LOGIN_TYPED, is_failure, typed
from pulseboard.sources.tables import new_run_dir, overwrite_table, read_table

SOURCE_WINDOWS, SOURCE_SLIDE = 12, 300
PURCHASE_SECONDS = 3600
LOGIN_CELL, PURCHASE_CELL = 600, 21600


def attack_sources(events: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` addresses by accounts hit: ``window_end, rank, ip, accounts, failures``.

    Failures are counted per address, account and 5-minute pane. A pane
    brings its account into a window only up to the account's next pane, so
    the accounts of a window add up without keeping lists of them.
    """
    failures = events.where(
        is_failure(F.col("event_type")) & F.col("ip").isNotNull() & has_instant(F.col("event_time")))
    panes = failures.groupBy("ip", "user_id", floor_div("event_time", SOURCE_SLIDE).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_account = Window.partitionBy("ip", "user_id").orderBy("_pane")
    ends = panes.withColumn("_next", F.lead("_pane").over(per_account)).select(
        "ip", "_n", "_next", F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + SOURCE_WINDOWS)).alias("_end"))
    latest = F.col("_next").isNull() | (F.col("_end") <= F.col("_next"))
    counts = ends.groupBy("ip", "_end").agg(F.count_if(latest).alias("accounts"), F.sum("_n").alias("failures"))
    best = Window.partitionBy("_end").orderBy(F.col("accounts").desc(), F.col("failures").desc(), "ip")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return with_window_end(ranked.withColumn("window_end_s", F.col("_end") * SOURCE_SLIDE)).select(
        "window_end", "rank", "ip", "accounts", "failures")


def forced_logins(events: DataFrame, within: int = CONSECUTIVE_WITHIN) -> DataFrame:
    """Successes right after two failures, each step under ``within`` seconds: ``event_id, user_id, login_time``."""
    cells = with_carry(
        events.select("event_id", "user_id", "event_type", "event_time"), "event_time", LOGIN_CELL, 2 * (within - 1))
    in_order = Window.partitionBy("user_id", "_cell").orderBy("event_time", "event_id")
    for back in (1, 2):
        cells = cells.withColumn(f"_type{back}", F.lag("event_type", back).over(in_order)).withColumn(
            f"_time{back}", F.lag("event_time", back).over(in_order))
    return cells.where(
        F.col("_own") & (F.col("event_type") == "success")
        & is_failure(F.col("_type1")) & is_failure(F.col("_type2"))
        & (F.col("event_time") - F.col("_time1") < within) & (F.col("_time1") - F.col("_time2") < within)
    ).select("event_id", "user_id", F.col("event_time").alias("login_time"))


def with_purchases(logins: DataFrame, behavior: DataFrame, seconds: int = PURCHASE_SECONDS) -> DataFrame:
    """Add ``purchases`` and ``first_purchase_time`` for the ``seconds`` after each login.

    Logins and purchases are put on one time line per account and read from
    its end: the purchases after a login less those after its hour are the
    hour's. So no login is paired with its purchases one by one.
    """
    bought = (
        behavior.where((F.col("behavior") == "buy") & F.col("ts").isNotNull())
        .join(logins.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", F.col("ts").alias("_at")).agg(F.count_distinct("item_id").alias("_n"))
    )
    home = floor_div("_at", PURCHASE_CELL)
    opening = F.pmod(F.col("_at"), F.lit(PURCHASE_CELL)) < seconds
    purchases = bought.select(
        "user_id", "_at", "_n", F.col("_at").alias("_bought"), F.lit(0).alias("_side"),
        F.explode(F.when(opening, F.array(home, home - 1)).otherwise(F.array(home))).alias("_cell"))
    until = F.expr(f"coalesce(try_add(login_time, {int(seconds)}), 9223372036854775807)")
    probes = logins.select(
        "user_id", "event_id", "login_time", floor_div("login_time", PURCHASE_CELL).alias("_cell"),
        F.inline(F.array(F.struct(F.col("login_time").alias("_at"), F.lit(1).alias("_side")),
                         F.struct(until.alias("_at"), F.lit(-1).alias("_side")))))
    # At equal times purchases come first here, so that they count as "from then on".
    from_end = Window.partitionBy("user_id", "_cell").orderBy(
        F.col("_at").desc(), F.col("_bought").desc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    line = probes.unionByName(purchases, allowMissingColumns=True).select(
        "event_id", "user_id", "login_time", "_side",
        F.coalesce(F.sum("_n").over(from_end), F.lit(0)).alias("_after"),
        F.last("_bought", ignorenulls=True).over(from_end).alias("_soonest"))
    return (
        line.where(F.col("_side") != 0)
        .groupBy("event_id", "user_id", "login_time")
        .agg(F.sum(F.col("_side") * F.col("_after")).alias("purchases"),
             F.max(F.when(F.col("_side") == 1, F.col("_soonest"))).alias("_soonest"))
        .select("event_id", "user_id", "login_time", "purchases",
                F.when(F.col("purchases") > 0, F.col("_soonest")).alias("first_purchase_time"))
    )


def without_late(events: DataFrame, delay: int = DISORDER_SECONDS) -> DataFrame:
    """Events that a live detector keeps: none older than the largest time seen before, less ``delay``."""
    seen = max_before(events, [], "line_no", "event_time", "_seen")
    late = F.expr(f"event_time < coalesce(try_subtract(_seen, {int(delay)}), _seen)")
    return seen.where(~F.coalesce(late, F.lit(False))).drop("_seen")


def alert_corrections(events: DataFrame) -> DataFrame:
    """Adjacent-failure alerts that dropping late events hid (``missed``) or made up (``withdrawn``)."""
    true = fail_consecutive(events, seq="line_no").withColumn("_true", F.lit(1))
    live = fail_consecutive(without_late(events), seq="line_no").withColumn("_true", F.lit(0))
    pair = ["first_line_no", "line_no", "user_id", "first_time", "last_time"]
    return (
        true.unionByName(live).groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("_found"), F.max("_true").alias("_true"))
        .where(F.col("_found") == 1)
        .select(*pair, F.when(F.col("_true") == 1, "missed").otherwise("withdrawn").alias("change"))
    )


# ---------------------------------------------------------------- queries


def login_attack_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses whose failed logins hit the most accounts in the past hour."""
    return attack_sources(login_events(spark, source_dir))


def account_takeovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the suspected takeovers as a table, then add what each account bought."""
    path = new_run_dir(spark, "account_takeovers") + "/logins"
    overwrite_table(forced_logins(login_events(spark, source_dir)), path)
    return with_purchases(spark.read.parquet(path), read_table(spark, source_dir, "user_behavior"))


def login_alert_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections to the live alerts of the raw login feed."""
    return alert_corrections(typed(login_parsed(spark, source_dir), LOGIN_TYPED))


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL (DuckDB dialect): every failure copied to its 12 windows, every
# login joined with its purchases.

LOGIN_ATTACK_SOURCES_SQL = """
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(row_number() OVER (PARTITION BY end_s
    ORDER BY accounts DESC, failures DESC, ip) AS INTEGER) AS rank, ip, accounts, failures
FROM (
  SELECT (((event_time - ((event_time % 300) + 300) % 300) // 300) + i) * 300 AS end_s, ip,
    count(DISTINCT user_id) AS accounts, count(*) AS failures
  FROM login_events, range(1, 13) AS r(i)
  WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 3
"""

ACCOUNT_TAKEOVERS_SQL = """
WITH e AS (
  SELECT *, lag(event_type) OVER w AS k1, lag(event_type, 2) OVER w AS k2,
    lag(event_time) OVER w AS t1, lag(event_time, 2) OVER w AS t2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), s AS (
  SELECT event_id, user_id, event_time AS login_time FROM e
  WHERE event_type = 'success' AND k1 = 'fail' AND k2 = 'fail' AND event_time - t1 < 20 AND t1 - t2 < 20
), b AS (
  SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'
)
SELECT event_id, s.user_id, login_time, count(b.ts) AS purchases, min(b.ts) AS first_purchase_time
FROM s LEFT JOIN b ON b.user_id = s.user_id AND b.ts >= login_time AND b.ts < login_time + 3600
GROUP BY ALL
"""

_PAIRS = """
SELECT prev_no AS first_line_no, line_no, user_id, prev_t AS first_time, t AS last_time
FROM (
  SELECT *, lag(f) OVER w AS prev_f, lag(t) OVER w AS prev_t, lag(line_no) OVER w AS prev_no
  FROM ({}) WINDOW w AS (PARTITION BY user_id ORDER BY t, line_no)
) WHERE f AND prev_f AND t - prev_t < 20
"""

LOGIN_ALERT_CORRECTIONS_SQL = f"""
WITH e AS (
  SELECT line_no, user_id, event_time AS t, coalesce(event_type = 'fail', false) AS f,
    max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({LOGIN_INGEST_SQL})
), everything AS ({_PAIRS.format("SELECT * FROM e")}),
live AS ({_PAIRS.format("SELECT * FROM e WHERE seen IS NULL OR t >= seen - 1")})
SELECT *, 'missed' AS change FROM (SELECT * FROM everything EXCEPT SELECT * FROM live)
UNION ALL
SELECT *, 'withdrawn' FROM (SELECT * FROM live EXCEPT SELECT * FROM everything)
"""
