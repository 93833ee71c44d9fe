"""The three login failure rules on a stream.

A micro-batch's events wait in a table until no earlier event of the feed is
accepted any more: the largest event time of all batches so far, less the rule's
allowed disorder, is the time up to which history is final. The batch detectors then
judge the newly final part, cut by account and time as always, so an account under
attack is spread over many tasks and no state grows with its backlog.

What the rules must remember of final history is small and kept in the same table:

* burst and consecutive: the events of the last few seconds;
* anchored: one row for each account whose anchor can still pair with a new failure.

Events older than final history are late; they are listed, not judged. Any 64-bit
event time is valid; those that no timestamp can hold wait until the feed ends. After the last input, ``finish_detector`` judges the events that
still wait.

Tables under the output folder: the alerts, partitioned by ``batch``, and their lines
as plain text files. Both are replaced when a batch runs again after a stop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.parsing import has_instant
from pulseboard.functions.text import ANCHORED_MESSAGE, BURST_MESSAGE, CONSECUTIVE_MESSAGE, alert_line
from pulseboard.operators.sequences import anchored_pairs, burst_groups, consecutive_pairs
from pulseboard.sources.formats import is_failure
from pulseboard.sources.tables import overwrite_table
from pulseboard.streaming.state import LEAST, MOST, BatchState, bigint

BURST_GAP = ANCHOR_GAP = 2
CONSECUTIVE_WITHIN = 20


def final_bursts(events: DataFrame, seq: str, since: int, until: int) -> DataFrame:
    """Groups whose deadline lies from ``since`` to before ``until``."""
    groups = burst_groups(events, "user_id", "event_time", "is_fail", BURST_GAP)
    groups = groups.where(F.col("opened") >= bigint(since - BURST_GAP))
    if until <= MOST:  # otherwise the feed has ended
        groups = groups.where(F.col("opened") < bigint(until - BURST_GAP))
    return groups.drop("opened")


def final_anchored(events: DataFrame, seq: str, since: int, until: int) -> DataFrame:
    return anchored_pairs(events, "user_id", "event_time", seq, "is_fail", ANCHOR_GAP)


def final_consecutive(events: DataFrame, seq: str, since: int, until: int) -> DataFrame:
    pairs = consecutive_pairs(events, "user_id", "event_time", seq, "is_fail", CONSECUTIVE_WITHIN)
    return pairs.where(F.col("last_time") >= bigint(since))


def last_seconds(reach: int) -> Callable[[DataFrame, DataFrame, str, int], DataFrame]:
    """Keep the events of the ``reach`` seconds before final history ends."""
    return lambda events, alerts, seq, until: events.where(F.col("event_time") >= bigint(until - reach))


def live_anchors(events: DataFrame, alerts: DataFrame, seq: str, until: int) -> DataFrame:
    """Each account's anchor as a failure of its own, where a new failure can still pair with it."""
    near = F.col("event_time") >= bigint(until - ANCHOR_GAP)
    latest = events.where(near).groupBy("user_id").agg(
        F.max(F.struct("event_time", seq, "is_fail")).alias("_last")).select("user_id", "_last.*").where("is_fail")
    anchors = latest.join(alerts.select("user_id", seq, "first_time"), ["user_id", seq], "left")
    anchors = anchors.withColumn("event_time", F.coalesce("first_time", "event_time")).where(near)
    return anchors.select("user_id", "event_time", seq, "is_fail")


@dataclass(frozen=True)
class Rule:
    """How final events are judged, what later ones need of them, and how alerts read."""

    alerts: Callable[[DataFrame, str, int, int], DataFrame]
    memory: Callable[[DataFrame, DataFrame, str, int], DataFrame]
    disorder: int
    message: str


RULES = {
    # A burst's first members lie up to two gaps before the end of final history.
    "burst": Rule(final_bursts, last_seconds(2 * BURST_GAP), 0, BURST_MESSAGE),
    "anchored": Rule(final_anchored, live_anchors, 0, ANCHORED_MESSAGE),
    "consecutive": Rule(final_consecutive, last_seconds(CONSECUTIVE_WITHIN), 1, CONSECUTIVE_MESSAGE),
}


def _write_alerts(alerts: DataFrame, message: str, out_dir: str, table: str, batch_id: int) -> DataFrame:
    """Store a batch's alerts and their text lines; returns the stored alerts."""
    rows = alerts.withColumn("line", alert_line(F.col("first_time"), F.col("last_time"), message))
    path = f"{out_dir}/{table}/batch={batch_id}"
    overwrite_table(rows, path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    stored.select("line").write.mode("overwrite").text(f"{out_dir}/{table}_text/batch={batch_id}")
    return stored


def start_detector(
    events: DataFrame, rule_name: str, out_dir: str, seq: str = "event_id", table: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Judge the stream ``events`` by one of ``RULES``; alerts go to ``out_dir/<table>``.

    Events carry ``user_id``, ``event_time`` (epoch seconds), ``event_type`` and
    ``seq``, which orders events of the same second. Rows without account or time
    are left out.
    """
    rule, table = RULES[rule_name], table or rule_name

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(batch.sparkSession, f"{out_dir}/_state/{table}", batch_id)
        mark = state.largest_time()
        since = LEAST if mark is None else mark - rule.disorder
        timed = batch.where("user_id is not null and event_time is not null").select(
            "user_id", "event_time", seq, is_failure(F.col("event_type")).alias("is_fail"))
        arrived = state.keep("arrived", timed)
        is_late = F.col("event_time") < bigint(since)
        overwrite_table(arrived.where(is_late), f"{out_dir}/{table}_late/batch={batch_id}")
        # A time that no timestamp can hold is no sign of how far the feed has come.
        latest = arrived.where(has_instant(F.col("event_time"))).agg(F.max("event_time")).first()[0]
        top = max((t for t in (mark, latest) if t is not None), default=None)
        waiting = state.earlier("waiting", arrived).unionByName(arrived.where(~is_late))
        until = LEAST if top is None else top - rule.disorder
        is_final = F.col("event_time") < bigint(until)
        final = waiting.where(is_final)
        alerts = _write_alerts(rule.alerts(final, seq, since, until), rule.message, out_dir, table, batch_id)
        state.keep("waiting", rule.memory(final, alerts, seq, until).unionByName(waiting.where(~is_final)))
        state.keep_largest_time(top)

    return (
        events.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{table}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def finish_detector(
    spark: SparkSession, rule_name: str, out_dir: str, seq: str = "event_id", table: str | None = None
) -> None:
    """Judge the events that still wait. Call it once the feed has ended and its query has stopped."""
    rule, table = RULES[rule_name], table or rule_name
    folder = f"{out_dir}/_state/{table}"
    last = spark.read.parquet(f"{folder}/marks").agg(F.max_by("max_t", "batch"), F.max("batch")).first()
    like = spark.createDataFrame([], f"user_id long, event_time long, {seq} long, is_fail boolean")
    waiting = BatchState(spark, folder, last[1] + 1).earlier("waiting", like)
    since = LEAST if last[0] is None else last[0] - rule.disorder
    alerts = rule.alerts(waiting, seq, since, MOST + 1)
    _write_alerts(alerts, rule.message, out_dir, table, -1)
