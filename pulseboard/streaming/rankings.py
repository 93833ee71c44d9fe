"""Counts and rankings of sliding windows on a stream, with tables of what they leave out.

A window closes once an event at or past its end has arrived in an earlier
micro-batch. Each micro-batch is judged once, by the largest event time of the
batches before it: its events are counted per key and pane (one slide of a window)
and added to the panes of the windows still open, events that missed any window are
also written to the table of late events, and the windows that this batch closes are
made up from the panes. So every event is counted in each of its windows or listed as
having missed it, never both.

Between batches only the panes of open windows are kept, as a table, however many keys
a window has. All writes replace the folder of their batch, so a batch that runs again
after a stop repeats its own rows and adds no copies.

Tables under the output folder, each with a ``batch`` column:

* ``counts``: keys and counts of each closed window, or instead of it
* ``rankings`` and ``reports``: the best keys and the report text of each closed
  window; ``report_text`` holds the same reports as plain text files;
* ``late``: events that missed windows, with how many;
* ``rejects``: lines the parse did not accept, unchanged;
* ``untimed``: events at times that no timestamp can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.parsing import has_instant
from pulseboard.functions.text import ITEM_REPORT_CLOSE, URL_REPORT_CLOSE, item_report, url_report, write_reports
from pulseboard.operators.sliding import floor_div, sliding_window_counts, top_n_per_window, with_window_end
from pulseboard.sources.formats import is_page_view, parse_access_log, parse_behavior, rejected_lines
from pulseboard.sources.streams import topic_stream
from pulseboard.sources.tables import overwrite_table
from pulseboard.streaming.state import BatchState

FILE_POSITION = ["file_name", "line_no"]
LOG_POSITION = ["log_file", "line_no"]
TOPIC_POSITION = ["topic", "partition", "offset"]
LATE_COLUMNS = ["event_time", "watermark", "missed_windows"]


@dataclass(frozen=True)
class Ranking:
    """What is ranked, over which windows (seconds), and how it is reported."""

    key: str
    count_name: str
    size: int
    slide: int
    report: Callable[[DataFrame], DataFrame]
    report_close: str
    n: int = 3
    #: Skip keys that cannot rank before their windows are spread; pays where an event is in many windows.
    skips_low: bool = False

    @property
    def windows(self) -> int:
        return self.size // self.slide


HOT_ITEMS = Ranking("item_id", "view_count", 3600, 300, item_report, ITEM_REPORT_CLOSE)
HOT_URLS = Ranking("url", "request_count", 600, 5, url_report, URL_REPORT_CLOSE, skips_low=True)


def with_missed_windows(events: DataFrame, ranking: Ranking, mark: int | None) -> DataFrame:
    """Add how many of an event's windows (epoch-second ``t``) ended at or before ``mark``."""
    if mark is None:
        return events.withColumn("missed_windows", F.lit(0))
    behind = F.lit(mark // ranking.slide) - floor_div("t", ranking.slide)
    missed = F.greatest(F.lit(0), F.least(F.lit(ranking.windows), behind))
    return events.withColumn("missed_windows", missed.cast("int"))


def merged_panes(arrived: DataFrame, earlier: DataFrame, ranking: Ranking) -> DataFrame:
    """Events per key and pane: the new ones and those of panes that were open before."""
    counted = arrived.where(F.col("missed_windows") < ranking.windows).select(
        ranking.key, (floor_div("t", ranking.slide) * ranking.slide).alias("pane_start"), F.lit(1).cast("long").alias("n"))
    return counted.unionByName(earlier).groupBy(ranking.key, "pane_start").agg(F.sum("n").alias("n"))


def closed_windows(
    panes: DataFrame, ranking: Ranking, after: int | None, until: int, top: int | None = None
) -> DataFrame:
    """Counts of the windows that end after ``after`` and up to ``until``: ``window_end_s``, key and count.

    With ``top``, keys that cannot be among a window's ``top`` best may be left out.
    """
    counts = sliding_window_counts(
        panes, ranking.key, "pane_start", ranking.size, ranking.slide, ranking.count_name, weight="n", top=top)
    end = F.col("window_end_s")
    return counts.where(end <= until if after is None else (end > after) & (end <= until))


def start_windows(
    records: DataFrame,
    ranking: Ranking,
    parse: Callable[[DataFrame], DataFrame],
    position: list[str],
    out_dir: str,
    publish: Callable[[DataFrame, Callable[[DataFrame, str], DataFrame], int], None],
    trigger: dict | None = None,
    top: int | None = None,
) -> list[StreamingQuery]:
    """Count the stream ``records`` per window; ``publish`` gets the counts that each micro-batch closes.

    ``parse`` adds ``accepted``, the counted key and epoch seconds ``t`` (null for
    accepted rows that are not counted) to a micro-batch; ``position`` names the
    columns that place a record in its source. With ``top``, ``publish`` may not get
    the counts of keys that cannot be among a window's ``top`` best.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, table: str) -> DataFrame:
            """Replace this batch's rows of a table; returns them as stored."""
            path = f"{out_dir}/{table}/batch={batch_id}"
            overwrite_table(rows, path)
            return rows.sparkSession.read.schema(rows.schema).parquet(path)

        state = BatchState(batch.sparkSession, f"{out_dir}/_state", batch_id)
        mark = state.largest_time()
        parsed = parse(batch)
        columns = [*position, ranking.key, "t", "accepted"]
        if "line" in batch.columns:
            columns.append(F.when(~F.col("accepted"), F.col("line")).alias("line"))
        # Parsing costs more than all else that happens to a line, so each is parsed once, into this table.
        read = state.keep("read", parsed.where(~F.col("accepted") | F.col("t").isNotNull()).select(*columns))
        if "line" in batch.columns:
            write(rejected_lines(read, position), "rejects")
        events = read.where("accepted").select(*position, ranking.key, "t")
        write(events.where(~has_instant(F.col("t"))), "untimed")
        arrived = with_missed_windows(events.where(has_instant(F.col("t"))), ranking, mark)
        write(arrived.where(F.col("missed_windows") > 0).select(
            *position, F.timestamp_seconds("t").alias("event_time"),
            F.timestamp_seconds(F.lit(mark).cast("long")).alias("watermark"), "missed_windows"), "late")
        newest = arrived.agg(F.max("t")).first()[0]
        latest = max((t for t in (mark, newest) if t is not None), default=None)
        like = arrived.select(ranking.key, F.col("t").alias("pane_start"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("open"))
        earlier = state.earlier("panes", like).where("open").drop("open")
        # A pane is open until the last window that it is part of has closed.
        is_open = F.col("pane_start") > F.lit((latest or 0) - ranking.size)
        panes = state.keep("panes", merged_panes(arrived, earlier, ranking).withColumn("open", is_open), ["open"])
        state.keep_largest_time(latest)
        if latest is not None and (mark is None or latest > mark):
            publish(closed_windows(panes, ranking, mark, latest, top), write, batch_id)

    return [
        records.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/windows")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    ]


def start_counts(
    records: DataFrame, ranking: Ranking, parse: Callable[[DataFrame], DataFrame], position: list[str],
    out_dir: str, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Write the counts of all keys in each closed window."""
    def publish(counts: DataFrame, write: Callable, batch_id: int) -> None:
        write(with_window_end(counts).select("window_end", ranking.key, ranking.count_name), "counts")

    return start_windows(records, ranking, parse, position, out_dir, publish, trigger)


def start_rankings(
    records: DataFrame, ranking: Ranking, parse: Callable[[DataFrame], DataFrame], position: list[str],
    out_dir: str, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Write the best keys of each closed window, and their report."""
    def publish(counts: DataFrame, write: Callable, batch_id: int) -> None:
        ranked = with_window_end(top_n_per_window(counts, ranking.key, ranking.count_name, ranking.n))
        ranked = write(ranked.select("window_end", "rank", ranking.key, ranking.count_name), "rankings")
        reports = write(ranking.report(ranked), "reports")
        write_reports(reports.orderBy("window_end"), f"{out_dir}/report_text/batch={batch_id}", ranking.report_close)

    top = ranking.n if ranking.skips_low else None
    return start_windows(records, ranking, parse, position, out_dir, publish, trigger, top)


def _view_times(behavior: DataFrame) -> DataFrame:
    """Only page views have a time to rank by."""
    return behavior.withColumn("t", F.when(is_page_view(F.col("behavior")), F.col("ts")))


def _typed_views(behavior: DataFrame) -> DataFrame:
    return _view_times(behavior).withColumn("accepted", F.lit(True))


def start_item_rankings(behavior: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Rank the items of typed behaviour events."""
    return start_rankings(behavior, HOT_ITEMS, _typed_views, [], out_dir, trigger)


def start_item_window_counts(behavior: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Count the views of each item in typed behaviour events."""
    return start_counts(behavior, HOT_ITEMS, _typed_views, [], out_dir, trigger)


def start_hot_items_job(
    lines: DataFrame, out_dir: str, position: list[str] | None = None, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Rank the items of raw behaviour lines, placed by file and line unless ``position`` says otherwise."""
    def parse(batch: DataFrame) -> DataFrame:
        return _view_times(parse_behavior(batch))

    return start_rankings(lines, HOT_ITEMS, parse, position or FILE_POSITION, out_dir, trigger)


def start_hot_items_topic_job(
    spark: SparkSession, servers: str, topic: str, out_dir: str,
    starting_offsets: str = "latest", trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Rank the items of the behaviour lines in a message topic; a restart resumes at the last offsets."""
    lines = topic_stream(spark, servers, topic, starting_offsets)
    return start_hot_items_job(lines, out_dir, TOPIC_POSITION, trigger)


def _requests(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines).withColumn("t", F.unix_seconds("event_time"))


def start_url_rankings(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Rank the URLs of raw access log lines."""
    return start_rankings(lines, HOT_URLS, _requests, LOG_POSITION, out_dir, trigger)


def start_url_window_counts(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Count the requests of each URL in raw access log lines."""
    return start_counts(lines, HOT_URLS, _requests, LOG_POSITION, out_dir, trigger)
