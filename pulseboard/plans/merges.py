"""Keep stored sliding-window rankings current as new input files arrive.

A ranking store is a folder with three tables:

* ``events``: the landed events (key, epoch second ``t``) by ``run`` and UTC date;
* ``rankings``: the top-N per window end by ``run`` and UTC date of the window end;
* ``runs``: which days each finished merge or compaction wrote.

Every run writes to folders of its own and changes no file of another. It counts
only once its rows in ``runs`` are written, all in one file, so a reader sees each
day whole, as it was before or after, wherever a run stops. A run that stopped
is simply started again. One run may write to a store at a time.

A merge recomputes only the windows that new events fall in, late ones included,
from the old and new events of the days around them. It writes only those
windows; readers take each window from the newest run that wrote it. Compaction
rewrites days that lie in several files as one file. Superseded folders stay
until the store's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from pulseboard.functions.parsing import has_instant
from pulseboard.operators.sliding import floor_div, top_n_of_windows
from pulseboard.sources.tables import append_table, overwrite_table

RUNS = "run string, number long, kind string, batch string, day date"


def _date(seconds: str) -> Column:
    return F.date_from_unix_date(floor_div(seconds, 86400).cast("int"))


def _runs(spark: SparkSession, store: str) -> DataFrame:
    """One row per finished run and day it wrote; runs are numbered in order.

    ``kind`` is ``events`` for landed events, ``windows`` for recomputed windows
    and ``days`` for whole days, which replace all that was ranked there before.
    """
    try:
        return spark.read.schema(RUNS).parquet(f"{store}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def _new_run() -> str:
    # The letter keeps folder names from being read as numbers.
    return f"r{uuid.uuid4().hex}"


def _write(rows: DataFrame, path: str, date: str) -> DataFrame:
    """Write ``rows`` by ``date`` and return what was written, which may be no row at all."""
    overwrite_table(rows, path, [date])
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _finish(spark: SparkSession, store: str, run: str, batch: str | None, days: DataFrame) -> None:
    """Let what ``run`` wrote count: ``days`` lists each ``kind`` and ``day``."""
    number = (_runs(spark, store).agg(F.max("number")).first()[0] or 0) + 1
    rows = days.distinct().select(
        F.lit(run).alias("run"), F.lit(number).cast("long").alias("number"), "kind",
        F.lit(batch).cast("string").alias("batch"), "day")
    append_table(rows.coalesce(1), f"{store}/runs")


def _days(kind: str, rows: DataFrame, date: str) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), F.col(date).alias("day"))


def _stored_events(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Events of the newest run of each batch, with ``batch`` and ``event_date``."""
    newest = Window.partitionBy("batch")
    current = (
        _runs(spark, store).where("kind = 'events'").withColumn("_newest", F.max("number").over(newest))
        .where("number = _newest").select("run", "batch", F.col("day").alias("event_date")))
    stored = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())]))
    return stored.parquet(f"{store}/events").join(current, ["run", "event_date"]).drop("run")


def _live_windows(spark: SparkSession, store: str) -> DataFrame:
    """Stored ranking rows of the newest run of each window, with the file that holds them."""
    by_day = Window.partitionBy("day")
    live = (
        _runs(spark, store).where("kind <> 'events'")
        .withColumn("_whole", F.max(F.when(F.col("kind") == "days", F.col("number"))).over(by_day))
        .where(F.col("_whole").isNull() | (F.col("number") >= F.col("_whole")))
        .select("run", "number", F.col("day").alias("window_date")))
    stored = spark.read.parquet(f"{store}/rankings").withColumn("_file", F.col("_metadata.file_path"))
    return (
        stored.join(live, ["run", "window_date"])
        .withColumn("_newest", F.max("number").over(Window.partitionBy("window_date", "window_end")))
        .withColumn("_current", F.col("number") == F.col("_newest"))
        .withColumn("window_date", F.col("window_date").cast("date"))
        .drop("run", "number", "_newest"))


def _dated(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("window_date", _date("unix_seconds(window_end)"))


def merge_rankings(
    spark: SparkSession,
    store: str,
    new_events: DataFrame,
    batch: str,
    key: str,
    count_name: str,
    size: int,
    slide: int,
    n: int = 3,
) -> None:
    """Merge ``new_events`` (``key``, ``t`` epoch seconds) into the store at ``store``.

    A ``batch`` that comes again replaces the events it brought before.
    """
    run = _new_run()
    panes = size // slide
    landed = new_events.select(F.col(key), F.col("t")).where(has_instant(F.col("t"))).withColumn("event_date", _date("t"))
    new = _write(landed, f"{store}/events/run={run}", "event_date")
    old = _stored_events(spark, store, landed.schema)
    # Windows that a replaced event was in change too.
    changed = new.select("t").union(old.where(F.col("batch") == batch).select("t"))
    affected = (
        changed.select(floor_div("t", slide).alias("_p")).distinct()
        .select(F.explode(F.sequence(F.col("_p") + 1, F.col("_p") + panes)).alias("_end")).distinct())
    # Of the old events, only days that reach into an affected window are read, then only the panes.
    needed = affected.select(
        F.explode(F.sequence(F.col("_end") - panes, F.col("_end") - 1)).alias("_p")).distinct()
    ends_of_pane = F.array(_date(f"_p * {slide}"), _date(f"_p * {slide} + {slide - 1}"))
    days = needed.select(F.explode(ends_of_pane).alias("event_date")).distinct()
    earlier = (
        old.join(days, "event_date", "left_semi").where(F.col("batch") != batch)
        .withColumn("_p", floor_div("t", slide)).join(needed, "_p", "left_semi"))
    relevant = new.select(key, "t").unionByName(earlier.select(key, "t"))
    ranked = top_n_of_windows(relevant, key, "t", size, slide, count_name, n)
    # A window that lost all its events keeps one row without a rank, which hides its older rows.
    fresh = affected.select((F.col("_end") * slide).alias("window_end_s")).join(ranked, "window_end_s", "left").select(
        F.timestamp_seconds("window_end_s").alias("window_end"), "rank", key, count_name)
    windows = _write(_dated(fresh).repartition("window_date"), f"{store}/rankings/run={run}", "window_date")
    # The row without a day lets a batch that comes again empty replace its events.
    no_day = spark.createDataFrame([("events", None)], "kind string, day date")
    _finish(spark, store, run, batch,
            _days("events", new, "event_date").union(no_day).union(_days("windows", windows, "window_date")))


def read_rankings(spark: SparkSession, store: str, key: str, count_name: str) -> DataFrame:
    """The current ranking of every window: ``window_end, rank, key, count_name``."""
    current = _live_windows(spark, store).where(F.col("_current") & F.col("rank").isNotNull())
    return current.select("window_end", "rank", key, count_name)


def add_days(spark: SparkSession, store: str, rankings: DataFrame) -> None:
    """Store whole days of finished rankings, in place of what the store held for those days."""
    run = _new_run()
    written = _write(_dated(rankings), f"{store}/rankings/run={run}", "window_date")
    _finish(spark, store, run, None, _days("days", written, "window_date"))


# ---------------------------------------------------------------- compaction


def files_per_day(spark: SparkSession, store: str) -> DataFrame:
    """How many data files hold each day of the stored rankings: ``window_date``, ``day_files``."""
    return _live_windows(spark, store).groupBy("window_date").agg(
        F.count_distinct("_file").cast("int").alias("day_files"))


def compact_rankings(spark: SparkSession, store: str) -> None:
    """Rewrite each stored day that has several files as one; other days stay untouched.

    A day holds a few rows for each window end, so it always fits one file.
    """
    split = files_per_day(spark, store).where("day_files > 1").select("window_date")
    if split.isEmpty():
        return
    # Rows without a rank stay, so that a day whose windows are all empty is replaced as well.
    rows = _live_windows(spark, store).where("_current").join(split, "window_date", "left_semi")
    add_days(spark, store, rows.drop("_file", "_current").repartition("window_date"))
