"""Bounded-error sliding-window rankings from per-pane heavy hitters.

A window of ``size`` seconds is the union of ``size / slide`` panes (one
slide long). Per pane only *candidates* are kept: keys holding more than a
fraction ``eps`` of the pane's rows, plus the pane's ``top`` keys. A key's
estimate for a window is the sum of its candidate pane counts. Every pane
where it is not a candidate holds at most ``eps`` of that pane's rows, so
the estimate is never above the true count and at most ``eps * N`` below it
(``N`` = rows in the window). Only candidates fan out to their windows, so
the long tail of rare keys never reaches the per-window expansion.

Guarantees (``c`` true count, ``e = eps * N``):

* ``c - e <= estimate <= c``;
* ranking by estimate reports every key with ``c > c4 + 2e`` (``c4`` the
  true fourth count for top-3) and never puts a key above one with a true
  count more than ``2e`` larger; at least ``min(top, distinct keys)`` keys
  per window survive, because each pane keeps its own top keys;
* reporting keys with ``estimate >= (phi - eps) * N`` lists every key with
  ``c >= phi * N`` and none with ``c < (phi - eps) * N``.

Thresholds are compared in integers (parts per million), so no rounding
moves a key across a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.parsing import has_instant
from pulseboard.operators.sliding import floor_div, sliding_window_counts, top_n_per_window

PPM = 1_000_000


def _ppm(fraction: float) -> int:
    return int(round(fraction * PPM))


def pane_candidates(
    events: DataFrame, key: str, seconds: str, slide: int, eps: float, top: int
) -> DataFrame:
    """Candidate (key, pane start ``t``, pane count ``c``) rows."""
    counts = (
        events.where(has_instant(F.col(seconds)))
        .select(F.col(key), floor_div(f"`{seconds}`", slide).alias("_pane"))
        .groupBy(key, "_pane")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    totals = counts.groupBy("_pane").agg(F.sum("c").alias("_n"))
    heavy = counts.join(totals, "_pane").where(F.col("c") * PPM > F.col("_n") * _ppm(eps)).drop("_n")
    best = Window.partitionBy("_pane").orderBy(F.col("c").desc(), F.col(key).asc())
    leaders = counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= top).drop("_r")
    return heavy.unionByName(leaders).distinct().select(
        F.col(key), (F.col("_pane") * slide).alias("t"), "c"
    )


def window_totals(events: DataFrame, seconds: str, size: int, slide: int) -> DataFrame:
    """Rows per window end: ``window_end_s``, ``n``."""
    one = events.select(F.lit(0).alias("_all"), F.col(seconds))
    return sliding_window_counts(one, "_all", seconds, size, slide, "n").drop("_all")


def approx_top_n(
    events: DataFrame, key: str, seconds: str, size: int, slide: int,
    n: int = 3, eps: float = 0.001,
) -> DataFrame:
    """``window_end_s, rank, key, est_count``: top ``n`` by estimate, ties by key."""
    cands = pane_candidates(events, key, seconds, slide, eps, n)
    est = sliding_window_counts(cands, key, "t", size, slide, "est_count", weight="c")
    return top_n_per_window(est, key, "est_count", n).select(
        "window_end_s", "rank", key, "est_count"
    )


def approx_frequent(
    events: DataFrame, key: str, seconds: str, size: int, slide: int,
    phi: float = 0.01, eps: float = 0.001,
) -> DataFrame:
    """``window_end_s, key, est_count`` for keys holding at least ``phi`` of a window."""
    cands = pane_candidates(events, key, seconds, slide, eps, 0)
    est = sliding_window_counts(cands, key, "t", size, slide, "est_count", weight="c")
    totals = window_totals(events, seconds, size, slide)
    return est.join(totals, "window_end_s").where(
        F.col("est_count") * PPM >= F.col("n") * (_ppm(phi) - _ppm(eps))
    ).select("window_end_s", key, "est_count")
