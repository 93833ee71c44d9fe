"""Sliding event-time window counts and per-window top-N, in batch.

A window of ``size`` seconds sliding by ``slide`` seconds is epoch-aligned and
identified by its end. A row at second ``t`` counts in the ``size / slide``
windows ending at ``(floor(t / slide) + i) * slide`` for ``i = 1 .. size / slide``.

The plan avoids shuffling the fan-out:

1. count rows per (key, pane) where a pane is one slide long; the partial
   aggregate runs before the shuffle, so a hot key costs one row per pane
   and map task, not one per event;
2. tag each pane with the one or two *end blocks* (runs of ``size / slide``
   consecutive window ends) its windows fall in, and hash-partition on
   (key, end block);
3. inside those partitions, turn each pane into an opening and a closing
   edge, sum the edges per position and run a sum over them in position
   order: between two edges every window end has the same count, so only
   the output rows are expanded, never summed, and the fan-out (12x for
   hot items, 120x for hot URLs) never crosses the network;
4. rank per window end; Spark runs a partial ``WindowGroupLimit`` before the
   last shuffle, so only N candidates per window and partition move.

Where only the ``top`` keys of each window are asked for, keys that cannot rank
are skipped before step 3 expands them. The window ends of a short stretch all contain the same core of panes, so
the N-th largest count within that core is a count that every ranked key of the
stretch reaches. Only runs that reach it are expanded and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.parsing import has_instant

STRETCHES_PER_WINDOW = 8
MAX_STRETCHES = 200_000


def floor_div(expr: str, divisor: int) -> Column:
    """Floor division of a bigint SQL expression, exact for any bigint."""
    d = int(divisor)
    return F.expr(f"(({expr}) div {d}) - if((({expr}) % {d}) < 0, 1, 0)")


def _blocks_of_panes(
    events: DataFrame, key: str, seconds: str, n: int, slide: int, weight: str | None, missed: str | None
) -> DataFrame:
    """Pane counts ``_c`` beside each block of ``n`` window ends they reach, partitioned by (key, block)."""
    amount = F.lit(1).cast("long") if weight is None else F.col(weight)
    pane = floor_div(f"`{seconds}`", slide)
    timed = events.where(has_instant(F.col(seconds)))
    if missed is None:
        rows = timed.select(F.col(key), pane.alias("_pane"), amount.alias("_w"))
        panes = rows.groupBy(key, "_pane").agg(F.sum("_w").alias("_c"))
    else:
        rows = timed.where(F.col(missed) < n).select(
            F.col(key), pane.alias("_pane"), F.col(missed).alias("_skipped"), amount.alias("_w"))
        panes = rows.groupBy(key, "_pane", "_skipped").agg(F.sum("_w").alias("_c"))
    first_block = floor_div("_pane + 1", n)
    last_block = floor_div(f"_pane + {n}", n)
    return panes.withColumn(
        "_block", F.explode(F.array_distinct(F.array(first_block, last_block)))
    ).repartition(key, "_block")


def _runs(tagged: DataFrame, key: str, n: int, count_name: str) -> DataFrame:
    """Runs of window ends, ``_pos`` up to before ``_next``, that share one count."""
    # Within a block a pane adds its count from the first end it reaches
    # until just past its last window; edges past the block are dropped.
    block_stop = F.col("_block") * n + n
    first_end = F.col("_pane") + 1
    if "_skipped" in tagged.columns:
        first_end += F.col("_skipped")
    opens = F.struct(F.greatest(first_end, F.col("_block") * n).alias("_pos"),
                     F.col("_c").alias("_d"), F.lit(1).alias("_k"))
    closes = F.struct((F.col("_pane") + (n + 1)).alias("_pos"),
                      (-F.col("_c")).alias("_d"), F.lit(-1).alias("_k"))
    edges = (
        tagged.select(key, "_block", F.inline(F.array(opens, closes)))
        .where(F.col("_pos") < block_stop)
        .groupBy(key, "_block", "_pos")
        .agg(F.sum("_d").alias("_d"), F.sum("_k").alias("_k"))
    )
    # Running sums give the count (and the number of panes) from each edge
    # to the next; every end in between shares that count.
    w = Window.partitionBy(key, "_block").orderBy("_pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return edges.select(
        F.col(key), "_block", "_pos",
        F.sum("_d").over(upto).alias(count_name),
        F.sum("_k").over(upto).alias("_alive"),
        F.coalesce(F.lead("_pos").over(w), block_stop).alias("_next"),
    ).where(F.col("_alive") > 0)


def _expanded(runs: DataFrame, key: str, count_name: str, slide: int) -> DataFrame:
    """One row per window end of each run."""
    counts = runs.select(
        F.col(key), F.col(count_name),
        F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_end"),
    )
    return counts.select(
        (F.col("_end") * slide).alias("window_end_s"), F.col(key), F.col(count_name)
    )


def _panes_per_window(size: int, slide: int) -> int:
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    return size // slide


def sliding_window_counts(
    events: DataFrame,
    key: str,
    seconds: str,
    size: int,
    slide: int,
    count_name: str = "cnt",
    weight: str | None = None,
    missed: str | None = None,
    top: int | None = None,
) -> DataFrame:
    """Rows per (window end, key) for every window holding at least one row.

    ``events`` carries ``key`` and ``seconds`` (epoch seconds, bigint, not
    null). Returns ``window_end_s`` (bigint epoch seconds), ``key`` and
    ``count_name``; the result stays hash-partitioned on (key, end block).
    With ``weight``, each row adds that column's value instead of 1; with
    ``missed``, it does not count in that many of its first windows. Rows at
    times that no timestamp can hold have no window and are left out.
    With ``top``, most counts below a window's ``top`` largest are left out too;
    weights must then be positive and no windows missed.
    """
    if top is not None and missed is not None:
        raise ValueError("top counts need events that missed no window")
    n = _panes_per_window(size, slide)
    tagged = _blocks_of_panes(events, key, seconds, n, slide, weight, missed)
    runs = _runs(tagged, key, n, count_name)
    if top is not None:
        runs = _able_to_rank(runs, tagged, key, n, count_name, top)
    return _expanded(runs, key, count_name, slide)


def _counts_to_reach(tagged: DataFrame, key: str, n: int, stretch: int, top: int) -> DataFrame:
    """``_stretch, _least``: the ``top``-th largest count in the core of each stretch of window ends.

    The ends ``s .. s + stretch - 1`` all contain the panes ``s + stretch - 1 - n
    .. s - 1``. A stretch is one pane or at most an eighth of a window, so every pane is in some
    core and none is filtered out before the shuffle, which ``_runs`` shares.
    Stretches whose core holds fewer than ``top`` keys have no row.
    The result goes to every task, so it keeps at most ``MAX_STRETCHES`` rows,
    those that spare the most work; the others only lose the short cut.
    """
    first = floor_div(f"_pane + {stretch}", stretch)
    last = floor_div(f"_pane + {n + 1 - stretch}", stretch)
    in_block = F.col("_stretch").between(
        F.col("_block") * (n // stretch), F.col("_block") * (n // stretch) + (n // stretch - 1))
    cores = (
        tagged.select(key, "_block", "_c", F.explode(F.sequence(first, last)).alias("_stretch"))
        .where(in_block)
        .groupBy(key, "_block", "_stretch").agg(F.sum("_c").alias("_least"))
    )
    order = Window.partitionBy("_stretch").orderBy(F.col("_least").desc())
    return (
        cores.select("_stretch", "_least", F.row_number().over(order).alias("_rank"))
        .where(F.col("_rank") <= top).where((F.col("_rank") == top) & (F.col("_least") > 1))
        .select("_stretch", "_least")
        .orderBy(F.col("_least").desc()).limit(MAX_STRETCHES)
    )


def _able_to_rank(runs: DataFrame, tagged: DataFrame, key: str, n: int, count_name: str, top: int) -> DataFrame:
    """``runs``, cut into stretches, without those that stay below a count that ``top`` keys surely reach."""
    stretch = next(s for s in range(max(1, n // STRETCHES_PER_WINDOW), 0, -1) if n % s == 0)
    pieces = runs.select(
        key, count_name, "_pos", "_next",
        F.explode(F.sequence(floor_div("_pos", stretch), floor_div("_next - 1", stretch))).alias("_stretch"))
    return (
        pieces.join(F.broadcast(_counts_to_reach(tagged, key, n, stretch, top)), "_stretch", "left")
        .where(F.col("_least").isNull() | (F.col(count_name) >= F.col("_least")))
        .withColumn("_pos", F.greatest(F.col("_pos"), F.col("_stretch") * stretch))
        .withColumn("_next", F.least(F.col("_next"), F.col("_stretch") * stretch + stretch))
    )


def top_n_of_windows(
    events: DataFrame, key: str, seconds: str, size: int, slide: int, count_name: str = "cnt", n: int = 3
) -> DataFrame:
    """The ``n`` largest counts of every window: ``top_n_per_window`` of ``sliding_window_counts``."""
    counts = sliding_window_counts(events, key, seconds, size, slide, count_name, top=n)
    return top_n_per_window(counts, key, count_name, n)


def top_n_per_window(
    counts: DataFrame, key: str, count_name: str, n: int = 3, window_col: str = "window_end_s"
) -> DataFrame:
    """Keep the ``n`` largest counts per window, ties broken by key ascending.

    Ranks are row numbers (never shared), as ``take(n)`` of a sorted list.
    """
    w = Window.partitionBy(window_col).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def with_window_end(df: DataFrame, seconds_col: str = "window_end_s") -> DataFrame:
    """Replace epoch-second window ends by a UTC timestamp ``window_end``."""
    return df.withColumn("window_end", F.timestamp_seconds(F.col(seconds_col))).drop(seconds_col)
