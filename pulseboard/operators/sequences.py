"""Per-account failure detectors over event-time ordered login events.

All three detectors key on the account only and order each account's events
by (event time, sequence number). An account under attack may hold a large
share of all rows, so no detector sorts a whole account in one task: each
account's history is cut into time chunks of ``chunk_seconds`` and every
chunk also receives, as read-only context, the previous chunk's rows that
can still influence it (the last ``gap`` or ``within`` seconds). A chunk
holding more than ``rows_per_chunk`` rows is cut again into shorter equal
chunks (never shorter than that reach), so even one account's busiest hour
is spread over tasks. Chunks are processed in parallel and results are exact.
Times may be any 64-bit number: rules compare seconds counted from the
chunk's start, which never overflow.

* ``bursts``: each failure's deadline is ``gap`` plus the earliest event of
  the account in ``[t - gap, t]``; failures sharing a deadline form a group,
  and groups of at least ``min_count`` are reported.
* ``consecutive_pairs``: two adjacent events (among all the account's
  events) that are both failures less than ``within`` seconds apart.
* ``anchored_pairs``: a recurrence. A non-failure clears the anchor; a
  failure becomes the anchor when there is none or it is more than ``gap``
  after it, otherwise it pairs with the anchor, which stays. Anchors never
  outlive a run of adjacent failures at most ``gap`` apart, so each run is
  followed on its own, second by second. Where a run crosses into the next
  chunk, the few anchors that can come with it are tried in parallel and one
  number for each such chunk says which of them did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.sliding import floor_div

DEFAULT_CHUNK_SECONDS = 3600
DEFAULT_ROWS_PER_CHUNK = 2_000_000
MAX_BROADCAST_CELLS = 200_000
IS_HOME = "_home = _chunk"


def _chunked(
    events: DataFrame,
    key: str,
    t: str,
    reach: int,
    chunk_seconds: int,
    inclusive: bool,
    rows_per_chunk: int,
) -> DataFrame:
    """Home chunk per row, plus a context copy in the next chunk when needed.

    Each account's time is cut into cells of ``chunk_seconds``. A cell with
    more than ``rows_per_chunk`` rows (an account under attack) is split into
    equal sub-chunks, none shorter than ``reach + 1`` seconds, so a chunk's
    context always comes from the one chunk before it. ``_chunk`` ids follow
    time order; a copy's ``_home`` differs from its ``_chunk``. ``_at`` counts
    seconds from the chunk's start (negative for copies) and ``_length`` is the
    home chunk's length. A row is copied to the next chunk when ``t + reach``
    reaches its start (``>=`` if ``inclusive``, else ``>``).
    """
    df = events.withColumn("_cell", floor_div(f"`{t}`", chunk_seconds))
    most_parts = max(1, chunk_seconds // (reach + 1))
    parts = F.least(F.lit(most_parts), F.ceil(F.col("_n") / F.lit(rows_per_chunk)))
    hot = (
        df.groupBy(key, "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_chunk)
        .select(key, "_cell", F.floor(F.lit(chunk_seconds) / parts).cast("long").alias("_width"))
    )
    # Every hot cell holds more than rows_per_chunk rows, so the list is
    # short; it is broadcast once its length is known to be small and joined
    # by a shuffle otherwise. Without any, each cell is one chunk.
    n_hot = hot.count()
    df = df.withColumn("_offset", F.pmod(F.col(t), F.lit(chunk_seconds)))
    if n_hot:
        df = df.join(F.broadcast(hot) if n_hot <= MAX_BROADCAST_CELLS else hot, on=[key, "_cell"], how="left")
        width = F.coalesce(F.col("_width"), F.lit(chunk_seconds).cast("long"))
        last_part = F.floor(F.lit(chunk_seconds) / width) - 1
        part = F.least(F.floor(F.col("_offset") / width), last_part)
    else:
        width, last_part, part = F.lit(chunk_seconds).cast("long"), F.lit(0), F.lit(0)
    offset = F.col("_offset")
    end = F.when(part == last_part, chunk_seconds).otherwise((part + 1) * width)
    home = F.col("_cell") * most_parts + part
    following = F.when(part == last_part, (F.col("_cell") + 1) * most_parts).otherwise(home + 1)
    own = F.struct(home.alias("_chunk"), (offset - part * width).alias("_at"))
    copy = F.struct(following.alias("_chunk"), (offset - end).alias("_at"))
    reaches = (offset + reach >= end) if inclusive else (offset + reach > end)
    return (
        df.withColumns({"_home": home, "_length": end - part * width})
        .select("*", F.inline(F.when(reaches, F.array(own, copy)).otherwise(F.array(own))))
        .drop("_cell", "_width", "_offset")
    )


def consecutive_pairs(
    events: DataFrame,
    key: str,
    t: str,
    seq: str,
    is_fail: str,
    within: int = 20,
    inclusive: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Adjacent failure pairs closer than ``within`` seconds (or equal if inclusive).

    Returns ``key, first_seq, seq, first_time, last_time``.
    """
    chunk_seconds = max(chunk_seconds, within)
    df = _chunked(
        events.select(key, t, seq, is_fail), key, t, within, chunk_seconds, inclusive, rows_per_chunk
    )
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(t), F.col(seq))
    df = df.select(
        "*",
        F.lag(is_fail).over(w).alias("_prev_fail"),
        F.lag(t).over(w).alias("_prev_t"),
        (F.col("_at") - F.lag("_at").over(w)).alias("_step"),
        F.lag(seq).over(w).alias("_prev_seq"),
    )
    close = (F.col("_step") <= within) if inclusive else (F.col("_step") < within)
    return df.where(IS_HOME).where(F.col(is_fail) & F.col("_prev_fail") & close).select(
        F.col(key),
        F.col("_prev_seq").alias("first_" + seq),
        F.col(seq),
        F.col("_prev_t").alias("first_time"),
        F.col(t).alias("last_time"),
    )


def burst_groups(
    events: DataFrame,
    key: str,
    t: str,
    is_fail: str,
    gap: int = 2,
    min_count: int = 2,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Failure groups by flush deadline.

    Returns ``key, opened, first_time, last_time, fail_count``, where ``opened``
    is the time of the event that set the deadline ``gap`` seconds later.
    """
    chunk_seconds = max(chunk_seconds, gap + 1)
    df = _chunked(
        events.select(key, t, is_fail), key, t, gap, chunk_seconds, True, rows_per_chunk
    )
    w = Window.partitionBy(key, "_chunk").orderBy("_at").rangeBetween(-gap, 0)
    df = df.withColumn("opened", F.col(t) - (F.col("_at") - F.min("_at").over(w)))
    return (
        df.where(IS_HOME).where(F.col(is_fail))
        .groupBy(key, "opened")
        .agg(
            F.min(t).alias("first_time"),
            F.max(t).alias("last_time"),
            F.count(F.lit(1)).alias("fail_count"),
        )
        .where(F.col("fail_count") >= min_count)
    )


def bursts(events: DataFrame, key: str, t: str, is_fail: str, **rule: int) -> DataFrame:
    """Failure groups by flush deadline. Returns ``key, first_time, last_time, fail_count``."""
    return burst_groups(events, key, t, is_fail, **rule).drop("opened")


# ---------------------------------------------------------------- anchored


def _failure_runs(df: DataFrame, key: str, t: str, seq: str, is_fail: str, gap: int) -> DataFrame:
    """Runs of close failures in each chunk, as a list of their seconds.

    ``_run`` 0 goes on from the chunk ``_before``. ``_passes`` marks a run that
    ends close enough to the chunk's end to go on in the next one. Single
    failures that touch neither border are left out: they pair with nothing.
    """
    w = Window.partitionBy(key, "_chunk").orderBy(t, seq)
    joins = F.col(is_fail) & F.lag(is_fail).over(w) & (F.col("_at") - F.lag("_at").over(w) <= gap)
    df = df.select(
        "*",
        F.coalesce(joins, F.lit(False)).alias("_joins"),
        F.lag("_home").over(w).alias("_before"),
        (F.lead(t).over(w).isNull() & (F.col("_length") - F.col("_at") <= gap)).alias("_passes"),
    )
    starts = F.when(F.expr(IS_HOME) & ~F.col("_joins"), 1).otherwise(0)
    df = df.withColumns({"_run": F.sum(starts).over(w), "_joined": F.lead("_joins", 1, False).over(w)})
    df = df.where(IS_HOME).where(F.col(is_fail) & (F.col("_joins") | F.col("_joined") | F.col("_passes")))
    seconds = df.groupBy(key, "_chunk", "_run", "_at", "_length").agg(
        F.first(t).alias("t"), F.sort_array(F.collect_list(seq)).alias("seqs"),
        F.min("_before").alias("_before"), F.max("_passes").alias("_passes"))
    return (
        seconds.groupBy(key, "_chunk", "_run", "_length")
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("_at").alias("at"), "t", "seqs"))).alias("_seconds"),
            F.min("_before").alias("_before"), F.max("_passes").alias("_passes"))
        .withColumn("_before", F.when(F.col("_run") == 0, F.col("_before")))
    )


def _carried_anchors(runs: DataFrame, key: str, gap: int) -> DataFrame:
    """``key, _before, _carried``: seconds between the anchor that leaves a chunk and its end.

    A run tries every anchor that can come in (none, or 1 to ``gap`` seconds
    before the chunk). Following an account's border-crossing runs in time
    order then picks the one that did; there is one entry for each such chunk,
    however many events it holds.
    """
    outcome = f"""transform(sequence(0, {gap}), c -> aggregate(
        _seconds, cast(if(c = 0 or _run > 0, null, -c) as bigint), (a, s) -> if(s.at <= a + {gap}, a, s.at),
        a -> cast(if(_length - a <= {gap}, _length - a, 0) as int)))"""
    borders = runs.where("_passes").groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col("_chunk").alias("chunk"), F.col("_before").alias("before"), F.expr(outcome).alias("outcomes")))).alias("_borders"))
    leaves = "b.outcomes[if(b.before = acc.chunk, acc.carried, 0)]"
    followed = F.expr(f"""aggregate(
        _borders,
        named_struct('chunk', cast(null as bigint), 'carried', 0, 'found', cast(array() as array<struct<_before: bigint, _carried: int>>)),
        (acc, b) -> named_struct('chunk', b.chunk, 'carried', {leaves},
            'found', concat(acc.found, array(named_struct('_before', b.chunk, '_carried', {leaves})))),
        acc -> acc.found)""")
    return borders.select(key, F.inline(followed)).where("_carried > 0")


def anchored_pairs(
    events: DataFrame,
    key: str,
    t: str,
    seq: str,
    is_fail: str,
    gap: int = 2,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Failures paired with their episode's anchor. Returns ``key, seq, first_time, last_time``."""
    chunk_seconds = max(chunk_seconds, gap + 1)
    df = _chunked(events.select(key, t, seq, is_fail), key, t, gap, chunk_seconds, True, rows_per_chunk)
    runs = _failure_runs(df, key, t, seq, is_fail, gap)
    runs = runs.join(_carried_anchors(runs, key, gap), [key, "_before"], "left")
    anchors = F.expr(f"""aggregate(
        _seconds,
        named_struct('a', cast(-_carried as bigint), 'found', cast(array() as array<bigint>)),
        (acc, s) -> named_struct('a', if(s.at <= acc.a + {gap}, acc.a, s.at),
            'found', concat(acc.found, array(if(s.at <= acc.a + {gap}, acc.a, s.at)))),
        acc -> acc.found)""")
    seconds = runs.select(key, F.explode(F.arrays_zip(F.col("_seconds").alias("s"), anchors.alias("anchor"))).alias("_"))
    seconds = seconds.select(key, "_.s.*", "_.anchor")
    # The failure that becomes the anchor pairs with the others of its second only.
    paired = F.expr("if(anchor = at, slice(seqs, 2, size(seqs)), seqs)")
    return seconds.select(
        key, F.explode(paired).alias(seq), (F.col("t") - (F.col("at") - F.col("anchor"))).alias("first_time"),
        F.col("t").alias("last_time"),
    )
