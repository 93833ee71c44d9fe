"""Find stretches of a text that repeat themselves word for word, and cut the repeats.

A run is a stretch of words with a period q (words q apart are equal) that holds
the period several times over and cannot be extended. Runs are found from the
text's suffixes: suffixes that share a long beginning form a class, and classes
are united in order of falling shared length, as Kruskal joins edges. Every class
keeps its positions in order. When a union makes positions i < j neighbours and
their distance is within the shared length L, words i to j + L have period j - i.
The shared length is exact at that moment and no smaller period can come between
the two positions, so a run shows up once, at its start, with its whole length.

Words that cannot lie in a run are set aside first: a run's short word windows all
occur again inside it.

Null and empty texts have no words and no runs. Rows are judged one by one, so
repeated rows and null ids each give a row of their own.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
NARROWINGS = 8
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUNS_SQL = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Positions:
    """Positions of one class in order, in blocks so that adding to a large class stays cheap."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.size = 1

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position; returns its neighbours on both sides."""
        blocks = self.blocks
        b = max(bisect_right(blocks, position, key=lambda block: block[0]) - 1, 0) if len(blocks) > 1 else 0
        block = blocks[b]
        i = bisect_right(block, position)
        before = block[i - 1] if i else None
        after = block[i] if i < len(block) else blocks[b + 1][0] if b + 1 < len(blocks) else None
        block.insert(i, position)
        self.size += 1
        if len(block) > BLOCK:
            blocks[b : b + 1] = [block[: BLOCK // 2], block[BLOCK // 2 :]]
        return before, after

    def unite(self, smaller: "Positions") -> list[tuple[int, int]]:
        """Take in another class; returns the pairs of neighbours that were in different ones."""
        if smaller.size == 1:
            added = smaller.blocks[0]
        else:
            added = list(chain.from_iterable(smaller.blocks))
        pairs, last = [], None
        for position, following in zip(added, [*added[1:], None]):
            before, after = self.add(position)
            if before is not None and before != last:
                pairs.append((before, position))
            if after is not None and (following is None or after < following):
                pairs.append((position, after))
            last = position
        return pairs


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """Suffix starts in the order of the suffixes, by doubling the compared length."""
    rank, n, step = np.unique(ids, return_inverse=True)[1], len(ids), 1
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        step *= 2
        if step >= n or rank[order[-1]] == n - 1:
            return order


def shared_lengths(ids: list[int], order: list[int]) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order``."""
    n = len(ids)
    previous = [-1] * n
    for a, b in zip(order, order[1:]):
        previous[b] = a
    by_start, shared = [0] * n, 0
    for i, j in enumerate(previous):
        if j < 0:
            shared = 0
            continue
        most = n - max(i, j)
        while shared < most and ids[i + shared] == ids[j + shared]:
            shared += 1
        by_start[i] = shared
        shared = max(shared - 1, 0)
    return np.array(by_start)[order]


@cache
def least_shared(least_length: int, least_repeats: int, periods: int = 1) -> int:
    """The fewest words that remain of a run without its first few periods."""
    return min(max(least_length, least_repeats * q) - periods * q for q in range(1, least_length + 1))


def runs_in_stretch(words: np.ndarray, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by uniting suffix classes."""
    order, ids = suffix_order(words), words.tolist()
    shared = shared_lengths(ids, order.tolist())
    edges = np.argsort(-shared, kind="stable")
    edges = edges[: int((shared >= least_shared(least_length, least_repeats)).sum())]
    classes = {}
    owner = list(range(len(ids)))
    starts = order.tolist()

    def find(x: int) -> int:
        while owner[x] != x:
            owner[x] = x = owner[owner[x]]
        return x

    found = []
    for edge, length in zip(edges.tolist(), shared[edges].tolist()):
        a, b = find(edge - 1), find(edge)
        large, small = (classes.pop(x, None) or Positions(starts[x]) for x in (a, b))
        if large.size < small.size:
            large, small = small, large
        for i, j in large.unite(small):
            period = j - i
            if length + period >= max(least_length, least_repeats * period) and (i == 0 or ids[i - 1] != ids[j - 1]):
                found.append((i, length + period, period))
        owner[b] = a
        classes[a] = large
    return found


def stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches of words whose windows of ``width`` words all occur again in the same stretch.

    Windows are compared by hash: two that collide only make a stretch longer.
    """
    n = len(words) - width + 1
    if n < 2:
        return []
    window = np.zeros(n, np.uint64)
    for k in range(width):
        window = window * np.uint64(0x9E3779B97F4A7C15) + words[k : n + k].astype(np.uint64)
    at, part = np.arange(n), np.zeros(n, np.uint64)
    for _ in range(NARROWINGS):
        _, kind, times = np.unique(window ^ part * np.uint64(0xD6E8FEB86659FD93), return_inverse=True, return_counts=True)
        again = times[kind] > 1
        if again.all():
            break
        at, window = at[again], window[again]
        part = np.cumsum(np.diff(at, prepend=-1) > 1).astype(np.uint64)
    cuts = np.flatnonzero(np.diff(at) > 1)
    firsts, lasts = at[np.r_[0, cuts + 1]] if len(at) else [], at[np.r_[cuts, len(at) - 1]] if len(at) else []
    return [(int(a), int(b) + width) for a, b in zip(firsts, lasts)]


def runs(words: list, least_length: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of words, by start, then period."""
    seen: dict = {}
    ids = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    if len(seen) == len(words):
        return []
    # Windows of this width that start in a run's middle still have a copy one period before or after.
    width = least_shared(least_length, least_repeats, periods=2) + 1
    return sorted(
        (a + start, length, period)
        for a, b in stretches(ids, width)
        for start, length, period in runs_in_stretch(ids[a:b], least_length, least_repeats)
    )


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def with_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed``, replacing columns of those names.

    ``runs`` lists start (word number from 0), length and period of every run of
    at least ``least_length`` words that holds its period ``least_repeats`` times
    or more; ``collapsed`` is the text without the words that only repeat, joined
    by one space. Words are separated by ASCII white space.
    """
    if least_repeats < 2 or least_length < 2:
        raise ValueError("a run holds its period at least twice")

    @F.arrow_udf(f"runs {RUNS_SQL}, collapsed string")
    def scan(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for value in texts:
            words = (value.as_py() or "").encode().split()
            found.append(runs(words, least_length, least_repeats))
            collapsed.append(b" ".join(without_repeats(words, found[-1]) if found[-1] else words))
        listed = [[dict(zip(("start", "length", "period"), run)) for run in row] for row in found]
        return pa.StructArray.from_arrays(
            [pa.array(listed, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    scanned = docs.select(*(docs[c] for c in docs.columns if c not in ("runs", "collapsed")), scan(text).alias("_found"))
    return scanned.select("*", "_found.runs", "_found.collapsed").drop("_found")


def run_report(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """How much every document repeats itself: number of runs, the longest one, and digests.

    Of equally long runs the first is named. Without any run its columns are null.
    """
    found = with_runs(docs.select("doc_id", "text"), least_length, least_repeats)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("n"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.s")).alias("start"),
        F.col("_longest.n").alias("length"),
        (-F.col("_longest.p")).alias("period"),
        F.expr("1000 * _longest.n div -_longest.p").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
