"""Interleave sources to target weights by Pfair scheduling.

Each source is cut into blocks of equally many documents. A source of weight w
(its share of all weights) gets its k-th block, from 0, released at slot
floor(k / w) and due by slot ceil((k + 1) / w); in every slot the released block
with the earliest deadline runs. While all sources last, each one's share of the
slots so far differs from its weight by less than one block, however long the
schedule: releases and deadlines follow from the exact weights. Once a source is
used up its slots stay empty and the others keep their proportions. Every document
is placed exactly once.

The schedule has one row for each block. Blocks hold ``block_docs`` documents, or
more where a corpus would have over ``blocks`` of them, so the schedule stays small
enough to make in one place.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_SENT = 200_000


def schedule(weights: list[float], blocks: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, block and slot of every block, in the order of the slots."""
    exact = [Fraction(w) for w in weights]
    scale = max(w.denominator for w in exact)  # floats have powers of two below the line
    parts = [int(w * scale) for w in exact]
    whole = sum(parts)
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    placed = np.empty((3, sum(blocks)), np.int64)
    slot = 0
    for row in range(placed.shape[1]):
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * whole // parts[s]), s, k))
        _, s, k = heapq.heappop(ready)
        placed[:, row] = s, k, slot
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) * whole // parts[s], s, k + 1))
        slot += 1
    return tuple(placed)


def shares(counts: list[tuple], weights: dict[str, float] | None, power: float) -> list[float]:
    """The weight of each (source, documents)."""
    if weights is None:
        return [n**power for _, n in counts]
    given = [max(weights.get(source) or 0.0, 0.0) for source, _ in counts]
    least = min((w for w in given if w), default=1.0)
    return [w or least / given.count(0.0) for w in given]


def interleave(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    power: float = 0.5,
    block_docs: int = 32,
    blocks: int = 1 << 18,
    source: str = "source",
    rows_per_part: int = 2_000,
) -> DataFrame:
    """Give each document its ``slot`` and its ``place`` in the slot's block.

    ``weights`` names the target share of each source; those it leaves out share
    one more weight, as small as the smallest given. Without it a source weighs its
    document count to the given power, which lifts small sources. Null is a source
    like any other, and repeated rows are documents of their own. An empty input
    gives an empty result. Columns called ``slot`` and ``place`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "place")
    name = F.col(source).cast("string")
    counts = docs.groupBy(name.alias("source")).agg(F.count("*").alias("n"))
    # One row for each source, as the schedule has at least one block of each.
    counts = [(r.source, r.n) for r in counts.orderBy(F.desc("n"), F.asc_nulls_first("source")).toLocalIterator()]
    if not counts:
        return docs.withColumns({"slot": F.lit(0).cast("long"), "place": F.lit(0)})
    block_docs = max(block_docs, -(-sum(n for _, n in counts) // blocks))
    lanes, turns, slots = schedule(shares(counts, weights, power), [-(-n // block_docs) for _, n in counts])
    placed = spark.createDataFrame(pa.table({"lane": lanes, "block": turns, "slot": slots}))
    names, sizes = zip(*counts)
    named = pa.table({"name": pa.array(names, pa.string()), "lane": np.arange(len(names)), "parts": [-(-n // rows_per_part) for n in sizes]})

    # A lane's documents are numbered part by part, so a source with a third of
    # all rows is numbered by many tasks.
    plain = [c for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), name.alias("source"), F.xxhash64(*plain).alias("order"))
    same = F.col("source").eqNullSafe(F.col("name"))
    found = rows.join(F.broadcast(spark.createDataFrame(named[:MOST_SENT])), same, "left")
    if len(names) > MOST_SENT:  # the other sources are small, so their rows can meet their names in a shuffle
        rest = found.where("lane is null").select("doc", "source", "order").join(spark.createDataFrame(named[MOST_SENT:]), same)
        found = found.where("lane is not null").unionByName(rest)
    found = found.withColumn("part", F.pmod("order", "parts"))
    before = Window.partitionBy("lane").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("lane", "part").agg(F.count("*").alias("n"))
    starts = starts.select("lane", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("lane", "part").orderBy("order")
    found = found.withColumn("row", F.row_number().over(within) - 1).join(starts, ["lane", "part"])
    number = F.col("row") + F.col("start")
    found = found.select("doc", "lane", F.floor(number / block_docs).alias("block"), (number % block_docs).cast("int").alias("place"))
    return found.join(placed, ["lane", "block"]).select("doc.*", "slot", "place")


def in_order(placed: DataFrame) -> DataFrame:
    """Rows sorted by slot and place, ready to be written as consecutive files."""
    return placed.orderBy("slot", "place")
