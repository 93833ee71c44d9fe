"""SimHash near-duplicates found by pigeonring filtering.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Two fingerprints at most ``max_bits`` apart are linked.
The 64 bits form a ring of ``max_bits + 1`` segments. By the pigeonring
principle some segment starts a chain in which the first k segments together
differ in at most k * max_bits / (max_bits + 1) bits, for every k. The first
segment of such a chain is equal in both fingerprints, so equal segments give
the candidates, and the chain's other budgets drop most of them before the
full distance is taken.

Equal fingerprints are merged before any comparing. Null and empty texts have
fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import Forest, components
from pulseboard.llm.staging import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs))
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(count), shingles)), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprints of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return run(text)


def ring(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of each segment; widths differ by one at most."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def chain_masks(max_bits: int) -> np.ndarray:
    """For each first segment, the bits of its chains of 2, 3, ... segments."""
    bits = [((1 << width) - 1) << shift for shift, width in ring(max_bits)]
    n = len(bits)
    return np.array(
        [[reduce(int.__or__, (bits[(s + j) % n] for j in range(k))) for k in range(2, n)] for s in range(n)],
        dtype=np.uint64,
    ).reshape(n, -1)


def linked_within(
    prints: np.ndarray, segment: np.ndarray, value: np.ndarray, max_bits: int, forest: Forest
) -> None:
    """Link rows of equal segment and value, sorted by both, that pass every chain budget.

    Compares each row with the row 1, 2, ... places on, for all groups at once.
    """
    masks = chain_masks(max_bits)
    at = np.arange(len(prints))
    step = 1
    while True:
        at = at[at + step < len(prints)]
        at = at[(segment[at] == segment[at + step]) & (value[at] == value[at + step])]
        if not len(at):
            return
        differ, first, near = prints[at] ^ prints[at + step], segment[at], at
        for k in range(masks.shape[1]):
            keep = np.bitwise_count(differ & masks[first, k]) <= (k + 2) * max_bits // (max_bits + 1)
            differ, first, near = differ[keep], first[keep], near[keep]
        near = near[np.bitwise_count(differ) <= max_bits]
        forest.link(near, near + step)
        step += 1


def fingerprint_links(prints: DataFrame, max_bits: int, rows_per_block: int = 8192) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints ``f`` within ``max_bits`` bits.

    A segment value shared by more than ``rows_per_block`` fingerprints is cut
    into blocks, and each pair of blocks is a group of its own.
    """
    keys = F.array(*(
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("f", shift).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i, (shift, width) in enumerate(ring(max_bits))
    ))
    rows = prints.select("f", F.explode(keys).alias("key")).select("f", "key.*")
    sizes = rows.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("f"), "blocks").cast("int")
    rows = (
        rows.join(sizes, ["segment", "value"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("f", "segment", "value", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = ["segment", "value", "lo", "hi"]
        held: list[pd.DataFrame] = []

        def edges(rows: pd.DataFrame) -> pd.DataFrame:
            forest, f = Forest(len(rows)), rows["f"].to_numpy()
            block = rows.groupby(group, sort=False).ngroup().to_numpy()
            linked_within(f.view(np.uint64), rows["segment"].to_numpy(), block, max_bits, forest)
            moved = np.flatnonzero(forest.root != np.arange(len(rows)))
            return pd.DataFrame({"a": f[moved], "b": f[forest.root[moved]]}).drop_duplicates()

        for rows in batches:
            if rows.empty:
                continue
            last = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy()
            cut = len(rows) if not last.all() else 0
            cut = int(np.flatnonzero(~last)[-1]) + 1 if cut else 0
            if cut or (held and (held[-1][group].iloc[-1] != rows[group].iloc[0]).any()):
                yield edges(pd.concat([*held, rows.iloc[:cut]], ignore_index=True))
                held = []
            held.append(rows.iloc[cut:])
        if held:
            yield edges(pd.concat(held, ignore_index=True))

    width = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(width, "segment", "value", "lo", "hi")
    return dealt.sortWithinPartitions("segment", "value", "lo", "hi").mapInPandas(search, "a long, b long")


def classified(docs: DataFrame, shingle_words: int, max_bits: int, key: str, text: str) -> DataFrame:
    """``key``, fingerprint ``f``, the smallest fingerprint ``root`` of its class and the smallest key in it."""
    prints = stored(docs.select(key, fingerprint_column(F.col(text), shingle_words).alias("f")), "simhash")
    classes = prints.groupBy("f").agg(F.min(key).alias("least"))
    links = fingerprint_links(classes.select("f"), max_bits)
    roots = components(links, "simhash-links").withColumnsRenamed({"node": "f"})
    classes = classes.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(classes.select("f", "root").join(least, "root"), "f")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and duplicate class of every document.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key in reach over links. Rows with a null key take part too; they
    get the class of their fingerprint.
    """
    return classified(docs, shingle_words, max_bits, key, text).select(
        key, F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_class(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate class, whole: the one with the smallest key.

    Where rows share that key, or all of a class have none, one of them stays.
    """
    found = stored(classified(docs, shingle_words, max_bits, key, text), "simhash-classes")
    chosen = found.where(F.col(key).eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min_by(F.struct(key, "f"), "f").alias("_")).select("_.*")
    shared = found.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1)).select(key)
    same = lambda left, right: left[key].eqNullSafe(right[key])
    kept = docs.join(chosen.join(shared, same(chosen, shared), "left_anti"), key, "left_semi")
    if shared.isEmpty():
        return kept
    # A key of several rows does not name a document, so these are also told apart by fingerprint.
    rows = docs.join(shared, same(docs, shared), "left_semi").select(
        F.struct(*docs.columns).alias("doc"), F.col(key).alias("key"), fingerprint_column(F.col(text), shingle_words).alias("f"))
    chosen = chosen.select(F.col(key).alias("k"), F.col("f").alias("g"))
    rows = rows.join(chosen, F.col("key").eqNullSafe(F.col("k")) & (F.col("f") == F.col("g")), "left_semi")
    return kept.unionByName(rows.dropDuplicates(["key", "f"]).select("doc.*"))
