"""Drop lines that many documents share.

How many documents hold each line is kept in levels of sorted runs. A run is a
table bucketed and sorted by line hash. Documents come in batches; each batch
drops by a merge anti-join the lines that a run already knows to be frequent,
counts the rest and adds its own run. When a level holds ``fanout`` runs, they
are merged into one run of the next level. So no batch rewrites what earlier
batches counted, and a key is read from a handful of runs.

A line's key is the line without white space at both ends and with A-Z in lower
case. Null and empty texts are one empty line. Every input row counts as a
document, repeated rows and rows without an id included.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.staging import stored

KEY = ["h1", "h2"]
# A line is common if at least one in this many line rows is that line.
COMMON = 10_000
BLANK = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    lowered = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(lowered, F.lit(BLANK))


def key_hash(key: Column) -> Column:
    """96 bits of a line key; equal keys of different lines would need both hashes to agree."""
    return F.struct(F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))


class LineRuns:
    """Document counts of line hashes in levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = counts.select(*KEY, "n_docs").repartition(self.buckets, *KEY)
        dealt.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        # Merge joins, not a union: Spark takes a union of bucketed tables to be bucketed
        # even where it reads them without their buckets, and then adds up too little.
        runs = [self.spark.table(name) for name in names]
        while len(runs) > 1:
            one, other = runs[0], runs[1].withColumnRenamed("n_docs", "n_other")
            total = F.coalesce("n_docs", F.lit(0)) + F.coalesce("n_other", F.lit(0))
            runs = [*runs[2:], one.join(other, KEY, "full").select(*KEY, total.alias("n_docs"))]
        return runs[0]

    def add(self, lines: DataFrame) -> None:
        """Count a batch that has one row for each document and different line in it."""
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"))
        for name in self.names():
            counts = counts.join(self.spark.table(name).where(F.col("n_docs") >= self.min_docs), KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merged(merged), level + 1)
            self._drop(merged)
            level += 1

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def frequent(self) -> DataFrame:
        """Hashes and ``n_docs`` of the lines found in at least ``min_docs`` documents."""
        return self._merged(self.names()).where(F.col("n_docs") >= self.min_docs)

    def close(self) -> None:
        self._drop(self.names())
        self.levels = [[]]


def with_frequent(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose hash is in ``frequent``, however many rows share one hash.

    Hashes that make up a share of at least 1 / ``COMMON`` of all rows cannot be more
    than ``COMMON``. They go to every task, so their rows stay where they are; only
    rows of rarer hashes are shuffled to meet theirs.
    """
    is_common = F.col("n_docs") * COMMON >= lines.count()
    common = F.broadcast(frequent.where(is_common).select(*KEY))
    rare = frequent.where(~is_common).select(*KEY)
    return lines.join(common, KEY, "left_semi").union(lines.join(common, KEY, "left_anti").join(rare, KEY, "left_semi"))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, text: str = "text"
) -> DataFrame:
    """Remove every line whose key is in at least ``min_docs`` documents.

    Keys shorter than ``min_chars`` code points stay. The result has the
    columns of ``docs`` with the shortened text, and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of those names.
    """
    spark = docs.sparkSession
    # What a row loses depends on its text alone, so equal rows may share an address.
    address = F.xxhash64(*[c for c in ("doc_id", text) if c in docs.columns])
    keys = F.filter(F.transform(text_lines(F.col(text)), line_key), lambda k: F.length(k) >= min_chars)
    lines = stored(
        docs.select(
            address.alias("address"),
            F.pmod(address, F.lit(batches)).cast("int").alias("batch"),
            F.explode(F.array_distinct(F.transform(keys, key_hash))).alias("key"),
        ).select("address", "batch", "key.*"),
        "lines",
    )
    runs = LineRuns(spark, min_docs)
    try:
        for batch in range(batches):
            runs.add(lines.where(F.col("batch") == batch))
        frequent = stored(runs.frequent(), "frequent-lines")
    finally:
        runs.close()
    hits = stored(
        with_frequent(lines, frequent).groupBy("address").agg(F.collect_set(F.struct(*KEY)).alias("hits")),
        "shared-lines",
    )

    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), address.alias("address"))
    found = whole.join(hits, "address", "left").withColumn("lines", text_lines(F.col("doc")[text]))
    shared = lambda line: F.array_contains(F.col("hits"), key_hash(line_key(line)))
    kept = F.when(F.col("hits").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~shared(line) | (F.length(line_key(line)) < min_chars))
    )
    found = found.withColumn("kept", kept)
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return found.select(
        *others,
        F.array_join("kept", "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def line_report(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Lines, dropped lines and digest of the remaining text for every document."""
    kept = drop_shared_lines(docs.select("doc_id", "text"), min_docs, min_chars)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
