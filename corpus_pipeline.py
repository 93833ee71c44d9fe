"""Prepare a document table for training, stage by stage.

Toxic documents go, then lines that many documents share, then near copies of
documents; what is left is put in an order that mixes its sources, and turned
into tokens. Each stage's result is written before the next one reads it, so a
lost executor never costs more than one stage. ``run`` applies all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm import bpe, jobs, lines, mixing, simhash, toxicity
from pulseboard.llm.staging import stored, with_position
from pulseboard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score stays below 0.5."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines found in ten or more documents out of every text."""
    return lines.drop_shared_lines(docs, min_docs=10, min_chars=1).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.one_per_class(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Order all documents so that every stretch of rows holds its sources by weight."""
    return mixing.in_order(mixing.interleave(docs, power=0.5)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text.

    Sorted by ``position``, the documents are in the order of the mixed table.
    """
    coded = bpe.round_trip(with_position(docs), jobs.default_vocabulary())
    return coded.selectExpr(
        "doc_id", "source", "ids", "size(ids) as n_tokens", "decoded <=> coalesce(text, '') as decodes", "position"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
