"""One job per operator over the corpus tables in a folder.

Each function reads whole tables (``documents``, ``labels``, ``embeddings``,
``pages``) and returns the operator's result with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import bpe, covertree, infill, lines, mixing, packing, pii, quality, scoring, simhash, toxicity, warc
from pulseboard.sources.tables import read_table


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def listed(docs: DataFrame, ids: DataFrame, most_sent: int = 2_000_000) -> DataFrame:
    """Documents whose ``doc_id`` is in ``ids``.

    A list of at most ``most_sent`` ids goes to every task, so that no text
    has to move; a longer one is joined by a shuffle.
    """
    ids = ids.select("doc_id").distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= most_sent else ids, "doc_id", "left_semi")


def quality_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more each document reads like the documents labelled as good than like the corpus."""
    docs = read_table(spark, source_dir, "documents")
    good = read_table(spark, source_dir, "labels").where("quality = 1")
    return scoring.cross_entropy_difference(docs, listed(docs, good))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return covertree.linked_vectors(read_table(spark, source_dir, "embeddings"), least_cosine=0.9)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts, to compare corpora and vocabularies."""
    return bpe.digests(read_table(spark, source_dir, "documents"), default_vocabulary())


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when lines found in ten or more documents go."""
    return lines.line_report(read_table(spark, source_dir, "documents"), min_docs=10, min_chars=1)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading order of all documents with small sources lifted to the root of their size."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source")
    return mixing.in_order(mixing.interleave(docs, power=0.5))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside a held-out fifth of the labels."""
    return toxicity.score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def packed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed training rows of 2,048 tokens."""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack_tokens(docs, row_length=2048, tokens="text", vocabulary=default_vocabulary())


def near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: four-word shingles, four bits."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every page's record."""
    return warc.archive_round_trip(read_table(spark, source_dir, "pages"), least_bytes=100)


def infill_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, sizes and digests of every document's fill-in-the-middle example."""
    return infill.with_digests(infill.fill_in_middle(read_table(spark, source_dir, "documents")))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by fixed rules, and the places of all redactions."""
    return pii.redaction_report(read_table(spark, source_dir, "documents"))
