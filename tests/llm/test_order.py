"""The order of mixed documents in the tokens made from them."""

import corpus_pipeline
from pulseboard.llm import bpe
from pulseboard.llm.staging import stored


def test_tokens_keep_the_order_of_the_mixed_table(spark, monkeypatch):
    # Later files are larger, so that they are read first.
    docs = spark.range(400).selectExpr("id as doc_id", "'s' as source", "repeat(uuid(), int(id)) as text")
    mixed = stored(docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"), "mixed")
    monkeypatch.setattr(corpus_pipeline.jobs, "default_vocabulary", lambda: "")
    monkeypatch.setattr(bpe, "round_trip", lambda docs, _: docs.selectExpr("*", "array(1) as ids", "text as decoded"))
    tokens = stored(corpus_pipeline.tokenize(spark, mixed, ""), "tokens")
    assert [r.doc_id for r in mixed.collect()] != list(range(400))
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == list(range(400))
