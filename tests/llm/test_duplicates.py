"""Near-duplicate search and line dedup against brute force on small tables."""

import hashlib
from collections import Counter

import numpy as np

import pytest

from pulseboard.llm import covertree, lines, simhash
from pulseboard.llm.components import Forest, components


def classes(n, linked):
    """Smallest member in reach for each of n positions."""
    root = list(range(n))
    while True:
        new = [min([root[i], *(root[j] for j in range(n) if linked[i][j])]) for i in range(n)]
        if new == root:
            return root
        root = new


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(500, 560)] + [(9, 9), (8, 7), (8, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 100 for i in range(101, 141)} | {i: 7 for i in range(500, 560)} | {8: 7}
    assert {r.node: r.root for r in found} == want and len(found) == len(want)


def test_forest_names_groups_by_smallest_position():
    forest = Forest(6)
    forest.link(np.array([5, 4, 1]), np.array([4, 2, 0]))
    assert forest.root.tolist() == [0, 0, 2, 3, 2, 2]


def test_fingerprints_within_four_bits_all_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = [int(b) for b in base]
    for b in base:  # up to five changed bits, so that some pairs just miss
        for k in range(1, 6):
            prints.append(int(b) ^ sum(1 << int(x) for x in rng.choice(63, k, replace=False)))
    prints = sorted(set(prints))
    want = classes(len(prints), [[(a ^ b).bit_count() <= 4 for b in prints] for a in prints])
    table = spark.createDataFrame([(p,) for p in prints], "f long")
    for rows_per_block in (8192, 3):
        edges = simhash.fingerprint_links(table, 4, rows_per_block)
        roots = {r.node: r.root for r in components(edges).collect()}
        assert [roots.get(p, p) for p in prints] == [prints[i] for i in want]


def test_documents_get_classes_and_one_of_each_stays(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, 1), (2, long + " more", 2), (9, long, 3), (4, None, 4), (3, "", 5), (8, "A b", 6), (7, "a  B\n", 7), (None, "c d", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (5, 2, 9)] == [2, 2, 2]
    assert found[4].component_id == 3 and found[4].fingerprint == "0" * 16
    assert found[8].component_id == 7
    kept = simhash.one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 7, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_link_exactly_at_the_threshold_rule(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(size=8) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3, 0.4, 0.5, 0)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8, []]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    want = classes(len(x), linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for rows_per_block in (8192, 10):
        found = {r.vec_id: r for r in covertree.linked_vectors(table, 0.9, rows_per_block).collect()}
        assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
        assert [found[i].component_id for i in range(len(x))] == want
        assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(rows)))
    assert covertree.linked_vectors(table.limit(0)).count() == 0


def test_dense_groups_link_through_tree_levels():
    rng = np.random.default_rng(2)
    x = np.concatenate([c + rng.normal(size=(150, 16)) * 0.12 for c in rng.normal(size=(4, 16))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = covertree.Links(x, np.ones(len(x)), 0.9)
    tree = [covertree.Node(x, np.arange(len(x)), 0, 2.0)]
    links.traverse(tree, tree, both=False)
    assert (links.count == (x @ x.T >= 0.9).sum(axis=1) - 1).all()


@pytest.mark.parametrize("common", [10_000, 3, 0])
def test_shared_lines_go_everywhere(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    # Made-up texts: a notice in ten documents with odd case and spacing, one line in nine.
    texts = [f"Own {i}\n  NOTICE all\t\n\nnine" if i < 9 else f"notice ALL\nown {i}\r" for i in range(10)]
    texts += [None, "", "only\nonly", "É\né"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for batches in (1, 5):
        found = {r.doc_id: r for r in lines.drop_shared_lines(docs, batches=batches).collect()}
        for i, text in enumerate(texts):
            all_lines = (text or "").split("\n")
            kept = [x for x in all_lines if not key(x) or counts[key(x)] < 10]
            assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    report = {r.doc_id: r.kept_sha256 for r in lines.line_report(docs).collect()}
    assert report[10] == hashlib.sha256(b"").hexdigest()
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    # Made-up texts: copies under one id, copies without id, one id for two different texts.
    words = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    rows = [(1, words[0]), (1, words[0]), (2, words[0]), (None, words[1]), (None, words[1]), (3, words[2]), (3, words[3]), (4, words[3])]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, f int")
    kept = simhash.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("1", words[0]), ("None", words[1]), ("3", words[2]), ("3", words[3])])
    unique = docs.where("doc_id in (2, 4)")
    assert simhash.one_per_class(unique).count() == 2


def test_repeated_rows_count_as_documents_of_their_own(spark):
    docs = spark.createDataFrame([(i, f"notice\nown {i}") for i in range(5)] + [(None, "notice")], "doc_id long, text string")
    kept = lines.drop_shared_lines(docs.union(docs)).collect()
    assert sorted((r.doc_id or 9, r.text) for r in kept) == sorted([(i or 9, f"own {i}") for i in range(5)] * 2 + [(9, "")] * 2)


def test_compacted_runs_hold_each_line_once(spark):
    runs = lines.LineRuns(spark, min_docs=100, fanout=3)
    batch = spark.range(40).selectExpr("id AS h1", "CAST(id % 7 AS int) AS h2")
    for _ in range(5):
        runs.add(batch)
    try:
        assert [len(level) for level in runs.levels] == [2, 1]
        compacted = spark.table(runs.levels[1][0]).collect()
        assert len(compacted) == 40 and {r.n_docs for r in compacted} == {3}
        runs.min_docs = 5
        assert runs.frequent().count() == 40
    finally:
        runs.close()
