"""Scoring, quality, toxicity and mixing on made-up documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from pulseboard.llm import boosting, mixing, quality, scoring, toxicity


def test_trees_respect_order_and_learn():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + rng.normal(size=3000) * 0.3 > 0).astype(int)
    trees = boosting.fit_trees(x, y, [1, 0, -1])
    fresh = rng.normal(size=(2000, 3))
    truth = fresh[:, 0] + np.sin(3 * fresh[:, 1]) > 0
    assert ((trees.probability(fresh) > 0.5) == truth).mean() > 0.9
    for column, sign in ((0, 1), (2, -1)):
        grid = np.repeat(fresh[:50], 40, axis=0)
        grid[:, column] = np.tile(np.linspace(-3, 3, 40), 50)
        assert (sign * np.diff(trees.margin(grid).reshape(50, 40), axis=1) >= -1e-12).all()


def test_isotonic_points_never_fall():
    _, level = boosting.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0, 1, 0, 1, 1]))
    assert (np.diff(level) >= 0).all() and level.tolist() == [0, 0.5, 1, 1] or level.tolist() == [0, 0.5, 1]


def repeated_words(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_statistics_equal_plain_counts():
    random.seed(2)
    for n in (0, 1, 3, 4, 40, 200):
        words = random.choices(["a", "b", "ça", "#x", "<<"], k=n)
        text = "".join(w + random.choice([" ", "\n", "\t ", "\n\n"]) for w in words)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert quality.statistics(text)[0] == [
            n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_words(words),
        ]


# Made-up words; the "insults" mark the toxic half.
PLAIN = [f"word{i}" for i in range(300)]
INSULTS = ["zorgly", "blenko", "quaffy"]


def made_up_documents(spark, n=400):
    random.seed(4)
    rows, labels = [], []
    for i in range(n):
        toxic, good = i % 4 == 0, i % 3 > 0
        words = random.choices(PLAIN, k=90) if good else [w + "#*#" for w in random.choices(PLAIN, k=90)]
        if toxic:
            words[10:60:10] = random.choices(INSULTS, k=5)
        rows.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    rows += [(n, None), (n + 1, "")]
    return (
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_toxicity_on_held_out_documents(spark):
    docs, labels = made_up_documents(spark)
    found = toxicity.score_documents(docs, labels).collect()
    fresh = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in fresh]) > 0.95
    assert toxicity.without_toxic(docs, labels).count() == sum(r.predicted == 0 for r in found)
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


def test_quality_verdicts(spark):
    docs, labels = made_up_documents(spark)
    found = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert np.mean([found[i].kept == (i % 3 > 0) for i in range(400)]) > 0.95
    assert found[400].base_failed and not found[401].kept


def test_texts_like_the_target_lose_less_under_it(spark):
    random.seed(6)
    rows = [(i, " ".join(random.choices(PLAIN[:150] if i % 2 else PLAIN[150:], k=60))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, " ")], "doc_id long, text string")
    found = scoring.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 and doc_id < 150")).collect()
    fresh = [r for r in found if 150 <= r.doc_id < 300]
    assert max(r.difference for r in fresh if r.doc_id % 2) < min(r.difference for r in fresh if r.doc_id % 2 == 0)
    assert all(r.difference is None and r.n_words == 0 for r in found if r.doc_id >= 300)
    assert scoring.cross_entropy_difference(docs.limit(0), docs.limit(0)).count() == 0


def plain_losses(target, corpus, smoothing):
    """Losses a token of all texts under both bigram models, from counts of everything."""
    words = [[t.lower().split() for t in side] for side in (target, corpus)]
    known, scale, models = {w for side in words for row in side for w in row}, 1.0, []
    total = [sum(map(len, side)) for side in words]
    for side, scale in zip(words, (1.0, total[0] / total[1])):
        single = Counter(w for row in side for w in row)
        pairs = Counter(p for row in side for p in zip([None, *row], row))
        follows = Counter(v for row in side for v in [None, *row][:-1] if row)
        p = {w: (single[w] * scale + 1) / (total[0] + len(known)) for w in known}
        models.append({v: {
            w: (pairs[v, w] * scale + smoothing * p[w]) / (follows[v] * scale + smoothing) for w in known
        } for v in [None, *known]})
    assert all(abs(sum(m[v].values()) - 1) < 1e-9 for m in models for v in m)
    return [[-np.mean([np.log(m[v][w]) for v, w in zip([None, *row], row)]) for row in words[1]] for m in models]


def test_losses_are_those_of_normalised_models_of_all_words(spark, monkeypatch):
    random.seed(8)
    texts = [" ".join(random.choices(PLAIN[:60], [1 / (i + 1) for i in range(60)], k=random.randint(1, 40))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = np.array(plain_losses(texts[:30], texts, 5.0)).T
    for often in (1, 20, 1 << 16):  # no word, some words and all words are frequent
        monkeypatch.setattr(scoring, "OFTEN", often)
        found = scoring.cross_entropy_difference(docs, docs.where("doc_id < 30"), smoothing=5.0).orderBy("doc_id").collect()
        assert np.allclose([(r.target_loss, r.background_loss) for r in found], want, atol=1e-5)


def test_tokens_move_in_little_space(spark):
    random.seed(9)
    texts = [" ".join(random.choices(PLAIN, k=400)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = scoring.learn(docs, docs, "text", 50.0)
    model.pairs, model.pair_n = model.pairs[:0], model.pair_n[:, :0]  # as if no pair were frequent
    tokens = scoring.Tokens(pa.array(texts))
    rows = list(scoring.in_buckets(tokens, *model.frequent_part(tokens, len(texts))[1], 4))
    assert sum(len(place) // 2 for _, _, _, place in rows) == 300 * 400
    assert sum(len(pa.compress(part, "lz4_raw", asbytes=True)) for row in rows for part in row[1:]) < 4 * 300 * 400


def test_rare_words_count_in_a_large_corpus(spark):
    # Two made-up words, each in a few texts only, among three million others.
    filler = spark.range(3000).selectExpr("id as doc_id", "repeat('common ', 1000) as text")
    rare = spark.createDataFrame([(3000 + i, "zorgly" if i % 2 else "blenko") for i in range(4)], "doc_id long, text string")
    found = scoring.cross_entropy_difference(filler.union(rare), rare.where("doc_id = 3001")).where("doc_id >= 3000").collect()
    by_id = {r.doc_id: r.difference for r in found}
    assert by_id[3003] < by_id[3002] - 0.1


def test_schedule_stays_within_one_block_of_every_weight():
    many = [19] + [2] * 19  # the first has a third of all
    for weights, slots in (([1], 50), ([5, 3, 1], 900), ([90, 5, 3, 2], 5000), ([1] * 7, 70), (many, 300_000)):
        whole, share = sum(weights), np.array(weights)
        lanes, turns, at = mixing.schedule(weights, [w * slots // whole + 2 for w in weights])
        done = np.zeros(len(weights), int)
        for t in range(slots):
            assert at[t] == t and turns[t] == done[lanes[t]]
            done[lanes[t]] += 1
            assert t % 97 or (abs(done * whole - share * (t + 1)) < whole).all()


def test_very_many_sources_keep_their_weights():
    # One source takes half of all slots beside a hundred thousand others.
    weights = [100_000.0] + [1.0] * 100_000
    lanes, _, at = mixing.schedule(weights, [100_000] + [1] * 100_000)
    large = np.cumsum(lanes == 0)
    assert (abs(large - (np.arange(200_000) + 1) / 2) < 1).all() and at[-1] == 199_999
    assert mixing.shares([("a", 5), ("b", 1), (None, 1), ("c", 2)], {"a": 0.5, "c": 0.1}, 1) == [0.5, 0.05, 0.05, 0.1]


def test_every_document_is_placed_once(spark, monkeypatch):
    # Columns with names that the operator uses itself stay as they are; two rows are equal.
    rows = [(i, "big" if i % 3 else f"s{i % 7}" if i % 2 else None, 7, "x") for i in range(900)] + [(5, "big", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lane int, slot string")
    for sent in (mixing.MOST_SENT, 2):
        monkeypatch.setattr(mixing, "MOST_SENT", sent)
        placed = mixing.interleave(docs, block_docs=4, rows_per_part=50).collect()
        assert sorted(r.doc_id for r in placed) == sorted([*range(900), 5]) and {r.lane for r in placed} == {7}
        assert len({(r.slot, r.place) for r in placed}) == 901
    assert max(r.place for r in mixing.interleave(docs, block_docs=4, blocks=20).collect()) == 45
    assert mixing.interleave(docs.limit(0)).count() == 0


def test_quality_keeps_ids_exact_and_judges_every_row(spark):
    ids = [2**60 + 1, 2**60 + 2, None, 7, 7]
    docs = spark.createDataFrame([(i, "word " * 60 if i == 7 else " ".join(PLAIN[:60])) for i in ids], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = [(r.doc_id, r.base_failed, r.kept) for r in quality.judge(docs, labels).collect()]
    assert sorted(found, key=str) == sorted([(i, i == 7, i != 7) for i in ids], key=str)
    assert quality.judge(docs.limit(0), labels).count() == 0
