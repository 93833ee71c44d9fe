"""Repeated stretches against a search of every start and period."""

import hashlib
import random

import pytest

from pulseboard.llm import periodic


def plain_runs(words, least_length, least_repeats):
    """Every maximal stretch of every period, leaving out those that have a smaller one."""
    n, found = len(words), {}
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least_length, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rng):
    words = []
    while len(words) < rng.choice([0, 3, 10, 60, 150]):
        part = rng.choices("abc", k=rng.choice([1, 1, 2, 3, 7]))
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
    return words


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (10, 3), (5, 5)])
def test_runs_equal_a_search_of_all_periods(least):
    rng = random.Random(sum(least))
    for _ in range(400):
        words = made_up_words(rng)
        assert periodic.runs(words, *least) == plain_runs(words, *least)


def test_one_word_over_and_over():
    assert periodic.runs(["a"] * 50_000) == [(0, 50_000, 1)]
    assert periodic.runs([*"xy" * 3000, "z", *"xy" * 3000]) == [(0, 6000, 2), (6001, 6000, 2)]


def test_documents_keep_one_copy_of_what_repeats(spark):
    # Made-up texts: repeats of one and of two words, none, empty, null, and a repeated row with a null id.
    texts = {1: "so " * 9 + "it goes", 2: "a b c\n" * 5, 3: "no repeats here", 4: "", 5: None}
    rows = [*((i, t, "x") for i, t in texts.items()), (None, texts[1], "y"), (None, texts[1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.with_runs(docs).collect()]
    so = ([(0, 9, 1)], "so it goes")
    assert sorted(found, key=str) == sorted(
        [(1, *so), (2, [(0, 10, 2)], "a b c"), (3, [], "no repeats here"), (4, [], ""), (5, [], ""), (None, *so), (None, *so)], key=str)
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(report[2])[1:] == (1, 0, 10, 2, 5000, digest("0,10,2\n"), digest("a b c"))
    assert tuple(report[5])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic.run_report(docs.limit(0)).count() == 0
