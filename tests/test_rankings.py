"""Sliding-window counts and top-N against hand-worked windows and a brute-force count."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pulseboard.operators import sliding
from pulseboard.operators.sliding import sliding_window_counts, top_n_of_windows, top_n_per_window
from pulseboard.plans.hot_items import rank_items, select_page_views

B = 1704067200  # 2024-01-01 00:00:00 UTC


def behaviour(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")


def test_item_windows_by_hand(spark):
    rows = [(1, 10, 1, "pv", B), (1, 10, 1, "pv", B + 10), (2, 20, 1, "pv", B + 20),
            (3, 30, 2, "pv", B + 30), (3, 30, 2, "buy", B + 40), (4, 40, 2, "pv", B + 299),
            (5, 40, 2, "pv", B + 300), (6, 40, 2, "pv", B + 301), (7, 50, 2, "PV", B + 5)]
    ranked = rank_items(select_page_views(behaviour(spark, rows))).withColumn("end", F.unix_seconds("window_end"))
    got = {}
    for r in ranked.collect():
        got.setdefault(r["end"] - B, []).append((r["rank"], r["item_id"], r["view_count"]))
    assert len(ranked.collect()) == 37
    assert sorted(got[300]) == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    for end in range(600, 3601, 300):
        assert sorted(got[end]) == [(1, 40, 3), (2, 10, 2), (3, 20, 1)]
    assert got[3900] == [(1, 40, 2)]


@pytest.mark.parametrize("size,slide", [(60, 5), (3600, 300), (10, 10)])
def test_sliding_counts_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    # Includes negative and zero times and one hot key.
    rows = [(rng.choice(["hot"] * 5 + list("abcdefg")), rng.randint(-200, 5000)) for _ in range(800)]
    want = Counter()
    for k, t in rows:
        for i in range(1, size // slide + 1):
            want[((t // slide + i) * slide, k)] += 1
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r["window_end_s"], r["k"]): r["cnt"]
           for r in sliding_window_counts(df, "k", "t", size, slide).collect()}
    assert got == dict(want)
    ranked = top_n_per_window(sliding_window_counts(df, "k", "t", size, slide), "k", "cnt", 3)
    best = {}
    for (end, k), c in want.items():
        best.setdefault(end, []).append((-c, k))
    want_top = {(end, i + 1, k, -c) for end, v in best.items() for i, (c, k) in enumerate(sorted(v)[:3])}
    got_top = {(r["window_end_s"], r["rank"], r["k"], r["cnt"]) for r in ranked.collect()}
    assert got_top == want_top


@pytest.mark.parametrize("size,slide", [(600, 5), (3600, 300), (35, 5), (10, 10)])
def test_only_keys_that_can_rank_are_expanded(spark, monkeypatch, size, slide):
    rng = random.Random(slide)
    # Few busy keys with equal counts in many windows, many rare ones, and a stretch with two keys only.
    rows = [(k, t) for t in range(-700, 4000, 7) for k in ("b", "a", "d", "c")]
    rows += [(f"rare{rng.randint(0, 400)}", rng.randint(-700, 4000)) for _ in range(800)]
    rows += [("x", 9000), ("y", 9001), ("y", 9002)]
    df = spark.createDataFrame(rows, "k string, t long")
    counts = sliding_window_counts(df, "k", "t", size, slide)
    want = top_n_per_window(counts, "k", "cnt", 3)
    sorted_rows = []

    def seen(able, *args):
        sorted_rows.append(able.count())
        return top_n_per_window(able, *args)

    monkeypatch.setattr(sliding, "top_n_per_window", seen)
    got = top_n_of_windows(df, "k", "t", size, slide).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    if size == 600:
        assert sorted_rows[0] < counts.count() / 5


def test_panes_are_shuffled_once_for_both_uses(spark, scratch_dir):
    spark.range(300).selectExpr("cast(id % 7 as string) k", "id * 5 t").write.parquet(f"{scratch_dir}/events")
    ranked = top_n_of_windows(spark.read.parquet(f"{scratch_dir}/events"), "k", "t", 600, 5)
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1
