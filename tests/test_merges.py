"""Merging new events into a ranking store equals ranking everything at once."""

import random

import pytest

from pyspark.sql import functions as F

from pulseboard.operators.sliding import sliding_window_counts, top_n_per_window
from pulseboard.plans import merges
from pulseboard.plans.merges import add_days, compact_rankings, files_per_day, merge_rankings, read_rankings


def test_merge_equals_full_ranking(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", "d"]), rng.randint(0, 20000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, t long")
    old, new = df.where("t < 12000"), df.where("t >= 11000 OR k = 'a'")
    first_part = df.where("t < 12000 AND NOT (t >= 11000 OR k = 'a')")
    store = f"{scratch_dir}/store"
    merge_rankings(spark, store, first_part, "old", "k", "cnt", 600, 60, 3)
    before = {r["window_end"] for r in spark.read.parquet(f"{store}/rankings")
              .where(F.col("window_date") == "1970-01-01").select("window_end").collect()}
    assert before
    merge_rankings(spark, store, new, "new", "k", "cnt", 600, 60, 3)
    merge_rankings(spark, store, new, "new", "k", "cnt", 600, 60, 3)  # a rerun changes nothing
    got = sorted(tuple(r) for r in read_rankings(spark, store, "k", "cnt")
                 .select(F.unix_seconds("window_end"), "rank", "k", "cnt").collect())
    whole = first_part.unionByName(new)
    want = sorted(tuple(r) for r in top_n_per_window(
        sliding_window_counts(whole, "k", "t", 600, 60, "cnt"), "k", "cnt", 3).select(
        "window_end_s", "rank", "k", "cnt").collect())
    assert got == want
    assert old.count() > 0


def contents(spark, store):
    return sorted(tuple(r) for r in read_rankings(spark, store, "k", "cnt")
                  .select(F.unix_seconds("window_end"), "rank", "k", "cnt").collect())


def files(spark, store):
    return set(spark.read.parquet(f"{store}/rankings").inputFiles())


def stop(*args):
    raise KeyboardInterrupt


def test_merges_write_only_windows_of_new_events_and_count_once_finished(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"

    def merge(rows, batch):
        merge_rankings(spark, store, spark.createDataFrame(rows, "k string, t long"), batch, "k", "cnt", 120, 60, 3)

    merge([("a", 5), ("b", 70), ("a", 3000), ("c", 86400 * 2 + 1)], "first")
    before, written = contents(spark, store), files(spark, store)
    with monkeypatch.context() as patched:
        patched.setattr(merges, "append_table", stop)
        with pytest.raises(KeyboardInterrupt):
            merge([("b", 3010), ("b", 3011)], "second")
    assert contents(spark, store) == before
    stopped = files(spark, store)
    merge([("b", 3010), ("b", 3011)], "second")
    after = contents(spark, store)
    assert after == sorted([r for r in before if r[0] not in (3060, 3120)] + [
        (end, rank, k, n) for end in (3060, 3120) for rank, k, n in [(1, "b", 2), (2, "a", 1)]])
    assert written < files(spark, store)
    fresh = spark.read.parquet(*(files(spark, store) - stopped))
    assert {r[0] for r in fresh.select(F.unix_seconds("window_end")).collect()} == {3060, 3120}
    # The batch comes again with another event, then with none.
    merge([("b", 9000)], "second")
    assert contents(spark, store) == sorted(before + [(9060, 1, "b", 1), (9120, 1, "b", 1)])
    merge([], "second")
    assert contents(spark, store) == before
    compact_rankings(spark, store)
    assert contents(spark, store) == before
    assert {r["day_files"] for r in files_per_day(spark, store).collect()} == {1}


def test_stopped_compaction_changes_nothing(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"
    rows = [(day * 86400 + i, i, f"k{i}", 9 - i) for day in (3, 4, 5) for i in (1, 2, 3)]
    ranked = spark.createDataFrame(rows, "s long, rank int, k string, cnt long").selectExpr(
        "timestamp_seconds(s) AS window_end", "rank", "k", "cnt")
    add_days(spark, store, ranked.where("day(window_end) = 4").coalesce(1))
    add_days(spark, store, ranked.where("day(window_end) > 4").repartitionByRange(3, "rank"))
    with monkeypatch.context() as patched:
        patched.setattr(merges, "append_table", stop)
        with pytest.raises(KeyboardInterrupt):
            compact_rankings(spark, store)
    assert contents(spark, store) == sorted(rows)
    assert sorted(r["day_files"] for r in files_per_day(spark, store).collect()) == [1, 3, 3]
    one_file_day = [f for f in files(spark, store) if "1970-01-04" in f]
    compact_rankings(spark, store)
    compacted = files(spark, store)
    compact_rankings(spark, store)
    assert files(spark, store) == compacted
    assert one_file_day == [f for f in compacted if "1970-01-04" in f]
    assert contents(spark, store) == sorted(rows)
    assert {r["day_files"] for r in files_per_day(spark, store).collect()} == {1}
