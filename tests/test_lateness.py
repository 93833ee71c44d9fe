"""Running maximum of earlier rows, checked against a plain loop."""

import random

import pytest

from pulseboard.operators.lateness import chunk_by_rows, max_before


def brute_force(rows):
    """{(group, pos): max value among earlier rows of the group, or None}."""
    out = {}
    for g in {r[0] for r in rows}:
        best = None
        for _, pos, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            out[(g, pos)] = best
            if v is not None:
                best = v if best is None else max(best, v)
    return out


def make_rows(positions_for, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", "c"]:
        for pos in positions_for(rnd):
            # Repeated values, nulls and falling values all occur.
            v = rnd.choice([None, 5, 5, rnd.randint(-50, 50), rnd.randint(0, 10**12)])
            rows.append((g, pos, v))
    rows.append(("lone", 7, None))
    return rows


@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_dense_positions_match_loop(spark, chunk):
    rows = make_rows(lambda rnd: rnd.sample(range(1, 40), 25), seed=chunk)
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = max_before(df, ["g"], "pos", "v", "w", rows_per_chunk=chunk, dense_positions=True)
    result = {(r.g, r.pos): r.w for r in got.collect()}
    assert result == brute_force(rows)


@pytest.mark.parametrize("chunk", [1, 2, 5])
def test_sparse_positions_match_loop(spark, chunk):
    # Positions far apart and negative, as ids can be.
    rows = make_rows(
        lambda rnd: rnd.sample(range(-(2**62), 2**62, 2**55), 20), seed=10 + chunk
    )
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = max_before(df, ["g"], "pos", "v", "w", rows_per_chunk=chunk)
    result = {(r.g, r.pos): r.w for r in got.collect()}
    assert result == brute_force(rows)


def test_whole_feed_without_groups(spark):
    rows = [("x", p, v) for p, v in [(3, 1), (1, 9), (2, None), (8, 4), (5, 12), (9, 2)]]
    df = spark.createDataFrame(rows, "g string, pos long, v long").drop("g")
    got = max_before(df, [], "pos", "v", "w", rows_per_chunk=2)
    result = {r.pos: r.w for r in got.collect()}
    assert result == {1: None, 2: 9, 3: 9, 5: 9, 8: 12, 9: 12}


def test_one_outlying_id_leaves_chunks_even(spark):
    ids = [*range(2000), 2**62, -(2**62)]
    df = spark.createDataFrame([(i,) for i in ids], "pos long")
    rows = chunk_by_rows(df, "pos", 100).collect()
    sizes = {}
    for r in rows:
        sizes[r["_chunk"]] = sizes.get(r["_chunk"], 0) + 1
    assert len(rows) == len(ids) and len(sizes) >= 20 and max(sizes.values()) <= 200
    in_order = [r["_chunk"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert in_order == sorted(in_order)
