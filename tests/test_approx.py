"""Bounded-error rankings: every guarantee checked against exact counts."""

import random
from collections import Counter, defaultdict

from pulseboard.operators.heavy import approx_frequent, approx_top_n

SIZE, SLIDE = 60, 5


def dense_events(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for t in range(0, 400):
        for _ in range(rng.randint(0, 40)):
            r = rng.random()
            if r < 0.3:
                key = "hot"
            elif r < 0.5:
                key = f"warm{rng.randint(0, 4)}"
            else:
                key = f"tail{rng.randint(0, 3000)}"
            rows.append((key, t))
    return rows, spark.createDataFrame(rows, "k string, t long")


def exact(rows):
    counts = defaultdict(Counter)
    for k, t in rows:
        for i in range(1, SIZE // SLIDE + 1):
            counts[(t // SLIDE + i) * SLIDE][k] += 1
    return counts


def test_top_n_guarantees(spark):
    rows, df = dense_events(spark)
    eps = 0.01
    truth = exact(rows)
    got = defaultdict(list)
    for r in approx_top_n(df, "k", "t", SIZE, SLIDE, n=3, eps=eps).collect():
        got[r["window_end_s"]].append((r["rank"], r["k"], r["est_count"]))
    assert set(got) == set(truth)
    for end, c in truth.items():
        total = sum(c.values())
        e = eps * total
        rep = sorted(got[end])
        assert len(rep) == min(3, len(c))
        assert len({k for _, k, _ in rep}) == len(rep)
        for _, k, est in rep:
            assert c[k] - e <= est <= c[k]
        ests = [est for _, _, est in rep]
        assert ests == sorted(ests, reverse=True)
        ordered = sorted(c.values(), reverse=True)
        c4 = ordered[3] if len(ordered) > 3 else 0
        reported = {k for _, k, _ in rep}
        for k, v in c.items():
            if v > c4 + 2 * e:
                assert k in reported
        for x in reported:
            for y, v in c.items():
                if y not in reported:
                    assert c[x] >= v - 2 * e


def test_frequent_guarantees(spark):
    rows, df = dense_events(spark, seed=11)
    phi, eps = 0.05, 0.01
    truth = exact(rows)
    got = defaultdict(dict)
    for r in approx_frequent(df, "k", "t", SIZE, SLIDE, phi=phi, eps=eps).collect():
        got[r["window_end_s"]][r["k"]] = r["est_count"]
    pruned = False
    for end, c in truth.items():
        total = sum(c.values())
        for k, v in c.items():
            if v >= phi * total:
                assert k in got[end]
        for k, est in got[end].items():
            assert c[k] >= (phi - eps) * total
            assert c[k] - eps * total <= est <= c[k]
            pruned |= est < c[k]
    assert pruned
