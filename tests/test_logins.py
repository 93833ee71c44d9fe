"""Login detectors: worked examples and random histories against a plain event loop."""

import random

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.sequences import anchored_pairs, bursts, consecutive_pairs
from pulseboard.plans import logins

SCHEMA = "event_id long, user_id long, ip string, event_type string, event_time long"


def frame(spark, histories):
    """histories: {user: "F0 S1 F2"}; event ids follow the written order."""
    rows, eid = [], 0
    for user, text in histories.items():
        for tok in text.split():
            eid += 1
            kind = {"F": "fail", "S": "success"}[tok[0]]
            rows.append((eid, user, "10.0.0.1", kind, int(tok[1:])))
    return spark.createDataFrame(rows, SCHEMA)


EXAMPLES = {
    # case: (history, burst, anchored, consecutive)
    "sample": ("F42 F43 F44", [(42, 44, 3)], [(42, 43), (42, 44)], [(42, 43), (43, 44)]),
    "success between": ("F0 S1 F2", [(0, 2, 2)], [], []),
    "exactly two": ("F0 F2", [(0, 2, 2)], [(0, 2)], [(0, 2)]),
    "over two": ("F0 F3", [], [], [(0, 3)]),
    "under twenty": ("F0 F19", [], [], [(0, 19)]),
    "exactly twenty": ("F0 F20", [], [], []),
    "long run": ("F0 F1 F2 F3 F4", [(0, 2, 3)], [(0, 1), (0, 2), (3, 4)],
                 [(0, 1), (1, 2), (2, 3), (3, 4)]),
    "success sets deadline": ("S0 F2 F3", [], [(2, 3)], [(2, 3)]),
    "same second": ("F0 F0", [(0, 0, 2)], [(0, 0)], [(0, 0)]),
    "out of order": ("F10 F5", [], [], [(5, 10)]),
    "success same second": ("F0 F1 S1 F2", [(0, 2, 3)], [(0, 1)], [(0, 1)]),
}


@pytest.mark.parametrize("case", list(EXAMPLES))
def test_worked_examples(spark, case):
    history, burst, anchored, consecutive = EXAMPLES[case]
    events = frame(spark, {1: history, 2: "S45"})
    got_b = sorted(tuple(r) for r in logins.fail_bursts(events)
                   .select("first_time", "last_time", "fail_count").collect())
    got_a = sorted(tuple(r) for r in logins.fail_anchored(events)
                   .select("first_time", "last_time").collect())
    got_c = sorted(tuple(r) for r in logins.fail_consecutive(events)
                   .select("first_time", "last_time").collect())
    assert got_b == sorted(burst)
    assert got_a == sorted(anchored)
    assert got_c == sorted(consecutive)


def test_null_and_dirty_types_are_non_failures(spark):
    rows = [(1, 1, None, "fail", 0), (2, 1, None, None, 1), (3, 1, None, "fail", 2),
            (4, 1, None, "FAIL", 3), (5, 1, None, " fail", 4), (6, 1, None, "fail", 5)]
    events = spark.createDataFrame(rows, SCHEMA)
    assert logins.fail_consecutive(events).count() == 0
    assert logins.fail_anchored(events).count() == 0


# ---------------------------------------------------------------- plain event loops


def loop_consecutive(evs, within):
    out = []
    evs = sorted(evs, key=lambda e: (e[1], e[0]))
    for a, b in zip(evs, evs[1:]):
        if a[2] and b[2] and b[1] - a[1] < within:
            out.append((a[0], b[0], a[1], b[1]))
    return out


def loop_anchored(evs, gap):
    out, anchor = [], None
    for seq, t, fail in sorted(evs, key=lambda e: (e[1], e[0])):
        if not fail:
            anchor = None
        elif anchor is None or t > anchor + gap:
            anchor = t
        else:
            out.append((seq, anchor, t))
    return out


def loop_bursts(evs, gap):
    """Timers: every event sets one at t + gap; a timer at T flushes failures with t <= T."""
    evs = sorted(evs, key=lambda e: (e[1], e[0]))
    timers = sorted({t + gap for _, t, _ in evs})
    out, pending, i = [], [], 0
    for deadline in timers:
        while i < len(evs) and evs[i][1] <= deadline:
            if evs[i][2]:
                pending.append(evs[i][1])
            i += 1
        if len(pending) >= 2:
            out.append((min(pending), max(pending), len(pending)))
        pending = []
    return out


def random_histories(seed, users=6, events=60, span=40):
    rng = random.Random(seed)
    rows, eid = [], 0
    for u in range(users):
        for _ in range(rng.randint(1, events)):
            eid += 1
            kind = rng.choice(["fail", "fail", "fail", "success", "logout", None, "FAIL"])
            rows.append((eid, u, None, kind, rng.randint(0, span)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "chunk,per_chunk", [(5, 2_000_000), (3600, 2_000_000), (60, 4), (15, 2), (60, 1)]
)
def test_detectors_match_event_loops(spark, seed, chunk, per_chunk):
    rows = random_histories(seed)
    events = spark.createDataFrame(rows, SCHEMA).withColumn(
        "is_fail", F.col("event_type").eqNullSafe("fail")
    )
    per_user = {}
    for eid, u, _, kind, t in rows:
        per_user.setdefault(u, []).append((eid, t, kind == "fail"))

    want_c = sorted((u, *p) for u, evs in per_user.items() for p in loop_consecutive(evs, 20))
    got_c = sorted(tuple(r) for r in consecutive_pairs(
        events, "user_id", "event_time", "event_id", "is_fail", within=20, chunk_seconds=chunk,
        rows_per_chunk=per_chunk,
    ).collect())
    assert got_c == want_c

    want_a = sorted((u, *p) for u, evs in per_user.items() for p in loop_anchored(evs, 2))
    got_a = sorted(tuple(r) for r in anchored_pairs(
        events, "user_id", "event_time", "event_id", "is_fail", gap=2, chunk_seconds=chunk,
        rows_per_chunk=per_chunk,
    ).collect())
    assert got_a == want_a

    want_b = sorted((u, *p) for u, evs in per_user.items() for p in loop_bursts(evs, 2))
    got_b = sorted(tuple(r) for r in bursts(
        events, "user_id", "event_time", "is_fail", gap=2, chunk_seconds=chunk,
        rows_per_chunk=per_chunk,
    ).collect())
    assert got_b == want_b


def test_split_chunks_without_broadcast(spark, monkeypatch):
    from pulseboard.operators import sequences

    # A hot-chunk list longer than the broadcast limit is joined by a shuffle.
    monkeypatch.setattr(sequences, "MAX_BROADCAST_CELLS", 0)
    rows = random_histories(7)
    events = spark.createDataFrame(rows, SCHEMA).withColumn(
        "is_fail", F.col("event_type").eqNullSafe("fail")
    )
    split = sequences._chunked(events, "user_id", "event_time", 2, 15, True, 2)
    starts = {r._chunk for r in split.select("_chunk").distinct().collect()}
    assert len(starts) > 3 and any(s % 15 for s in starts)
    per_user = {}
    for eid, u, _, kind, t in rows:
        per_user.setdefault(u, []).append((eid, t, kind == "fail"))
    want = sorted((u, *p) for u, evs in per_user.items() for p in loop_anchored(evs, 2))
    got = sorted(tuple(r) for r in anchored_pairs(
        events, "user_id", "event_time", "event_id", "is_fail", gap=2, chunk_seconds=15,
        rows_per_chunk=2,
    ).collect())
    assert got == want


# Made-up histories at the ends of the 64-bit range and in microseconds, beside an ordinary one.
EXTREMES = [2**63 - 1, 2**63 - 1, 2**63 - 2, -(2**63), -(2**63), -(2**63) + 1, 1717400000000000, 1717400000000001, 100, 101, 102, 103]


def test_extreme_times_leave_all_alerts_right(spark):
    rows = [(i, u, None, "fail", t) for u in (1, 2) for i, t in enumerate(EXTREMES, 100 * u)]
    events = spark.createDataFrame(rows, SCHEMA)
    for found, loop, gap in (
        (logins.fail_bursts(events), loop_bursts, 2),
        (logins.fail_anchored(events), loop_anchored, 2),
        (logins.fail_consecutive(events), loop_consecutive, 20),
    ):
        want = [(u, *p) for u in (1, 2) for p in loop([(i, t, True) for i, v, _, _, t in rows if v == u], gap)]
        assert sorted(map(tuple, found.collect())) == sorted(want)
