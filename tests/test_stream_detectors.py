"""Streamed login detectors over several arrivals, each a run of its own on one checkpoint."""

import random

import pytest

from pulseboard.plans import logins
from pulseboard.sources.streams import LOGIN_EVENTS_SCHEMA, LOGIN_LINES_SCHEMA
from pulseboard.streaming import jobs
from pulseboard.streaming.detectors import RULES, finish_detector

BATCH = {"burst": logins.fail_bursts, "anchored": logins.fail_anchored, "consecutive": logins.fail_consecutive}


def made_up_arrivals():
    """Logins of a busy and some quiet accounts; each arrival overlaps the one before, the second holds extreme times."""
    rng, arrivals, event_id = random.Random(11), [], 0
    for start in (0, 40, 80, 81):
        rows = []
        for _ in range(70):
            event_id += 1
            kind = rng.choice(["fail"] * 6 + ["success", None])
            rows.append((event_id, rng.choice([1, 1, 1, 2, 3]), None, kind, start + rng.randint(-4, 40)))
        arrivals.append(rows)
    for t in (2**63 - 1, 2**63 - 1, 1717400000000000, 1717400000000001, -(2**63)):
        event_id += 1
        arrivals[1].append((event_id, 9, None, "fail", t))
    return arrivals


@pytest.mark.parametrize("rule", list(RULES))
def test_alerts_of_all_arrivals_equal_one_batch(spark, scratch_dir, rule):
    source, out = f"{scratch_dir}/events", f"{scratch_dir}/out"
    kept, mark = [], None
    for rows in made_up_arrivals():
        in_time = [r for r in rows if mark is None or r[4] >= mark - RULES[rule].disorder]
        kept += in_time
        mark = max([r[4] for r in rows if r[4] < 10**9] + [mark or 0])
        spark.createDataFrame(rows, LOGIN_EVENTS_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LOGIN_EVENTS_SCHEMA).parquet(source)
        jobs.await_all(jobs.start_login_detector(stream, rule, out))
    # Only what can still matter waits: the open seconds, a short memory and times that never come.
    waiting = spark.read.parquet(f"{out}/_state/{rule}/waiting").where("half = 1 and batch = 3")
    assert 0 < waiting.count() and all(r.event_time >= mark - 21 for r in waiting.collect())
    finish_detector(spark, rule, out)
    want = BATCH[rule](spark.createDataFrame(kept, LOGIN_EVENTS_SCHEMA))
    found = spark.read.parquet(f"{out}/{rule}")
    assert sorted(map(tuple, found.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    lines = [r.value for r in spark.read.text(f"{out}/{rule}_text").collect()]
    assert sorted(lines) == sorted(r.line for r in found.collect()) and len(lines) > 10
    assert spark.read.parquet(f"{out}/{rule}_late").count() == sum(map(len, made_up_arrivals())) - len(kept) > 0


def test_watch_sets_broken_lines_aside(spark, scratch_dir):
    # Made-up login lines: two failures in one second, and a line without a time.
    rows = [(1, None, "5,1.1.1.1,fail,100"), (2, None, "5,1.1.1.1,fail,100"), (3, None, "5,1.1.1.1,fail")]
    spark.createDataFrame(rows, LOGIN_LINES_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    lines = spark.readStream.schema(LOGIN_LINES_SCHEMA).parquet(f"{scratch_dir}/lines")
    jobs.await_all(jobs.start_login_watch(lines, f"{scratch_dir}/out"))
    for rule in RULES:
        finish_detector(spark, rule, f"{scratch_dir}/out", "line_no")
        text = [r.value for r in spark.read.text(f"{scratch_dir}/out/{rule}_text").collect()]
        assert text == [f"100,100,{RULES[rule].message}"]
    assert [r.line_no for r in spark.read.parquet(f"{scratch_dir}/out/rejects").collect()] == [3]
