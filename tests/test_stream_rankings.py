"""Streamed hot items count every page view in a window or list it as late for it."""

from collections import Counter

from pyspark.sql import functions as F

from pulseboard.sources.streams import ACCESS_LINES_SCHEMA, BEHAVIOR_LINES_SCHEMA
from pulseboard.streaming import rankings
from pulseboard.streaming.rankings import (
    FILE_POSITION,
    HOT_ITEMS,
    TOPIC_POSITION,
    start_hot_items_job,
    start_rankings,
    start_url_rankings,
)

# Made-up page views: (item, epoch second) per arrival. The last arrival closes all windows.
ARRIVALS = [
    [(1, 1000), (1, 1400), (2, 4000), (3, -200)],
    [(2, 1000), (1, 3900), (3, 9000), (2, 100)],
    [],
    [(3, 5500), (3, 8900), (1, 9100), (1, 9100), (2, 9001)],
    [(9, 90000)],
]


def expected():
    mark, counts, late = None, Counter(), []
    for a, views in enumerate(ARRIVALS):
        for i, (item, t) in enumerate(views):
            ends = [(t // 300 + k) * 300 for k in range(1, 13)]
            missed = [e for e in ends if mark is not None and e <= mark]
            counts.update((e, item) for e in ends if e not in missed)
            if missed:
                late.append((f"{a}.csv", i, len(missed)))
        mark = max([t for _, t in views] + ([] if mark is None else [mark]), default=None)
    top = []
    for end in {e for e, _ in counts if e <= mark}:
        ranked = sorted((-n, item) for (e, item), n in counts.items() if e == end)[:3]
        top += [(end, r, item, -n) for r, (n, item) in enumerate(ranked, 1)]
    return sorted(top), sorted(late)


def test_views_are_counted_or_late(spark, scratch_dir):
    source, out = f"{scratch_dir}/lines", f"{scratch_dir}/out"
    for a, views in enumerate(ARRIVALS):
        rows = [(f"{a}.csv", i, f"7,{item},1,pv,{t}") for i, (item, t) in enumerate(views)]
        rows.append((f"{a}.csv", 99, "no view"))
        spark.createDataFrame(rows, BEHAVIOR_LINES_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(BEHAVIOR_LINES_SCHEMA).parquet(source)
        for query in start_hot_items_job(stream, out):
            query.awaitTermination()
        # Panes of closed windows are not read again, and gone with the next batch but one.
        panes = spark.read.parquet(f"{out}/_state/panes")
        if views:
            mark = max(t for rows in ARRIVALS[: a + 1] for _, t in rows)
            assert all(r.pane_start > mark - 3600 for r in panes.where(f"open = 'true' and batch = {panes.agg({'batch': 'max'}).first()[0]}").collect())
    assert panes.where("open = 'true'").count() < 12 and panes.where("pane_start < 0").count() == 0
    top, late = expected()
    ranked = spark.read.parquet(f"{out}/rankings").selectExpr("unix_seconds(window_end)", "rank", "item_id", "view_count")
    assert sorted(map(tuple, ranked.collect())) == top
    listed = spark.read.parquet(f"{out}/late").select("file_name", "line_no", "missed_windows")
    assert sorted(map(tuple, listed.collect())) == late and len(late) > 3


def test_topic_lines_keep_their_position(spark, scratch_dir):
    source, out = f"{scratch_dir}/lines", f"{scratch_dir}/out"
    schema = "topic string, partition int, offset long, line string"
    # Made-up records: two views, one at a time beyond any timestamp, one null, and one that closes all windows.
    arrivals = [
        [("t", 0, 5, "7,1,1,pv,1000"), ("t", 1, 9, "7,2,1,pv,9223372036854775807"), ("t", 0, 6, None)],
        [("t", 0, 8, "7,1,1,pv,1000"), ("t", 1, 12, "7,9,1,pv,90000")],
    ]
    for rows in [*arrivals, []]:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        for query in start_hot_items_job(stream, out, TOPIC_POSITION):
            query.awaitTermination()
    ranked = spark.read.parquet(f"{out}/rankings")
    # The first batch closed no window of its own view, so both views at 1000 count.
    assert {(r.item_id, r.view_count) for r in ranked.collect()} == {(1, 2)} and ranked.count() == 12
    position = lambda table: [tuple(r)[:3] for r in spark.read.parquet(f"{out}/{table}").collect()]
    assert position("rejects") == [("t", 0, 6)]
    assert position("untimed") == [("t", 1, 9)]
    reports = [r.report for r in spark.read.parquet(f"{out}/reports").orderBy("window_end").collect()]
    text = "".join(r.value for r in spark.read.text(f"{out}/report_text/*", wholetext=True).collect())
    assert len(reports) == 12 and text == "".join(reports)


def test_each_line_is_parsed_once(spark, scratch_dir):
    parsed = spark.sparkContext.accumulator(0)

    def seconds(line):
        parsed.add(1)
        return int(line) if line.isdigit() else None

    def parse(batch):
        timed = batch.withColumn("t", F.udf(seconds, "long").asNondeterministic()("line"))
        return timed.withColumns({"item_id": F.col("line_no"), "accepted": F.col("t").isNotNull()})

    rows = [("a.csv", 1, "1000"), ("a.csv", 2, "90000"), ("a.csv", 3, "no time"), ("a.csv", 4, str(2**62))]
    spark.createDataFrame(rows, BEHAVIOR_LINES_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    stream = spark.readStream.schema(BEHAVIOR_LINES_SCHEMA).parquet(f"{scratch_dir}/lines")
    for query in start_rankings(stream, HOT_ITEMS, parse, FILE_POSITION, f"{scratch_dir}/out"):
        query.awaitTermination()
    table = lambda name: [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/{name}").drop("batch").collect()]
    assert table("rejects") == [("a.csv", 3, "no time")] and table("untimed") == [("a.csv", 4, 4, 2**62)]
    assert len(table("rankings")) == 12 and parsed.value == len(rows)


def test_urls_that_cannot_rank_are_not_sorted(spark, scratch_dir, monkeypatch):
    # Made-up requests: busy URLs with ties, many rare ones, late ones in the second arrival; the last closes all windows.
    first = [(url, t) for t in range(0, 1800, 20) for url in ("/b", "/a", "/d", "/c?q=ü")] + [(f"/rare{t}", t) for t in range(0, 1800, 9)]
    second = [("/late", 1100), ("/late", 1300), ("/d", 1795), ("/d", 1799), ("/alone", 3000)]
    arrivals = [first, second, [("/end", 80000)]]
    mark, counts = None, Counter()
    for requests in arrivals:
        counts.update((end, url) for url, t in requests for end in range(t // 5 * 5 + 5, t // 5 * 5 + 605, 5) if mark is None or end > mark)
        mark = max(t for _, t in requests)
    by_end = {}
    for (end, url), n in counts.items():
        if end <= mark:
            by_end.setdefault(end, []).append((-n, url))
    want = sorted((end, i, url, -n) for end, urls in by_end.items() for i, (n, url) in enumerate(sorted(urls)[:3], 1))
    sorted_rows, rank = [], rankings.top_n_per_window

    def seen(able, *args):
        sorted_rows.append(able.count())
        return rank(able, *args)

    monkeypatch.setattr(rankings, "top_n_per_window", seen)
    for a, requests in enumerate(arrivals):
        lines = [f"192.0.2.1 - - 01/01/1970:{t // 3600:02}:{t // 60 % 60:02}:{t % 60:02} +0000 GET {url}" for url, t in requests if t < 80000]
        lines += ["192.0.2.1 - - 01/01/1970:22:13:20 +0000 GET /end"] if a == 2 else ["no request", ""]
        rows = [(f"{a}.log", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/lines")
        stream = spark.readStream.schema(ACCESS_LINES_SCHEMA).parquet(f"{scratch_dir}/lines")
        for query in start_url_rankings(stream, f"{scratch_dir}/out"):
            query.awaitTermination()
    ranked = spark.read.parquet(f"{scratch_dir}/out/rankings").selectExpr("unix_seconds(window_end)", "rank", "url", "request_count")
    assert sorted(map(tuple, ranked.collect())) == want
    assert sum(sorted_rows) < sum(end <= mark for end, _ in counts) / 2
