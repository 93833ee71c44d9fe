"""Lines at times that no timestamp can hold must not stop the item jobs."""

from pulseboard.plans import hot_items, ingest
from pulseboard.plans.merges import merge_rankings, read_rankings
from pulseboard.sources.streams import BEHAVIOR_LINES_SCHEMA
from pulseboard.sources.topics import unkeyed_records
from pulseboard.streaming import jobs, rankings

# Made-up lines: one ordinary time, one in microseconds, the smallest bigint.
LINES = [
    ("a.csv", 1, "1,10,5,pv,1717400000"),
    ("a.csv", 2, "1,11,5,pv,1717400000000000"),
    ("a.csv", 3, "1,12,5,pv,-9223372036854775808"),
]


def test_batch_ranks_the_rest_and_lists_them(spark, scratch_dir):
    spark.createDataFrame(LINES, BEHAVIOR_LINES_SCHEMA).write.parquet(f"{scratch_dir}/behavior_files.parquet")
    ranked = hot_items.hot_items_file_backfill(spark, scratch_dir)
    assert {r.item_id for r in ranked.collect()} == {10} and ranked.count() == 12
    assert {r.line_no for r in ingest.untimed_page_views(spark, scratch_dir).collect()} == {2, 3}
    assert ingest.behavior_ingest(spark, scratch_dir).count() == 3
    assert ingest.late_page_views(spark, scratch_dir).count() == 0


def test_stream_ranks_the_rest(spark, scratch_dir):
    views = spark.createDataFrame(
        [(10, "pv", 1717400000), (11, "pv", 1717400000000000), (12, "pv", -(2**63)), (13, "pv", 1717500000)],
        "item_id long, behavior string, ts long",
    )
    views.write.parquet(f"{scratch_dir}/source")
    source = spark.readStream.schema(views.schema).parquet(f"{scratch_dir}/source")
    jobs.await_all(rankings.start_item_window_counts(source, f"{scratch_dir}/out"))
    rows = spark.read.parquet(f"{scratch_dir}/out/counts").collect()
    assert {r.item_id for r in rows} == {10} and len(rows) == 12


def test_a_batch_that_comes_again_corrects_its_old_windows(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    schema = "item_id long, t long"
    old = [(1, 1717400000), (2, 1717400000), (9, 1717400000000000)]
    for rows in (old, [(1, 1717400000)]):
        merge_rankings(spark, store, spark.createDataFrame(rows, schema), "day1", "item_id", "view_count", 3600, 300)
    found = read_rankings(spark, store, "item_id", "view_count").collect()
    assert {r.item_id for r in found} == {1} and len(found) == 12


def test_a_files_lines_are_sent_by_one_task_in_order(spark):
    rows = [(f"f{i % 5}", i, f"f{i % 5}:{i:04d}") for i in range(400)]
    lines = spark.createDataFrame(rows, BEHAVIOR_LINES_SCHEMA).repartition(7)
    parts = [[r.value for r in part] for part in unkeyed_records(lines, ["file_name", "line_no"]).rdd.glom().collect()]
    assert all(part == sorted(part) for part in parts)
    homes = [{v.split(":")[0] for v in part} for part in parts if part]
    assert sum(map(len, homes)) == 5
