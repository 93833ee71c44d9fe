"""Streaming jobs over record folders the tests write themselves."""

from pulseboard.sources.formats import BEHAVIOR_TYPED, parse_behavior, rejected_lines, typed
from pulseboard.sources.streams import BEHAVIOR_LINES_SCHEMA, record_stream
from pulseboard.streaming import jobs

# Made-up behaviour lines: good rows, a repeated row, an empty line, a null
# line, a short row and a row with a non-numeric id.
LINES = [
    ("a.csv", 1, "1,10,100,pv,1511658000"),
    ("a.csv", 2, "1,10,100,pv,1511658000"),
    ("a.csv", 3, ""),
    ("a.csv", 4, None),
    ("b.csv", 1, "2,20,200,buy"),
    ("b.csv", 2, "x,20,200,pv,1511658060"),
    ("b.csv", 3, "3,30,300,cart,1511658120"),
]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_captured_lines_arrive_once_across_restarts(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    spark.createDataFrame([], BEHAVIOR_LINES_SCHEMA).write.parquet(f"{source}/0")
    stream = record_stream(spark, f"{source}/*", BEHAVIOR_LINES_SCHEMA)
    position = ["file_name", "line_no"]

    jobs.await_all(jobs.capture_lines(stream, out, position))
    spark.createDataFrame(LINES[:4], BEHAVIOR_LINES_SCHEMA).write.parquet(f"{source}/1")
    jobs.await_all(jobs.capture_lines(stream, out, position))
    spark.createDataFrame(LINES[4:], BEHAVIOR_LINES_SCHEMA).write.parquet(f"{source}/2")
    jobs.await_all(jobs.capture_lines(stream, out, position))
    jobs.await_all(jobs.capture_lines(stream, out, position))

    got = spark.read.parquet(f"{out}/lines")
    assert got.columns == ["file_name", "line_no", "line"]
    key = lambda r: (r[0], r[1], r[2] or "")
    assert sorted(map(tuple, got.collect()), key=key) == sorted(LINES, key=key)


def test_streamed_landing_matches_batch_parse(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    lines = spark.createDataFrame(LINES, BEHAVIOR_LINES_SCHEMA)
    lines.write.parquet(f"{source}/0")
    stream = record_stream(spark, f"{source}/*", BEHAVIOR_LINES_SCHEMA)
    jobs.await_all(jobs.land_behavior_lines(stream, out))

    batch = parse_behavior(lines)
    position = ["file_name", "line_no"]
    assert _rows(spark.read.parquet(f"{out}/typed"), BEHAVIOR_TYPED) == _rows(
        typed(batch, BEHAVIOR_TYPED), BEHAVIOR_TYPED)
    rejects = spark.read.parquet(f"{out}/rejects")
    expected = rejected_lines(batch, position)
    assert rejects.count() == expected.count() > 0
    assert _rows(rejects, position) == _rows(expected, position)
