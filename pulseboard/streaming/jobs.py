"""Streaming jobs: raw lines or typed events in, append-only result tables out.

Most sinks are parquet file sinks with their own checkpoint, so each output
row is committed exactly once: after a stop, a restart on the same
checkpoint resumes at the first uncommitted micro-batch, and readers of the
folder see only committed files. ``trigger`` is passed to
``writeStream.trigger`` (``{"availableNow": True}`` drains what is there and
stops; ``{"processingTime": "1 minute"}`` runs continuously).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.sources.formats import (
    ACCESS_TYPED,
    BEHAVIOR_TYPED,
    LOGIN_TYPED,
    parse_access_log,
    parse_behavior,
    parse_login,
    rejected_lines,
    typed,
)
from pulseboard.streaming.detectors import RULES, start_detector
from pulseboard.streaming.rankings import TOPIC_POSITION

AVAILABLE_NOW = {"availableNow": True}


def sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
         name: str | None = None) -> StreamingQuery:
    """Append ``df`` to the parquet folder ``path``; offsets and commits under ``checkpoint``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop, raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------- ingest


def land_stream(parsed: DataFrame, typed_cols: list[str], position: list[str], out_dir: str,
                trigger: dict | None = None) -> list[StreamingQuery]:
    """Typed rows to ``out_dir/typed``, rejected lines to ``out_dir/rejects``."""
    return [
        sink(typed(parsed, typed_cols), f"{out_dir}/typed", f"{out_dir}/_checkpoints/typed",
             trigger),
        sink(rejected_lines(parsed, position), f"{out_dir}/rejects",
             f"{out_dir}/_checkpoints/rejects", trigger),
    ]


def land_behavior_lines(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    return land_stream(parse_behavior(lines), BEHAVIOR_TYPED, ["file_name", "line_no"], out_dir,
                       trigger)


def land_access_lines(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    return land_stream(parse_access_log(lines), ACCESS_TYPED, ["log_file", "line_no"], out_dir,
                       trigger)


def land_login_lines(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    return land_stream(parse_login(lines), LOGIN_TYPED, ["line_no", "received_at"], out_dir,
                       trigger)


def capture_lines(lines: DataFrame, out_dir: str, position: list[str] | None = None,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Raw text lines and their source position to ``out_dir/lines``, unparsed.

    ``position`` names the columns that place a line in its source (topic,
    partition and offset for ``topic_stream``). A topic read starts at the
    latest offsets on its first run; the checkpoint under
    ``out_dir/_checkpoints/lines`` then carries the offsets, so a restart
    resumes after the last committed record and reads each record once.
    """
    cols = position or TOPIC_POSITION
    return [sink(lines.select(*cols, "line"), f"{out_dir}/lines",
                 f"{out_dir}/_checkpoints/lines", trigger)]


# ---------------------------------------------------------------- logins


def start_login_detector(events: DataFrame, rule: str, out_dir: str,
                         trigger: dict | None = None):
    """One detector (burst, anchored or consecutive) over typed login events."""
    return [start_detector(events, rule, out_dir, trigger=trigger)]


def start_login_alert_lines(events: DataFrame, out_dir: str, seq: str = "event_id",
                            trigger: dict | None = None):
    """All three detectors; their alerts and text lines land side by side under ``out_dir``."""
    return [start_detector(events, rule, out_dir, seq, trigger=trigger) for rule in RULES]


def start_login_watch(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Raw login feed: quarantine, and all three detectors with their alerts as text files."""
    parsed = parse_login(lines)
    events = typed(parsed, LOGIN_TYPED)
    return [
        sink(rejected_lines(parsed, ["line_no", "received_at"]), f"{out_dir}/rejects",
             f"{out_dir}/_checkpoints/rejects", trigger),
        *start_login_alert_lines(events, out_dir, "line_no", trigger),
    ]


def audit_rows(parsed: DataFrame) -> DataFrame:
    """Accepted login lines, labelled ``input``."""
    return typed(parsed, LOGIN_TYPED).select(
        F.lit("input").alias("label"), "line_no", "user_id", "ip", "event_type", "event_time"
    )


def start_login_input_audit(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    return [sink(audit_rows(parse_login(lines)), f"{out_dir}/audit",
                 f"{out_dir}/_checkpoints/audit", trigger)]


def start_login_consecutive_job(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Raw login feed: quarantine, labelled input audit, consecutive-failure alert lines."""
    parsed = parse_login(lines)
    events = typed(parsed, LOGIN_TYPED)
    return [
        sink(rejected_lines(parsed, ["line_no", "received_at"]), f"{out_dir}/rejects",
             f"{out_dir}/_checkpoints/rejects", trigger),
        sink(audit_rows(parsed), f"{out_dir}/audit", f"{out_dir}/_checkpoints/audit", trigger),
        start_detector(events, "consecutive", out_dir, "line_no", "alerts", trigger),
    ]
