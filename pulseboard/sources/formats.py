"""Parsers for the three raw line formats: behaviour CSV, access log, login feed.

Each ``parse_*`` takes a DataFrame with a ``line`` column (plus whatever
position columns identify the line) and returns it with the typed fields and
an ``accepted`` flag. ``typed_*`` and ``rejected_lines`` split that result,
so one parse feeds both the typed table and the quarantine. Everything is a
column expression: the parse runs inside the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.parsing import (
    day_month_year_time,
    epoch_seconds_to_timestamp,
    field,
    java_trim,
    padded_number,
    split_fields,
    strict_long,
)

BEHAVIOR_TYPED = [
    "file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "event_time",
]
ACCESS_TYPED = ["log_file", "line_no", "ip", "user_id", "event_time", "method", "url"]
LOGIN_TYPED = ["line_no", "received_at", "user_id", "ip", "event_type", "event_time"]


def _with_parts(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("_parts", split_fields(F.col("line"), separator))


def _fields_once(df: DataFrame, *fields: Column) -> DataFrame:
    """Append the parsed ``fields`` (aliased columns), computed in one pass.

    They come out of a one-row generator. Filters on them (the typed and
    quarantine splits) then stay above it; pushed below a projection instead,
    each filter would carry its own copy of every parse expression and the
    line would be parsed twice.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def parse_behavior(lines: DataFrame) -> DataFrame:
    """Behaviour CSV: ``user_id,item_id,category_id,behavior,timestamp``.

    Fields 0-4 are trimmed of characters up to U+0020; ids and the time must
    be strict decimal 64-bit integers and the category a 32-bit one. Extra
    fields are ignored. The time is epoch seconds, taken as written.
    """
    df = _with_parts(lines, ",")
    parts = F.col("_parts")
    df = _fields_once(
        df,
        padded_number(field(parts, 0), "bigint").alias("user_id"),
        padded_number(field(parts, 1), "bigint").alias("item_id"),
        padded_number(field(parts, 2), "int").alias("category_id"),
        java_trim(field(parts, 3)).alias("behavior"),
        padded_number(field(parts, 4), "bigint").alias("ts"),
    )
    accepted = (
        (F.size(parts) >= 5)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return df.withColumn("event_time", epoch_seconds_to_timestamp(F.col("ts"))).withColumn(
        "accepted", F.coalesce(accepted, F.lit(False))
    ).drop("_parts")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Access log: ``ip user - dd/MM/yyyy:HH:mm:ss zone method url [...]``.

    Split on every single space. Needs 7 fields, a strict calendar time in
    field 3 (read as UTC; the zone field is ignored) and a non-empty url.
    Fields 0, 1, 5 and 6 are trimmed of characters up to U+0020.
    """
    df = _with_parts(lines, " ")
    parts = F.col("_parts")
    df = _fields_once(
        df,
        java_trim(field(parts, 0)).alias("ip"),
        java_trim(field(parts, 1)).alias("user_id"),
        day_month_year_time(field(parts, 3)).alias("event_time"),
        java_trim(field(parts, 5)).alias("method"),
        java_trim(field(parts, 6)).alias("url"),
    )
    accepted = (
        (F.size(parts) >= 7) & (F.length(F.col("url")) > 0) & F.col("event_time").isNotNull()
    )
    return df.withColumn("accepted", F.coalesce(accepted, F.lit(False))).drop("_parts")


def parse_login(lines: DataFrame) -> DataFrame:
    """Login feed: ``user_id,ip,event_type,event_time``, nothing trimmed.

    Fields 0 and 3 must be strict decimal 64-bit integers as written, so a
    space or a decimal point rejects the line; ip and type are kept verbatim.
    """
    df = _with_parts(lines, ",")
    parts = F.col("_parts")
    df = _fields_once(
        df,
        strict_long(field(parts, 0)).alias("user_id"),
        field(parts, 1).alias("ip"),
        field(parts, 2).alias("event_type"),
        strict_long(field(parts, 3)).alias("event_time"),
    )
    accepted = (
        (F.size(parts) >= 4) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return df.withColumn("accepted", F.coalesce(accepted, F.lit(False))).drop("_parts")


def typed(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows with the typed columns only."""
    return parsed.where(F.col("accepted")).select(*columns)


def rejected_lines(parsed: DataFrame, position: list[str]) -> DataFrame:
    """Lines the parse did not accept, unchanged, with their position."""
    return parsed.where(~F.col("accepted")).select(*position, "line")


def is_page_view(behavior: Column) -> Column:
    """Exactly ``pv``: case, spaces and character width all matter."""
    return behavior.eqNullSafe(F.lit("pv"))


def is_failure(event_type: Column) -> Column:
    """Exactly ``fail``; any other value, null included, is a non-failure."""
    return event_type.eqNullSafe(F.lit("fail"))
