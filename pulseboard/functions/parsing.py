"""Column expressions shared by the line parsers.

Every helper returns a JVM-side Column, so parsing stays inside whole-stage
codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Largest epoch-second magnitude whose microseconds still fit in a bigint.
MAX_EPOCH_SECONDS = 9223372036854

_LONG_PATTERN = r"^[+-]?[0-9]+\z"
_PADDED_PATTERN = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"


def java_trim(col: Column) -> Column:
    """Strip every leading and trailing character up to U+0020 (tab, CR, ...)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def split_fields(line: Column, separator: str) -> Column:
    """Split on a literal one-character separator and drop trailing empty fields.

    Matches the split rule of the ingest formats: empty fields in the middle
    are kept, empty fields at the end do not count. A line of separators only
    gives no fields; an empty line gives one empty field. Trailing separators
    are trimmed first, so one plain split does the rest.
    """
    if len(separator) != 1:
        raise ValueError("separator must be one character")
    escaped = "\\" + separator if separator in r".^$*+?()[]{}|\/" else separator
    stripped = F.rtrim(line, F.lit(separator))
    only_separators = (F.length(stripped) == 0) & (F.length(line) > 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped, -1)
    )


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(parts, index)


def strict_long(text: Column) -> Column:
    """Decimal 64-bit integer: optional sign and ASCII digits, nothing else."""
    return F.when(text.rlike(_LONG_PATTERN), text.try_cast("bigint"))


def padded_number(text: Column, kind: str) -> Column:
    """Strict decimal integer (``bigint`` or ``int``) that characters up to U+0020 may surround.

    A cast skips these characters itself, which takes less than half the time of ``java_trim``.
    """
    return F.when(text.rlike(_PADDED_PATTERN), text.try_cast(kind))


def has_instant(seconds: Column) -> Column:
    """Whether a timestamp can hold these epoch seconds and every window around them."""
    return seconds.between(F.lit(-MAX_EPOCH_SECONDS + 86400), F.lit(MAX_EPOCH_SECONDS - 86400))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a UTC instant; null where microseconds would overflow."""
    return F.when(
        seconds.between(F.lit(-MAX_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS)), F.timestamp_seconds(seconds)
    )


def day_month_year_time(text: Column) -> Column:
    """Parse exactly ``dd/MM/yyyy:HH:mm:ss`` (digits only, 24-hour) as UTC.

    Impossible calendar values such as 31/06 or hour 24 give null, and so
    does anything that is not exactly this shape. The zone field of the log
    line is not consulted.
    """
    shape = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

    def part(start: int, length: int) -> Column:
        # Fixed positions once the shape has matched.
        return F.substring(text, start, length).try_cast("int")

    seconds = part(18, 2)
    return F.when(
        text.rlike(shape) & (seconds < 60),
        F.try_make_timestamp(
            part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC")
        ),
    )


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as whole epoch seconds (bigint)."""
    return F.unix_seconds(ts)
