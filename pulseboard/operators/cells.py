"""Cutting a key's history into time cells, so that no task holds all of a busy key.

A rule that looks back over a few seconds or minutes needs only the rows near
it. Each row goes to its own cell and, where it is among the cell's last
``reach`` seconds, once more to the next cell as something to look back at.
Ordered by time, a cell then holds an unbroken stretch of the key's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.sliding import floor_div


def with_carry(events: DataFrame, seconds: str, size: int, reach: int) -> DataFrame:
    """Add ``_cell``, and ``_own``: false for the copies that a cell only looks back at."""
    if not 0 < reach <= size:
        raise ValueError("a cell must be at least as long as the rule looks back")
    home = floor_div(f"`{seconds}`", size)
    carried = F.pmod(F.col(seconds), F.lit(size)) >= size - reach
    return (
        events.withColumn("_home", home)
        .withColumn("_cell", F.explode(
            F.when(carried, F.array(F.col("_home"), F.col("_home") + 1)).otherwise(F.array("_home"))))
        .withColumn("_own", F.col("_cell") == F.col("_home"))
        .drop("_home")
    )
