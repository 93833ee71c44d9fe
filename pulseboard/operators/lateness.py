"""Running maximum of earlier rows in arrival order, without one task per sequence.

A streaming job's watermark is the largest event time seen so far. To decide
offline which rows such a job would have dropped, every row needs the
largest event time among the rows that arrived before it in its sequence
(a file read in line order, or a whole feed in id order).

A plain ``max() OVER (PARTITION BY seq ORDER BY pos)`` sorts each sequence
in one task, which fails when one file or the whole feed is huge. Instead
each sequence is cut into position ranges of about ``rows_per_chunk`` rows:
the running maximum is computed inside each chunk in parallel, the chunk
maxima (one row per chunk) are prefix-maxed, and the carry is joined back.

When positions are dense (line numbers within a file), chunks are fixed
position ranges and no statistics pass is needed: a range of ``w``
positions holds at most ``w`` rows. Sparse positions (ids) are cut at their
approximate quantiles, so that chunks hold about equally many rows however
unevenly the positions lie; one id far from all others changes nothing.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1_000_000
# Beyond this many chunks, chunks grow instead: every task holds all borders.
MAX_CHUNKS = 10_000


def max_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    dense_positions: bool = False,
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over earlier rows of the same group.

    Rows are ordered by ``order_col``, which must be unique within a group;
    rows where it is null have no place in the order and are left out.
    The first row of a group gets null. With ``dense_positions``, the order
    column holds small non-negative positions such as line numbers, whose
    largest value is about the group's row count.
    """
    groups = list(group_cols) if group_cols else []
    if not groups:
        df = df.withColumn("_g", F.lit(0))
        groups = ["_g"]
    if dense_positions:
        # Monotone in the position, so chunks keep the row order whatever the values.
        chunk = F.floor(F.col(order_col) / F.lit(rows_per_chunk)).cast("long")
        chunked = df.withColumn("_chunk", chunk)
    else:
        chunked = chunk_by_rows(df, order_col, rows_per_chunk)
    local = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunked = chunked.withColumn("_local", F.max(value_col).over(local))
    chunk_max = chunked.groupBy(*groups, "_chunk").agg(F.max(value_col).alias("_cmax"))
    carry_w = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = chunk_max.withColumn("_carry", F.max("_cmax").over(carry_w)).drop("_cmax")
    out = chunked.join(carry, on=[*groups, "_chunk"]).withColumn(
        out_col, F.greatest(F.col("_local"), F.col("_carry"))
    )
    out = out.drop("_local", "_carry", "_chunk")
    if not group_cols:
        out = out.drop("_g")
    return out


def chunk_by_rows(df: DataFrame, order_col: str, rows_per_chunk: int) -> DataFrame:
    """Tag rows with ``_chunk``, which rises with ``order_col`` and holds about ``rows_per_chunk`` rows."""
    chunks = min(MAX_CHUNKS, -(-df.count() // rows_per_chunk))
    # Doubles round large ids but never swap them, so chunks keep the row order.
    placed = df.withColumn("_at", F.col(order_col).cast("double"))
    borders = []
    if chunks > 1:
        shares = [i / chunks for i in range(1, chunks)]
        borders = sorted(set(placed.approxQuantile("_at", shares, 0.25 / chunks)))
    if not borders:
        return placed.withColumn("_chunk", F.when(F.col("_at").isNotNull(), 0)).drop("_at")
    cut = Bucketizer(splits=[float("-inf"), *borders, float("inf")], inputCol="_at", outputCol="_chunk")
    return cut.setHandleInvalid("keep").transform(placed).drop("_at")
