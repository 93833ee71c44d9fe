"""Pack token ids into rows of a fixed length for training.

Documents longer than a row are cut into row-long pieces and a rest. Pieces go
longest first into the fullest row that still has room (best fit decreasing);
a segment tree over free capacities finds that row in log(length) steps. Each
task packs its documents in pools of bounded size, so no data moves between
tasks and memory stays bounded.

A packed row carries its ids as a fixed-width little-endian array, the
cumulative lengths of its segments, the places where positions restart from
zero, and which piece of which document each segment is, so that every
document can be put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.bpe import transducer

PACKED = pa.schema([
    ("ids", pa.binary()),
    ("n_tokens", pa.int32()),
    ("cumulative_lengths", pa.list_(pa.int32())),
    ("position_resets", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())),
    ("parts", pa.list_(pa.int32())),
])
PACKED_SQL = (
    "ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
    "doc_ids array<bigint>, parts array<int>"
)


class Capacities:
    """Open rows by free capacity, with a segment tree that finds the best fit."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.tree = [0] * (2 * self.size)  # open rows under each node
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove a row with the smallest capacity of at least ``least``."""
        tree, node = self.tree, least + self.size
        while not tree[node]:
            while node & 1:  # right children have nothing further right below their parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; every length is between 1 and ``row_length``."""
    rows: list[list[int]] = []
    free = Capacities(row_length)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        row, room = free.take(need) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > need:
            free.put(row, room - need)
    return rows


def pack_tokens(
    docs: DataFrame,
    row_length: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
    id_type: str = "uint16",
    pool_tokens: int = 1 << 22,
    key: str = "doc_id",
    tokens: str = "ids",
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack each document's tokens followed by ``end_id``.

    The column ``tokens`` holds ids or, with a ``vocabulary`` file, texts that
    are encoded on the way. Null and empty values leave just the end mark. Ids
    must fit ``id_type``.
    """

    def ids_of(column: pa.Array) -> Iterator[np.ndarray]:
        if vocabulary:
            return transducer(vocabulary).encode_all(value.as_py() or "" for value in column)
        return (value.values.to_numpy() if value.is_valid else np.empty(0, np.int32) for value in column)

    def packed(keys: list, pieces: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in pieces])
        cut = [(i, n, s) for i, n in enumerate(lengths.tolist()) for s in range(0, n, row_length)]
        sizes = np.array([min(row_length, n - s) for _, n, s in cut])
        rows = best_fit_decreasing(sizes, row_length)
        matrix = np.full((len(rows), row_length), pad_id, id_type)
        ends = []
        for r, row in enumerate(rows):
            at = [0]
            for c in row:
                i, _, s = cut[c]
                matrix[r, at[-1] : at[-1] + sizes[c]] = pieces[i][s : s + row_length]
                at.append(at[-1] + int(sizes[c]))
            ends.append(at)
        columns = [
            [row.tobytes() for row in matrix],
            [at[-1] for at in ends],
            ends,
            [at[:-1] for at in ends],
            [[keys[cut[c][0]] for c in row] for row in rows],
            [[cut[c][2] // row_length for c in row] for row in rows],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED)], schema=PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces, held = [], [], 0
        for batch in batches:
            for k, values in zip(batch.column(0), ids_of(batch.column(1))):
                if len(values) and values.max() > np.iinfo(id_type).max:
                    raise ValueError(f"token id {values.max()} does not fit {id_type}")
                piece = np.empty(len(values) + 1, id_type)
                piece[:-1], piece[-1] = values, end_id
                keys.append(k.as_py())
                pieces.append(piece)
                held += len(piece)
                if held >= pool_tokens:
                    yield packed(keys, pieces)
                    keys, pieces, held = [], [], 0
        if pieces:
            yield packed(keys, pieces)

    return docs.select(F.col(key).cast("long"), tokens).mapInArrow(run, PACKED_SQL)


def write_packed(packed: DataFrame, path: str) -> None:
    """Store packed rows as a table of fixed-width id arrays."""
    packed.write.parquet(path)
