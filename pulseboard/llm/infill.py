"""Turn documents into fill-in-the-middle examples inside seekable compressed frames.

A text is stored as independent zstandard frames of bounded size, each with the
number of units (words of letters, and single other characters) and of code points
up to its end. Two cuts split the text into prefix, middle and suffix: only the
frames that hold a cut are decompressed, all others move as they are. Markers are
frames of their own, so the frames of an example, one after the other, are a
zstandard file of its text. Digests and restored texts are streamed frame by frame.

Null texts count as empty and null ids as empty ids. Rows are judged one by one, so
repeated rows give equal rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 1 << 16
LETTER = np.zeros(256, bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True
FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))
FRAMES_SQL = "array<struct<data: binary, units: bigint, chars: bigint>>"

#: Compressed bytes, and units and code points from the start of the text to the end of the frame.
Frame = tuple[bytes, int, int]


@cache
def codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """One compressor and one decompressor for each Python worker."""
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def compress(data: bytes) -> bytes:
    return codec()[0].compress(data)


def decompress(frame: bytes) -> bytes:
    return codec()[1].decompress(frame)


def code_points(data: np.ndarray) -> int:
    """Bytes of UTF-8 that do not continue a code point."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def unit_starts(data: np.ndarray, in_word: bool = False) -> np.ndarray:
    """Places where a unit starts; ``in_word`` says that a letter comes before the first byte."""
    letter = LETTER[data]
    goes_on = letter & np.concatenate(([in_word], letter[:-1]))
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~goes_on)


def to_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
    """Cut a text at code points into frames of about ``frame_bytes``."""
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        end = min(start + frame_bytes, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        data = np.frombuffer(text, np.uint8, end - start, start)
        units += len(unit_starts(data, start > 0 and bool(LETTER[text[start - 1]])))
        chars += code_points(data)
        frames.append((compress(text[start:end]), units, chars))
        start = end
    return frames


def cut(frames: list[Frame], at: int) -> tuple[list[Frame], list[Frame]]:
    """The frames of the first ``at`` units and of the rest, decompressing one frame at most."""
    i = bisect_right(frames, at, key=lambda frame: frame[1])
    if i == len(frames):
        return frames, []
    packed, units, chars = frames[i]
    units_before, chars_before = frames[i - 1][1:] if i else (0, 0)
    text = decompress(packed)
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    # One start more than the counts say means that the frame begins inside a word.
    place = int(starts[at - units_before + len(starts) - (units - units_before)])
    if place == 0:
        return frames[:i], frames[i:]
    left = (compress(text[:place]), at, chars_before + code_points(data[:place]))
    return [*frames[:i], left], [(compress(text[place:]), units, chars), *frames[i + 1 :]]


def arrange(frames: list[Frame], form: str, first: int, second: int) -> tuple[list[bytes], int | None, int | None]:
    """The frames of the example, and the code points of prefix and middle."""
    if form == "plain":
        return [data for data, _, _ in frames], None, None
    rest, suffix = cut(frames, second)
    prefix, middle = cut(rest, first)
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    example = [packed for mark in order for packed in (compress(mark), *(data for data, _, _ in parts[mark]))]
    prefix_chars = prefix[-1][2] if prefix else 0
    return example, prefix_chars, (middle[-1][2] - prefix_chars) if middle else 0


def restore(example: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an example, piece by piece."""
    if form == "plain":
        yield from map(decompress, example)
        return
    marks = {compress(mark): mark for mark in (PREFIX, SUFFIX, MIDDLE)}
    parts: dict[bytes, list[bytes]] = {}
    for packed in example:
        if packed in marks:
            part = parts.setdefault(marks[packed], [])
        else:
            part.append(packed)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from map(decompress, parts[mark])


def digest(pieces: Iterator[bytes]) -> str:
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece)
    return state.hexdigest()


def frames_column(text: str, frame_bytes: int = FRAME_BYTES) -> Column:
    """A text column as seekable frames."""

    @F.arrow_udf(FRAMES_SQL)
    def store(texts: pa.Array) -> pa.Array:
        rows = (to_frames(t.as_buffer().to_pybytes(), frame_bytes) if t.is_valid else [] for t in texts)
        return pa.array([[dict(zip(("data", "units", "chars"), frame)) for frame in row] for row in rows], FRAMES)

    return store(text)


def text_column(example: str) -> Column:
    """The text of a column of examples."""

    @F.arrow_udf("string")
    def read(rows: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(decompress, row.as_py() or [])) for row in rows], pa.binary()).cast(pa.string())

    return read(example)


def drawn(key: str, seed: int, number: int) -> Column:
    """One of eight 32-bit numbers that follow from an id and a seed."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
    frame_bytes: int = FRAME_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One example for each document.

    Returns ``key``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``example``, the compressed frames of its text. A document stays ``plain`` if it
    is empty or holds a marker, and so do ``plain_percent`` of the others; of the
    rest ``spm_percent`` have the suffix first (``spm``) and all others the prefix
    (``psm``). Cuts and forms follow from the id and ``seed`` alone.
    """

    @F.arrow_udf("example array<binary>, prefix_chars bigint, middle_chars bigint")
    def build(frames: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        made = [
            arrange([tuple(frame.values()) for frame in row.as_py()], *(c.as_py() for c in choice))
            for row, *choice in zip(frames, forms, firsts, seconds)
        ]
        examples, prefixes, middles = zip(*made) if made else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(examples, pa.list_(pa.binary())), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())],
            ["example", "prefix_chars", "middle_chars"])

    body = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | body.contains(mark.decode())
    plain = marked | (body == "") | (drawn(key, seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(drawn(key, seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    stored = docs.select(F.col(key), form.alias("form"), frames_column(text, frame_bytes).alias("_frames"))
    stored = stored.withColumn("n", F.coalesce(F.try_element_at("_frames", F.lit(-1))["units"], F.lit(0)))
    cuts = [drawn(key, seed, i) % (F.col("n") + 1) for i in (0, 1)]
    built = stored.withColumn("_made", build("_frames", "form", F.least(*cuts), F.greatest(*cuts)))
    return built.select(key, "n", "form", "_made.prefix_chars", "_made.middle_chars", "_made.example")


def with_digests(examples: DataFrame) -> DataFrame:
    """Replace examples by the SHA-256 of their text and of the document rebuilt from them."""

    @F.arrow_udf("output_sha256 string, restored_sha256 string")
    def digests(rows: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = [
            (digest(map(decompress, example)), digest(restore(example, form)))
            for example, form in zip(rows.to_pylist(), forms.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["output_sha256", "restored_sha256"])

    read = examples.withColumn("_digests", digests("example", "form"))
    return read.select("*", "_digests.*").drop("example", "_digests")
