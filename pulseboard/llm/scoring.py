"""Choose training text by cross-entropy difference.

Two bigram models, one of a target collection and one of the whole corpus,
share one vocabulary, one smoothing rule and, after scaling the corpus counts,
one amount of evidence. Each token's loss under the target model minus its loss
under the corpus model, averaged over a document, says how much more the
document reads like the target: the lower, the more.

Every word and every pair of words counts, however rare, so the models grow
with the corpus. They are never held in one place: all tokens of a rare word
meet in one bucket, where the word and its pairs are counted and scored, and
each document's share goes back to the document. Only words and pairs that make
up at least one in ``OFTEN`` of all tokens would crowd a bucket. There are few
of them at any size, so their counts go to every task, and the other pairs of
such words are spread over all buckets.

Words are known by 64-bit hashes, frequent ones on their way to a bucket by their
place among the frequent words: most tokens are theirs, and small numbers move in
less space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.llm.staging import stored

START = np.uint64(0)  # stands before the first word
OFTEN = 1 << 16
TOKENS_PER_BUCKET = 1 << 21
BYTES_AT_ONCE = 1 << 23
MIX = np.uint64(0x9E3779B97F4A7C15)


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few megabytes, so that their tokens take little memory."""
    for batch in batches:
        rows = min(max(1, len(batch) * BYTES_AT_ONCE // max(batch.nbytes, 1)), 1 << 15)  # places take 16 bits
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


class Tokens:
    """The words of some texts: ``names[at]`` are their hashes, ``row`` their texts."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words, row = pc.list_flatten(parts), pc.list_parent_indices(parts)
        real = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(real).dictionary_encode()
        self.row = row.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
        hashes = [xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()]
        self.names = np.array([*hashes, START], np.uint64)
        self.at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.ones(len(self.at), bool)
        first[1:] = self.row[1:] != self.row[:-1]
        self.last = np.roll(first, -1)
        self.before = np.where(first, len(hashes), np.roll(self.at, 1))


def both(target: DataFrame, docs: DataFrame, text: str, count, key: str) -> DataFrame:
    """Sums by ``key`` of what ``count`` finds in either collection: t_n, t_follows, b_n, b_follows."""
    sums = ["t_n", "t_follows", "b_n", "b_follows"]
    found = [
        table.select(text).mapInArrow(count, f"{key} long, n long, follows long").selectExpr(
            key, *(c[2:] + f" as {c}" if c[0] == side else f"0L as {c}" for c in sums)
        )
        for side, table in (("t", target), ("b", docs))
    ]
    return found[0].union(found[1]).groupBy(key).agg(*(F.sum(c).alias(c) for c in sums))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and those that another word follows."""
    for batch in in_pieces(batches):
        t = Tokens(batch.column(0))
        size = len(t.names)
        yield pa.RecordBatch.from_pydict({
            "word": t.names.view(np.int64), "n": np.bincount(t.at, minlength=size), "follows": np.bincount(t.before, minlength=size),
        })


@dataclass
class Model:
    """Sizes of both collections, and counts of frequent words and pairs."""

    smoothing: float
    n_words: int
    total: np.ndarray  # (2,) tokens of target and corpus
    words: np.ndarray  # sorted hashes
    word_n: np.ndarray  # (2, words)
    follows: np.ndarray  # (2, words)
    pairs: np.ndarray  # sorted, place of the first word * len(words) + place of the second
    pair_n: np.ndarray  # (2, pairs)

    def scaled(self, n: np.ndarray) -> np.ndarray:
        return n * np.array([[1.0], [self.total[0] / max(self.total[1], 1)]])

    def context(self, follows: np.ndarray) -> np.ndarray:
        """The part of a loss that the word before decides."""
        return np.log(self.scaled(follows) + self.smoothing)

    def gain(self, pair_n: np.ndarray, word_n: np.ndarray) -> np.ndarray:
        """What the pair takes off: p(w | v) = (c(v w) + smoothing * p(w)) / (c(v) + smoothing)."""
        p = (self.scaled(word_n) + 1) / (self.total[0] + self.n_words)
        return np.log(self.scaled(pair_n) + self.smoothing * p)

    def short_names(self, t: Tokens) -> np.ndarray:
        """The names of ``t``, with places instead of the hashes of frequent words; no hash is as small."""
        places = place_in(self.words, t.names)
        return np.where(places >= 0, places.astype(np.uint64), t.names)

    def pairs_of(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all tokens' words and of those before, and their pairs, -1 unless both are frequent."""
        places = place_in(self.words, t.names)
        word, before = places[t.at], places[t.before]
        return word, before, np.where((word >= 0) & (before >= 0), before * len(self.words) + word, -1)

    def frequent_part(self, t: Tokens, n_texts: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's losses as far as frequent words and pairs decide them; the tokens left, whether their words are rare, and short names."""
        word, before, pair = self.pairs_of(t)
        pair = place_in(self.pairs, pair)
        known, after = np.flatnonzero(pair >= 0), np.flatnonzero(before >= 0)
        gain, context = self.gain(self.pair_n, self.word_n[:, self.pairs % len(self.words)]), self.context(self.follows)
        sums = [
            np.bincount(t.row[after], c[before[after]], n_texts) - np.bincount(t.row[known], g[pair[known]], n_texts)
            for c, g in zip(context, gain)
        ]
        rest = np.flatnonzero(pair < 0)
        return np.array(sums), (rest, word[rest] < 0, self.short_names(t))

    def rare_part(self, rows: list[dict]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Count and score the tokens of one bucket: for each row of documents, their places and what to add to their losses."""
        if not rows:
            return
        word = np.concatenate([from_planes(r["word"], 8) for r in rows])
        before = np.concatenate([from_planes(r["before"], 6) for r in rows])
        place = np.concatenate([np.frombuffer(r["place"], np.uint16) for r in rows])
        ends = np.cumsum([len(r["place"]) // 2 for r in rows])
        corpus = np.repeat([r["part"] >= 0 for r in rows], np.diff(ends, prepend=0))
        order = np.lexsort((before, word))
        word, before, goes_on = word[order], before[order], (place[order] & 1) == 0
        new_word = np.diff(word, prepend=~word[:1]) != 0
        new_pair = new_word | (np.diff(before, prepend=before[:1]) != 0)
        of_word, of_pair = np.cumsum(new_word) - 1, np.cumsum(new_pair) - 1
        sides = (~corpus[order], corpus[order])
        pair_n, word_n, follows = (np.array([np.bincount(of, s, of[-1] + 1) for s in rows_of]) for of, rows_of in (
            (of_pair, sides), (of_word, sides), (of_word, [s & goes_on for s in sides]),
        ))
        common = word[new_word] < len(self.words)
        word_n[:, common] = self.word_n[:, word[new_word][common].astype(np.int64)]
        context = np.where(common, 0, self.context(follows))  # that of frequent words is in the other part
        losses = np.empty((2, len(word)), np.float32)
        losses[:, order] = context[:, of_word] * goes_on - self.gain(pair_n, word_n[:, of_word[new_pair]])[:, of_pair]
        for row, a, b in zip(rows, [0, *ends], ends):
            if row["part"] >= 0:
                found, at = np.unique(place[a:b] >> 1, return_inverse=True)
                yield row, found, np.array([np.bincount(at, x[a:b]) for x in losses], np.float32)


def to_planes(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers: all first bytes, all second ones and so on, since those of sorted numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view(np.uint64).ravel()


def in_buckets(
    t: Tokens, rest: np.ndarray, rare: np.ndarray, names: np.ndarray, buckets: int
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Bucket, words, words before and places (row * 2 + 1 for a text's last word) of the tokens ``rest``.

    A rare word's tokens all share a bucket; a frequent word's are dealt by pair.
    """
    w, v = t.names[t.at[rest]], t.names[t.before[rest]]
    bucket = np.where(rare, w, (w ^ v * MIX) * MIX >> np.uint64(16)) % np.uint64(buckets)
    rank = np.argsort(np.argsort(names))
    order = np.argsort(rank[t.at[rest]] << 32 | rank[t.before[rest]])  # rising numbers take less space
    order = order[np.argsort(bucket[order].astype(np.min_scalar_type(buckets)), kind="stable")]
    w, v, bucket = names[t.at[rest][order]], names[t.before[rest][order]], bucket[order].astype(np.int64)
    place = (t.row[rest] << 1 | t.last[rest])[order].astype(np.uint16)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        # 48 bits tell the words before one word apart.
        yield int(bucket[a]), to_planes(w[a:b], 8), to_planes(v[a:b], 6), place[a:b].tobytes()


def place_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted array, -1 for those it lacks."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def frequent(counts: DataFrame, total: np.ndarray, key: str, also: str = "false") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that reach the share of either collection, with n and follows of both."""
    enough = " or ".join(f"{c} * {OFTEN}L >= {max(1, int(n))}" for c, n in zip(("t_n", "b_n"), total))
    found = counts.where(f"{enough} or {also}").toPandas()
    return found[key].to_numpy(np.int64), found[["t_n", "b_n"]].to_numpy().T, found[["t_follows", "b_follows"]].to_numpy().T


def learn(docs: DataFrame, target: DataFrame, text: str, smoothing: float) -> Model:
    words = stored(both(target, docs, text, count_words, "word"), "words")
    size = words.selectExpr("count_if(t_n + b_n > 0)", "coalesce(sum(t_n), 0)", "coalesce(sum(b_n), 0)").first()
    total = np.array(size[1:], np.int64)
    names, word_n, follows = frequent(words, total, "word", f"word = {START}")
    order = np.argsort(names.view(np.uint64))
    none = np.zeros(0, np.int64)
    model = Model(smoothing, size[0], total, names.view(np.uint64)[order], word_n[:, order], follows[:, order], none, np.zeros((2, 0)))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            pair = sent.value.pairs_of(Tokens(batch.column(0)))[2]
            pair, n = np.unique(pair[pair >= 0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": n, "follows": n})

    # A frequent pair has two frequent words.
    pairs, pair_n, _ = frequent(both(target, docs, text, count_pairs, "pair"), total, "pair")
    order = np.argsort(pairs)
    model.pairs, model.pair_n = pairs[order], pair_n[:, order]
    return model


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, smoothing: float = 50.0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Losses per token of every document under both models.

    Returns ``key``, ``n_words``, ``target_loss``, ``background_loss`` (nats
    per token) and ``difference``; the last three are null for null and empty
    texts. Documents of the target that are scored too were learned from.
    With an empty target both models are the same and all differences are 0.
    """
    spark = docs.sparkSession
    model = learn(docs, target, text, smoothing)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(width, int(model.total.sum()) // TOKENS_PER_BUCKET + 1)
    sent = spark.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType
    # A row holds some tokens of one batch of documents, or the batch's keys and what is known of their sums.
    batch_columns = f"part int, batch int, place binary, sums binary, n_words array<long>, keys array<{kind.simpleString()}>"
    dealt_columns = f"bucket int, word binary, before binary, {batch_columns}"
    schemas = [to_arrow_schema(StructType.fromDDL(c)) for c in (dealt_columns, batch_columns)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(in_pieces(batches)):
            scored, t = batch.num_columns > 1, Tokens(batch.column(0))
            sums, rest = sent.value.frequent_part(t, len(batch))
            name = {"part": part if scored else -1, "batch": number}
            rows = [name | {"word": w, "before": v, "place": p, "bucket": b} for b, w, v, p in in_buckets(t, *rest, buckets)]
            if scored:
                n = np.bincount(t.row, minlength=len(batch))
                rows.append(name | {"bucket": (part + number) % buckets, "sums": sums.tobytes(), "n_words": n, "keys": batch.column(1).to_pylist()})
            yield pa.RecordBatch.from_pylist(rows, schemas[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            whole = pc.is_valid(batch["keys"])
            yield batch.filter(whole).select(schemas[1].names)
            rows += batch.filter(pc.invert(whole)).select(["part", "batch", "word", "before", "place"]).to_pylist()
        for row, place, sums in sent.value.rare_part(rows):
            found = {"part": row["part"], "batch": row["batch"], "place": place.tobytes(), "sums": sums.tobytes()}
            yield pa.RecordBatch.from_pylist([found], schemas[1])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["keys"] is None:
                sums[:, np.frombuffer(row["place"], np.uint16)] += np.frombuffer(row["sums"], np.float32).reshape(2, -1)
                continue
            if held:
                yield result(held, sums)
            held, sums = row, np.frombuffer(row["sums"]).reshape(2, -1).copy()
        if held:
            yield result(held, sums)

    def result(held: dict, sums: np.ndarray) -> pa.RecordBatch:
        n = np.array(held["n_words"])
        a, b = sums / np.maximum(n, 1)
        losses = {c: pa.array(x, mask=n == 0) for c, x in (("target_loss", a), ("background_loss", b), ("difference", a - b))}
        return pa.RecordBatch.from_pydict({key: pa.array(held["keys"], schemas[1].field("keys").type.value_type), "n_words": n} | losses)

    dealt = docs.select(text, key).mapInArrow(deal, dealt_columns).union(target.select(text).mapInArrow(deal, dealt_columns))
    parts = dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(score, batch_columns)
    together = parts.repartition(width, "part", "batch").sortWithinPartitions("part", "batch", F.col("keys").isNull())
    return together.mapInArrow(
        finish, f"{key} {kind.simpleString()}, n_words long, target_loss double, background_loss double, difference double"
    )
