"""Byte-level BPE as a streaming transducer, and its incremental decoder.

A merge list decides whether two neighbouring bytes end up in one token by
looking only a bounded distance to the right. ``Transducer`` computes that
distance from the merge list, encodes a long run of bytes window by window and
emits a token as soon as no later byte can change it, so memory stays constant
however long a word is. Texts are encoded in groups: each different word of a
group is merged once, and short words together in arrays. Decoding turns ids into bytes and bytes into text with an
incremental UTF-8 state machine that keeps at most three pending bytes.

Null texts count as empty. Any text gives the ids that the ``tokenizers``
library gives with ``add_special_tokens=False``.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Code points whose class this Python's Unicode tables do not know yet.
UNKNOWN = regex.compile(r"[\p{Cn}]")
SPACE_BEFORE_SPACE = regex.compile(r"\s ")
PIECE_END = regex.compile(r"\S(?= )")
PIECE_CHARS = 1 << 16
GROUP_CHARS = 1 << 23
SHORT_BYTES = 64
DECODE_IDS = 1 << 16
NO_RULE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others follow in order
    from code point 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def list_array(ends: np.ndarray | list[int], ids: np.ndarray | pa.Array) -> pa.ListArray:
    """Lists of ids from where each begins and the last one ends."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


class PairRanks:
    """Ranks of merge rules, found by their two ids for many pairs at once.

    A hash table in two arrays; a pair whose slot is taken uses the next free one.
    """

    def __init__(self, pairs: np.ndarray):
        """``pairs`` holds each rule's ids as one integer, by rank."""
        bits = (4 * len(pairs) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs = np.full((1 << bits) + len(pairs) + 1, -1)
        self.ranks = np.full(len(self.pairs), len(pairs), np.int32)
        rank, at = np.arange(len(pairs)), self._slots(pairs)
        while len(rank):
            free = self.pairs[at] == -1
            self.pairs[at[free]] = pairs[rank[free]]
            placed = self.pairs[at] == pairs[rank]
            self.ranks[at[placed]] = rank[placed]
            rank, at = rank[~placed], at[~placed] + 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank for each pair, or the number of rules where none joins it."""
        pairs = left.astype(np.int64) << 32 | right
        at = self._slots(pairs)
        seen = self.pairs[at]
        other = np.flatnonzero((seen != pairs) & (seen != -1))
        while len(other):
            at[other] += 1
            seen = self.pairs[at[other]]
            other = other[(seen != pairs[other]) & (seen != -1)]
        return self.ranks[at]


class Transducer:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.path = path
        self.splitter = None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_bytes = lambda token: bytes(map(letters.__getitem__, token))
        self.bytes_of = [b""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in vocab.items():
            self.bytes_of[i] = token.encode() if token in self.special else to_bytes(token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.first = [0] * 256
        for letter, b in letters.items():
            self.first[b] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        # One integer holds a rule's rank and the id it makes, so that min() finds the rule.
        self.merges = {a << 32 | b: rank << 32 | new for rank, (a, b, new) in enumerate(rules)}
        ranked = sorted(self.merges, key=self.merges.get)
        self.ranks = PairRanks(np.array(ranked, np.int64))
        self.made = np.array([self.merges[pair] & 0xFFFFFFFF for pair in ranked], np.int32)
        self.first_ids = np.array(self.first, np.int32)
        self.byte_ranks = self.ranks.find(np.repeat(self.first_ids, 256), np.tile(self.first_ids, 256)).reshape(256, 256)
        self.lookahead = self._sufficient_lookahead(rules)
        self.window = 4 * self.lookahead + 2 * max(map(len, self.bytes_of))
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            if self.special else None
        )

    def _sufficient_lookahead(self, rules: list[tuple[int, int, int]]) -> int:
        """Bytes after a boundary that can decide whether a merge removes it.

        A rule (a, b) removes the boundary between a and b if b has formed
        there, which an earlier rule may prevent by joining b's last part to
        what follows. So a rule looks as far as b reaches, plus as far as any
        earlier rule looks whose left side ends b.
        """
        right_part: dict[int, int] = {}
        farthest: dict[int, int] = {}
        most = 1
        for a, b, new in rules:
            reach, part = 0, b
            while part is not None:
                reach = max(reach, farthest.get(part, 0))
                part = right_part.get(part)
            reach += len(self.bytes_of[b])
            farthest[a] = max(farthest.get(a, 0), reach)
            right_part.setdefault(new, b)
            most = max(most, reach)
        return most

    def _merge(self, word: bytes) -> list[int]:
        """Apply the merge list to a short run of bytes."""
        ids = [self.first[b] for b in word]
        rule = self.merges.get
        found = [rule(a << 32 | b, NO_RULE) for a, b in zip(ids, ids[1:])]
        found.append(NO_RULE)  # so that a rule always has a right neighbour
        while (best := min(found)) != NO_RULE:
            i = found.index(best)
            ids[i] = new = best & 0xFFFFFFFF
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = rule(ids[i - 1] << 32 | new, NO_RULE)
            if i + 1 < len(ids):
                found[i] = rule(new << 32 | ids[i + 1], NO_RULE)
        return ids

    def _merge_together(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply the merge list to many words of at most ``SHORT_BYTES`` bytes.

        Gives places in ``words`` and, for each, a row of ids. Every step applies
        one rule to each word, so words of one length stay rows of one matrix;
        shorter words join when the matrix is down to their length. A mark that
        no rule joins stands on both sides of a word.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        longest = int(sizes.max(initial=0))
        ends = np.searchsorted(sizes[order], np.arange(longest + 1), "right")
        mark, none = len(self.bytes_of), len(self.made)
        ids = np.empty((0, longest + 2), np.int32)
        ranks = np.empty((0, longest + 1), np.int32)
        place = np.empty(0, np.int64)
        for size in range(longest, 0, -1):
            new = order[ends[size - 1] : ends[size]]
            if len(new):
                run = np.frombuffer(b"".join([words[i] for i in new.tolist()]), np.uint8).reshape(-1, size)
                pairs = self.byte_ranks[run[:, :-1], run[:, 1:]]
                ids = np.concatenate([ids, np.pad(self.first_ids[run], ((0, 0), (1, 1)), constant_values=mark)])
                ranks = np.concatenate([ranks, np.pad(pairs, ((0, 0), (1, 1)), constant_values=none)])
                place = np.concatenate([place, new])
            at = ranks.argmin(1)
            best = ranks[np.arange(len(at)), at]
            done = best == none
            if done.any():
                yield place[done], ids[done, 1:-1]
                ids, ranks, place, at, best = (x[~done] for x in (ids, ranks, place, at, best))
            row, made = np.arange(len(at)), self.made[best]
            ids[row, at] = made
            kept = np.ones(ids.shape, bool)
            kept[row, at + 1] = False
            ids = ids[kept].reshape(len(at), size + 1)
            ranks = ranks[kept[:, 1:]].reshape(len(at), size)
            ranks[row, at - 1] = self.ranks.find(ids[row, at - 1], made)
            ranks[row, at] = self.ranks.find(made, ids[row, at + 1])

    def stream(self, word: bytes) -> Iterator[int]:
        """Ids of a run of bytes of any length, each emitted once it is stable."""
        start = 0
        while len(word) - start > self.window:
            stable = self.window - self.lookahead
            end = 0
            for i in self._merge(word[start : start + self.window]):
                if end + len(self.bytes_of[i]) > stable:
                    break
                end += len(self.bytes_of[i])
                yield i
            start += end
        yield from self._merge(word[start:])

    def _split(self, text: str) -> list[str]:
        if text.isascii() or UNKNOWN.search(text) is None:
            return WORDS.findall(text)
        if self.splitter is None:
            from tokenizers import Tokenizer

            self.splitter = Tokenizer.from_file(self.path).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Ids of each word or special token; equal ones are merged once."""
        coded = pa.array(words, pa.string()).dictionary_encode()
        short, places, found = [], [], []
        for i, word in enumerate(coded.dictionary.to_numpy(zero_copy_only=False).tolist()):
            run = word.encode()
            if word not in self.special and len(run) <= SHORT_BYTES:
                short.append(run)
                places.append(i)
                continue
            ids = [self.special[word]] if word in self.special else self.stream(run)
            found.append((np.array([i]), np.fromiter(ids, np.int32)[None]))
        places = np.array(places, np.int64)
        found.extend((places[at], ids) for at, ids in self._merge_together(short))
        if not found:
            return list_array([0], np.empty(0, np.int32))
        sizes = np.concatenate([np.full(len(ids), ids.shape[1]) for _, ids in found])
        merged = list_array(np.append(0, np.cumsum(sizes)), np.concatenate([ids.ravel() for _, ids in found]))
        row = np.empty(len(sizes), np.int64)
        row[np.concatenate([at for at, _ in found])] = np.arange(len(sizes))
        return merged.take(pa.array(row[coded.indices.to_numpy()]))

    def _encode_units(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that follow a space and have no space after another white one.

        No word spans the spaces in them, so what stands between two is split into words once.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        units = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Joined by spaces, units keep their words, and each begins at a word with a space.
        odd = [not u or u[0].isspace() for u in units]
        words = self._split("".join([" " + u for u, o in zip(units, odd) if not o]))
        starts = np.flatnonzero(np.fromiter((w[0] == " " for w in words), bool, len(words)))
        begin, order = starts.tolist(), [i for i, o in enumerate(odd) if not o]
        for i, o in enumerate(odd):
            if o:
                begin.append(len(words))
                order.append(i)
                words += self._split(" " + units[i])
        ids = self._encode_words(words)
        by_unit = list_array(ids.offsets.to_numpy()[[*begin, len(words)]], ids.values)
        row = np.empty(len(units), np.int64)
        row[order] = np.arange(len(units))
        found = by_unit.take(pa.array(row[coded.indices.to_numpy()]))
        ends = found.offsets.to_numpy()[split.offsets.to_numpy()]
        values = found.values.to_numpy()
        return [values[a:b] for a, b in zip(ends, ends[1:])]

    def _pieces(self, text: str) -> Iterator[tuple[bool, str]]:
        """Special tokens, and the text between them cut where no word is.

        Cuts are made before spaces that follow a visible character: no word spans
        those. True marks pieces for ``_encode_units``, without the space before them.
        """
        for part in self.special_split.split(text) if self.special_split else [text]:
            start = 0
            while start < len(part):
                cut = PIECE_END.search(part, start + PIECE_CHARS) if len(part) - start > PIECE_CHARS else None
                end = cut.end() if cut else len(part)
                piece = part[start:end]
                start = end
                if SPACE_BEFORE_SPACE.search(piece) or part in self.special:
                    yield False, piece
                    continue
                head, space, rest = piece.partition(" ")
                if head:
                    yield False, head
                if space:
                    yield True, rest

    def _encode_group(self, pieces: list[tuple[bool, str]]) -> Iterator[np.ndarray]:
        """Ids of each piece."""
        words, ends = [], [0]
        for spaced, piece in pieces:
            if not spaced:
                words += [piece] if piece in self.special else self._split(piece)
                ends.append(len(words))
        ids = self._encode_words(words)
        ends, values = ids.offsets.to_numpy()[ends], ids.values.to_numpy()
        others = (values[a:b] for a, b in zip(ends, ends[1:]))
        units = iter(self._encode_units([piece for spaced, piece in pieces if spaced]))
        return (next(units if spaced else others) for spaced, _ in pieces)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each whole text, read ahead in groups of about ``GROUP_CHARS`` characters."""
        parts: list[np.ndarray] = [np.empty(0, np.int32)]
        pieces: list[tuple[bool, str]] = []
        ends: list[int] = []  # how many pieces of the group belong to each text that ends in it
        chars = begun = 0

        def finished() -> Iterator[np.ndarray]:
            coded = self._encode_group(pieces)
            for n in ends:
                yield np.concatenate([*parts, *islice(coded, n)])
                del parts[1:]
            parts.extend(coded)

        for text in texts:
            for piece in self._pieces(text):
                pieces.append(piece)
                begun += 1
                chars += len(piece[1])
                if chars >= GROUP_CHARS:
                    yield from finished()
                    pieces, ends, chars, begun = [], [], 0, 0
            ends.append(begun)
            begun = 0
        yield from finished()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        return next(self.encode_all([text])).tobytes()

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        bytes_of, text = self.bytes_of.__getitem__, []
        for i in range(0, len(ids), DECODE_IDS):
            text.append(state.decode(b"".join(map(bytes_of, ids[i : i + DECODE_IDS]))))
        text.append(state.decode(b"", final=True))
        return "".join(text)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The vocabulary at ``path``, loaded once per Python worker."""
    return Transducer(path)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """Text of an ``array<int>`` column; null counts as no ids."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = transducer(vocabulary)
        return pa.array([coder.decode(row.as_py() or []) for row in rows], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded`` to the rows, replacing columns of those names.

    One function does both, since Spark would encode again for each use of the ids.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def code(texts: pa.Array) -> pa.Array:
        coder = transducer(vocabulary)
        ids = list(coder.encode_all(t.as_py() or "" for t in texts))
        decoded = pa.array([coder.decode(x.tolist()) for x in ids], pa.string())
        lists = list_array(list(accumulate(map(len, ids), initial=0)), np.concatenate([np.empty(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])

    coded = docs.select(*(docs[c] for c in docs.columns if c not in ("ids", "decoded")), code(text).alias("_coded"))
    return coded.select("*", "_coded.ids", "_coded.decoded").drop("_coded")


def digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip(docs.select("doc_id", text), vocabulary, text).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
