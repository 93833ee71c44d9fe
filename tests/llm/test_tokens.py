"""Tokens against the reference tokenizer library, packing against its inputs."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulseboard.llm import bpe, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: odd spacing, special marks, long runs, several scripts.
TEXTS = [
    "", " ", "  a", "a  b \n x\n\n", "don't we'll", "<|endoftext|>a <|endoftext|>", "é😀 中文" * 50,
    "ab" * 9000, "=" * 7000, " " * 5000 + "x", "\x85z \x1c", "word " * 20000,
]


def test_ids_equal_the_library():
    ours, library = bpe.transducer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    random.seed(5)
    letters = ["ab ", "etaoin shrdlu", " \n\tab1.'", "éüß aeiou", "-=_*", "　a中😀"]
    texts = TEXTS + ["".join(random.choices(random.choice(letters), k=random.choice([3, 30, 4000]))) for _ in range(300)]
    for text in texts:
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("group_chars", [1, 40, 1 << 23])
def test_groups_of_texts_equal_the_library(monkeypatch, group_chars):
    monkeypatch.setattr(bpe, "GROUP_CHARS", group_chars)
    monkeypatch.setattr(bpe, "PIECE_CHARS", 16)
    ours, library = bpe.transducer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    random.seed(6)
    # Made-up texts: white characters beside spaces, a character without a class, special marks.
    parts = [" ", " ", "\n", "\t", "\x85", "it's", "two", "deux", "été", "中", "12", ",", "\U000323b0", "<|endoftext|>", "x" * 70]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(200)]
    found = [ids.tolist() for ids in ours.encode_all(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_new_words_are_not_merged_one_by_one(monkeypatch):
    coder, single = bpe.Transducer(VOCABULARY), []
    merge = coder._merge
    monkeypatch.setattr(coder, "_merge", lambda word: single.append(word) or merge(word))
    text = " ".join(f"word{'abcdefghij'[i % 10] * (i // 10)}" for i in range(300))
    assert coder.decode(np.frombuffer(coder.encode(text), np.int32).tolist()) == text
    assert single == []


def test_long_runs_are_emitted_window_by_window():
    coder = bpe.transducer(VOCABULARY)
    run = b"thenation" * 3000
    assert len(run) > coder.window
    assert list(coder.stream(run)) == coder._merge(run)


def test_half_characters_decode_like_the_library():
    ours, library = bpe.transducer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    ids = np.frombuffer(ours.encode("中😀é"), np.int32).tolist()
    for cut in range(len(ids)):
        assert ours.decode(ids[cut:]) == library.decode(ids[cut:], skip_special_tokens=False)


def test_column_round_trip(spark):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe.round_trip(docs, VOCABULARY).collect()}
    assert all(found[i].decoded == (t or "") for i, t, _ in rows)
    assert bpe.round_trip(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("length", [1, 7, 64])
def test_best_fit_equals_a_plain_search(length):
    random.seed(length)
    sizes = np.array([random.randint(1, length) for _ in range(400)])
    rows = packing.best_fit_decreasing(sizes, length)
    free: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        room = min((f for f in free if f >= size), default=None)
        if room is None:
            free.append(length - size)
        else:
            free[free.index(room)] = room - size
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(length - sizes[row].sum() for row in rows) == sorted(free)


def test_packed_rows_hold_every_document_whole(spark):
    ids = {1: [5] * 70, 2: [], 3: [7, 8, 9], 4: list(range(16)), 5: None}
    docs = spark.createDataFrame(list(ids.items()), "doc_id long, ids array<int>")
    pieces = {}
    for row in packing.pack_tokens(docs, row_length=16, end_id=99, pad_id=0, pool_tokens=40).collect():
        values = np.frombuffer(bytes(row.ids), "uint16")
        assert len(values) == 16 and row.cumulative_lengths[-1] == row.n_tokens
        assert row.position_resets == row.cumulative_lengths[:-1]
        for d, p, a, b in zip(row.doc_ids, row.parts, row.cumulative_lengths, row.cumulative_lengths[1:]):
            pieces[d, p] = values[a:b].tolist()
    for d, want in ids.items():
        assert sum((pieces[k] for k in sorted(pieces) if k[0] == d), []) == [*(want or []), 99]


def test_ids_that_do_not_fit_are_refused(spark):
    docs = spark.createDataFrame([(1, [70_000])], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="token id 70000 does not fit uint16"):
        packing.pack_tokens(docs).collect()
    assert packing.pack_tokens(docs.limit(0)).count() == 0
