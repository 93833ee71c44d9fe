"""Document quality from plain rules and gradient-boosted trees over text statistics.

A document fails the plain rules if it has under 50 words or if over half its
words lie in three-word windows that occur again in it. The trees judge the
others. They are fitted on a bounded sample of labelled documents; more
repetition, more symbols and more repeated lines can only lower a score.

Null and empty texts have no words and fail the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.boosting import fit_trees
from pulseboard.llm.labelled import labelled_sample

SPACE, INNER, UPPER, LOWER, DIGIT, SYMBOL, STOP, OTHER = range(8)
#: Class of each byte of UTF-8; INNER bytes continue a code point.
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[[32, *range(9, 14)]] = SPACE
CLASSES[0x80:0xC0] = INNER
CLASSES[ord("A") : ord("Z") + 1] = UPPER
CLASSES[ord("a") : ord("z") + 1] = LOWER
CLASSES[ord("0") : ord("9") + 1] = DIGIT
CLASSES[list(b"#*$%&|<>")] = SYMBOL
CLASSES[list(b".!?")] = STOP

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features and whether more of each may only raise (1) or lower (-1) the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": 0,
    "digit_share": 0,
    "stop_share": 0,
    "other_share": 0,
    "distinct_share": 0,
    "line_words": 0,
}


def statistics(text: str) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``FEATURES`` of one text."""
    data = text.encode()
    kinds = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=8)
    words = data.split()
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    repeated = 0
    if len(words) > 3:
        pairs = ids[:-1] * len(words) + ids[1:]
        pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(words) + ids[2:], return_inverse=True, return_counts=True)
        again = np.zeros(len(words), bool)
        at = np.flatnonzero(times[window] > 1)
        for k in range(3):
            again[at + k] = True
        repeated = int(again.sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    chars = int(kinds.sum() - kinds[SPACE] - kinds[INNER])
    n, doubled = len(words), len(lines) - len(set(lines))
    per_word, per_char = max(n, 1), max(chars, 1)
    return [n, chars, int(kinds[SYMBOL]), doubled, repeated], [
        np.log1p(n), chars / per_word, kinds[SYMBOL] / per_char, doubled / max(len(lines), 1), repeated / per_word,
        kinds[UPPER] / per_char, kinds[DIGIT] / per_char, kinds[STOP] / per_char, kinds[OTHER] / per_char,
        len(seen) / per_word, n / max(len(lines), 1),
    ]


def text_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample."""
    columns = ", ".join(f"{name} double" for name in FEATURES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([statistics(t)[1] for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.DataFrame(rows, columns=list(FEATURES)).assign(label=batch["label"].to_numpy())

    found = sample.mapInPandas(run, f"{columns}, label int").toPandas().sort_values([*FEATURES, "label"])
    return found[list(FEATURES)].to_numpy(), found["label"].to_numpy()


def judge(
    docs: DataFrame,
    labels: DataFrame,
    least_score: float = 0.5,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    sample_docs: int = 12_000,
    key: str = "doc_id",
) -> DataFrame:
    """Statistics, rule verdict, score and verdict for every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); at most ``sample_docs``
    of them are learned from. Without any label all documents that pass the
    plain rules are kept.
    """
    x, y = text_features(labelled_sample(docs, labels, "quality", sample_docs))
    trees = fit_trees(x, y, list(FEATURES.values())) if len(y) else None
    verdict = [*(f"{c} long" for c in COUNTS), "base_failed boolean", "score double", "kept boolean"]

    @F.arrow_udf(", ".join(verdict))
    def run(texts: pa.Array) -> pa.Array:
        found = [statistics(t.as_py() or "") for t in texts]
        counts = np.array([f[0] for f in found], np.int64).reshape(-1, len(COUNTS))
        failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated_percent * counts[:, 0])
        x = np.array([f[1] for f in found], float).reshape(-1, len(FEATURES))
        score = trees.probability(x) if trees else np.ones(len(x))
        columns = [*counts.T, failed, score, ~failed & (score >= least_score)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in verdict])

    return docs.select(key, run("text").alias("_found")).select(key, "_found.*")
