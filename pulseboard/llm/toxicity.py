"""Toxicity scores from gradient-boosted trees over dense text features.

The features are the density of words that mark toxic documents (two strength
groups of words and word stems, learned from labels), how often such words stand near a second-person
word, how many of them are disguised with digits or punctuation, and the shares
of capitals, exclamation and other punctuation. Isotonic calibration on a part
of the sample that the trees never saw turns the trees' output into
probabilities.

Nothing but the text enters a score. Null and empty texts have all features
zero and get the score of a text without toxic words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.boosting import Trees, fit_trees, isotonic
from pulseboard.llm.labelled import held_out, labelled_sample

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch euer tu toi te ton ta vous votre tú ti usted ustedes tus".encode().split()
)
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Characters that often stand for letters.
DISGUISE = bytes.maketrans(b"0134578@$", b"oieastbas")
REMOVED = bytes(b for b in PUNCTUATION if b not in b"@$")
NEAR_WORDS = 5
STEM_BYTES = (4, 5, 6)
FEATURES = {
    "strong_density": 1,
    "mild_density": 1,
    "strong_hits": 1,
    "near_second_person": 1,
    "disguised_share": 1,
    "capital_share": 0,
    "exclamation_share": 0,
    "punctuation_share": 0,
    "inner_symbol_share": 0,
    "log_words": 0,
}


def plain_words(text: str) -> list[bytes]:
    """Lower-case words with disguises undone."""
    return text.lower().encode().translate(DISGUISE, REMOVED).split()


def with_stems(word: bytes) -> set[bytes]:
    """A word and its first letters, marked as stems, so that inflected forms count together."""
    return {word, *(word[:n] + b"*" for n in STEM_BYTES if len(word) >= n)}


@dataclass
class Lexicon:
    """Words, and stems that end in an asterisk."""

    strong: frozenset[bytes]
    mild: frozenset[bytes]

    def __post_init__(self):
        self.heads = frozenset(w[: STEM_BYTES[0]] for w in self.strong | self.mild)

    def found(self, words: list[bytes]) -> tuple[list[int], int]:
        """Places of the strong words, and the number of mild ones."""
        head, heads = STEM_BYTES[0], self.heads
        marked = [(i, with_stems(w)) for i, w in enumerate(words) if w[:head] in heads]
        strong = [i for i, forms in marked if forms & self.strong]
        return strong, sum(not forms.isdisjoint(self.mild) for _, forms in marked)

    def features(self, text: str) -> list[float]:
        words = plain_words(text)
        n = max(len(words), 1)
        strong, mild = self.found(words)
        near = disguised = 0
        if strong:
            person = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON] or [-(10**9)])
            near = sum(bool((abs(person - i) <= NEAR_WORDS).any()) for i in strong)
            open_words = [w.strip(PUNCTUATION) for w in text.lower().encode().split()]
            disguised = max(0, len(strong) - len(self.found(open_words)[0]))
        data = np.frombuffer(text.encode(), np.uint8)
        size = max(len(data), 1)
        counts = np.bincount(data, minlength=128)
        symbols = int(counts[list(REMOVED + b"@$")].sum())
        return [
            len(strong) / n, mild / n, float(min(len(strong), 20)), near / n, disguised / n,
            counts[65:91].sum() / size, counts[33] / size, symbols / size,
            counts[list(b"@$*#%&")].sum() / size, np.log1p(len(words)),
        ]


def learn_lexicon(sample: DataFrame, strong_lift: float = 6.0, mild_lift: float = 2.5, most: int = 200) -> Lexicon:
    """Words and stems that far more toxic than other documents of the sample hold."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                found[label].update({form for word in set(plain_words(text)) for form in with_stems(word)})
            for label, words in enumerate(found):
                yield pd.DataFrame({"word": list(words), "label": label, "n": list(words.values())}).astype({"label": "int32", "n": "int64"})

    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInPandas(run, "word binary, label int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    least = max(3, toxic // 40)  # leaves out the words of single, much copied documents
    marked = counts.withColumn("lift", lift).where((F.col("toxic") >= least) & (F.col("lift") >= mild_lift))
    words = marked.orderBy(F.desc(F.col("toxic") * F.log("lift")), "word").limit(most).collect()
    return Lexicon(
        frozenset(bytes(w.word) for w in words if w.lift >= strong_lift),
        frozenset(bytes(w.word) for w in words if w.lift < strong_lift),
    )


@dataclass
class Scorer:
    lexicon: Lexicon
    trees: Trees
    points: tuple[np.ndarray, np.ndarray]

    def score(self, texts: list[str]) -> np.ndarray:
        x = np.array([self.lexicon.features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return np.interp(self.trees.margin(x), *self.points)


def learn(sample: DataFrame) -> Scorer | None:
    """Fit on a bounded sample with ``text`` and ``label``; None if a label is missing."""
    lexicon = learn_lexicon(sample)
    columns = ", ".join(f"{name} double" for name in FEATURES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([lexicon.features(t) for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.DataFrame(x, columns=list(FEATURES)).assign(label=batch["label"].to_numpy())

    rows = sample.mapInPandas(run, f"{columns}, label int").toPandas().sort_values([*FEATURES, "label"])
    x, y = rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    calibrates = np.arange(len(y)) % 4 == 0
    trees = fit_trees(x[~calibrates], y[~calibrates], list(FEATURES.values()), trees=60, depth=3)
    return Scorer(lexicon, trees, isotonic(trees.margin(x[calibrates]), y[calibrates]))


def score_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000, key: str = "doc_id") -> DataFrame:
    """Toxicity of every document.

    Returns ``key``, ``held_out`` (never learned from), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1); at most ``sample_docs`` of them are learned from. With
    no labels of both kinds every score is 0.
    """
    scorer = learn(labelled_sample(docs, labels, "toxic", sample_docs))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score([t or "" for t in texts]) if scorer else np.zeros(len(texts)))

    scored = docs.select(key, held_out(F.col(key)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000) -> DataFrame:
    """The documents that score below 0.5, whole."""
    scorer = learn(labelled_sample(docs, labels, "toxic", sample_docs))

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score([t or "" for t in texts]) >= 0.5 if scorer else np.zeros(len(texts), bool))

    return docs.where(~toxic("text"))
