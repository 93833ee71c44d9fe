"""Find and redact e-mail addresses, IP addresses, card and phone numbers.

Spans in their usual notation are found by fixed rules and always redacted. People
also write them in other ways ("name (at) host (dot) org", "555 0100 200", card
groups with dots between), so wide patterns propose further spans, which may
overlap. Boosted trees judge each proposal by its format and its surroundings, and
proposals at or above a threshold calibrated for their kind are redacted too.

The trees need no labels by hand. Spans that the rules find in a sample of the
corpus are rewritten in place in other notations, which gives examples of personal
data; proposals that are no such spans, and look-alikes written in their place
(dates, sums, numbers without a valid check digit), give the others. The threshold
is the lowest at which the redactions among examples set aside are right often
enough.

Null and empty texts have no spans. Rows are judged one by one, so repeated rows and
null ids each give a row of their own. Without any example of a kind only the rules
find it.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.boosting import Trees, fit_trees, isotonic

KINDS = ("email", "ip", "card", "phone")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DIGIT = re.compile("[0-9]")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
RULES = {
    # A number starts where no digit comes before, so long runs of digits are read once.
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Signs and words that stand for the two marks of an e-mail address.
AT, AT_WORD = r"(?: ?[@＠] ?| ?[(\[{<] ?at ?[)\]}>] ?)", " at "
DOT_WORD = r"(?: dot | ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?)"
#: Wide patterns: other signs and words between the parts, national phone numbers.
PROPOSALS = {
    "email": re.compile(
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{AT}[\w-]{{1,63}}+(?:(?:\.| \. |{DOT_WORD})[\w-]{{1,63}}+)+"
        rf"|{AT_WORD}[\w-]{{1,63}}+(?:{DOT_WORD}[\w-]{{1,63}}+)+)", re.IGNORECASE),
    "ip": re.compile(r"(?<![\w.,])[0-9]{1,3}(?: ?(?:[.,:]|[(\[{]\.[)\]}]|[(\[{]?dot[)\]}]?) ?[0-9]{1,3}){3}(?!\w|[.,][0-9])"),
    "phone": re.compile(r"(?<![\w.,])(?:\+|\()?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?!\w|[.,][0-9])"),
}
#: Groups of digits in a row, some of which may form a card number.
NUMBER_ROW = re.compile(r"(?<!\w)[0-9]+(?:[ ./_:-]{1,3}[0-9]+)*(?!\w)")
MOST_GROUPS = 6
#: What a lower-case text holds wherever the pattern for e-mail addresses can match.
AT_OR_DOT = ("@", "＠", " dot ", "dot)", "dot]", "dot}", "dot>", "at)", "at]", "at}", "at>", "at )", "at ]", "at }", "at >")
#: Words that announce each kind, and words that announce other numbers.
CUES = {
    "email": ("mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "fax", "mobil", "llam", "appel"),
}
OTHER_CUES = ("isbn", "order", "version", "date", "invoice", "page", "vol", "total", "id", "no.")
SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
#: Features and whether more of each may only raise the score (1).
FEATURES = {
    "own_cue": 1, "other_cue": 0, "digits": 0, "length": 0, "groups": 0, "first_group": 0,
    "last_group": 0, "longest_group": 0, "shortest_group": 0, "over_a_byte": 0, "separators": 0, "signs": 0,
    "plus": 0, "brackets": 0, "letters": 0, "spaces": 0, "leading_zeros": 0, "last_word": 0, "before": 0, "after": 0, "digits_near": 0,
}

Span = tuple[str, int, int]


def passes_check(digits: str) -> bool:
    """Whether the last digit fits the others (Luhn)."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fits(kind: str, found: str) -> bool:
    """Whether a match of a rule holds numbers that its kind allows."""
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found.split("."))
    digits = "".join(filter(str.isdigit, found)) if len(found) < 1000 else found
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_check(digits)
    return 9 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans in usual notation, by start, then kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        end = at + 1
        if host:
            end = host.end()
            found.append(("email", start, end))
        at = text.find("@", end)
    if DIGIT.search(text):
        for kind, rule in RULES.items():
            found.extend((kind, m.start(), m.end()) for m in rule.finditer(text) if fits(kind, m[0]))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def card_proposals(text: str) -> Iterator[Span]:
    """Neighbouring groups of digits that have a card number's length and check digit."""
    for row in NUMBER_ROW.finditer(text):
        if row.end() - row.start() < 12:
            continue
        numbers = row[0]
        groups = [(m.start(), m.end()) for m in re.finditer("[0-9]+", numbers)]
        for i, (start, _) in enumerate(groups):
            digits = ""
            for a, end in groups[i : i + MOST_GROUPS]:
                if len(digits) + end - a > 19:
                    break
                digits += numbers[a:end]
                if len(digits) >= 12 and passes_check(digits):
                    yield "card", row.start() + start, row.start() + end


def proposals(text: str) -> list[Span]:
    """Spans of the wide patterns, which may overlap."""
    lower = text.lower()
    kinds = ["email"] if any(sign in lower for sign in AT_OR_DOT) else []
    found = []
    if DIGIT.search(text):
        kinds += ["ip", "phone"]
        found = list(card_proposals(text))
    return found + [(kind, m.start(), m.end()) for kind in kinds for m in PROPOSALS[kind].finditer(text)]


def sign_class(sign: str) -> int:
    return 0 if not sign else 1 if sign.isspace() else 2 if sign.isdigit() else 3 if sign.isalpha() else 4


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 40) : start].lower()
    around = before + text[end : end + 40]
    groups = re.findall(r"\d+", found) or [""]
    digits, sizes = "".join(groups), [len(g) for g in groups]
    between = re.findall(r"[^\w]+", found)
    return [
        float(any(cue in before for cue in CUES[kind])), float(any(cue in before for cue in OTHER_CUES)), len(digits), len(found), len(groups), sizes[0], sizes[-1],
        max(sizes), min(sizes), float(any(int(g or 0) > 255 for g in groups)), len(between), len(set("".join(between)) - {" "}),
        found[0] == "+", sum(c in "()[]{}<>" for c in found), sum(c.isalpha() for c in found), found.count(" "),
        sum(g[0] == "0" for g in groups if g), len(re.split(r"[^\w]+", found)[-1]),
        sign_class(text[start - 1 : start]), sign_class(text[end : end + 1]), sum(c.isdigit() for c in around),
    ]


def other_notations(kind: str, found: str) -> list[str]:
    """The same data as people write it elsewhere."""
    if kind == "email":
        name, host = found.split("@")
        letters = re.sub("[0-9]+", "", found).strip(".-").split("@")  # most addresses hold no number
        marks = (
            (" @ ", "."), (" @ ", " . "), ("＠", "."), (" at ", " dot "), (" [at] ", "."), ("(at)", "."),
            *((f"{s}{a}at{b}{s}", f"{s}{a}dot{b}{s}") for a, b in ("()", "[]", "{}") for s in ("", " ")),
        )
        hosts = (name, host), letters, (letters[0], ".".join(letters[1].split(".")[-2:]))
        return [n + at + h.replace(".", dot) for n, h in hosts if n and h for at, dot in marks]
    groups = re.findall(r"\d+", found)
    if kind == "ip":
        return [dot.join(groups) for dot in ("[.]", "(.)", " . ", " dot ", "[dot]", "(dot)")]
    digits = "".join(groups)
    if kind == "card":
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [sign.join(fours) for sign in (" ", "-", ".", "/", "_", "  ", " - ", " / ")]
    area, rest = digits[-10:-7], (digits[-7:-4], digits[-4:])
    forms = [sign.join((area, *rest)) for sign in ("-", ".", " ", "/")]
    return [*forms, f"0{area} {''.join(rest)}", f"({area}) {rest[0]}-{rest[1]}", f"({area}){rest[0]} {rest[1]}", f"1-{forms[0]}", f"001 {forms[2]}", f"00{digits[:-10]} {area} {''.join(rest)}"]


def look_alikes(kind: str, rng: random.Random) -> list[str]:
    """Made-up text that the wide patterns propose although it names nobody."""
    n = lambda size: str(rng.randrange(10 ** (size - 1), 10**size))
    year, month, day = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29)
    if kind == "email":
        word = lambda: "".join(rng.choices("aeinorst", k=rng.randrange(2, 9)))
        return [f"{word()} @ {n(2)}.{n(2)}", f"{word()}@{n(1)}.{n(2)}", f"{word()} at {word()} dot {word()} dot {word()}", f"{word()} (at) {n(1)}.{n(1)}"]
    if kind == "ip":
        return [", ".join(n(rng.randrange(1, 4)) for _ in range(4)), f"{n(2)}:{n(2)}:{n(2)}:{n(2)}", f"{n(1)},{n(3)},{n(3)},{n(3)}", f"{n(1)} . {n(3)} . {n(3)} . 999"]
    if kind == "card":
        signs = rng.choice(("", " ", "-", ".", "/", "_"))
        digits = next(d for d in iter(lambda: n(16), None) if not passes_check(d))
        return [signs.join(re.findall("....", digits)), f"{year}-{month:02}-{day:02} {n(2)}:{n(2)}:{n(2)}", " ".join(n(3) for _ in range(5)), f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}"]
    return [
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}", f"{year}-{year + 5}", n(rng.randrange(7, 16)),
        f"{year}{month:02}{day:02}", " ".join(n(2) for _ in range(5)), f"{n(3)} {n(3)} {n(3)}.", f"{year} {year + 1} {year + 2}", f"{n(1)}-{n(5)}-{n(3)}-{n(1)}", f"{n(4)}-{n(4)}",
    ]


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """(kind, label, features) of proposals in a text and in rewritten copies of its spans."""
    known, rng = rule_spans(text), random.Random(zlib.crc32(text.encode()))
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in known:
        taken[start:end] = True
    for kind, start, end in proposals(text):
        if not taken[start:end].any():
            yield kind, 0, features(text, (kind, start, end))
    for kind, start, end in known:
        before, after = text[max(0, start - 60) : start], text[end : end + 60]
        found, number = text[start:end], str(rng.randrange(10**15, 10**16))
        others = other_notations(kind, found) if kind != "phone" or end - start > 10 else []
        # Rules miss a span that runs into the number after it.
        written = [(1, f"{a}{{}}{b}", found) for n in (number, number[:3]) for a, b in (("", f" {n}"), (f"{n} ", ""))]
        written += [(1, "{}", new) for new in others] + [(0, "{}", new) for new in look_alikes(kind, rng)]
        for label, place, new in written:
            left, right = place.split("{}")
            whole, a = before + left + new + right + after, len(before + left)
            for span in proposals(whole):
                if span[1] < a + len(new) and span[2] > a:
                    yield span[0], int(label and span == (kind, a, a + len(new))), features(whole, span)


@dataclass
class Judge:
    """Trees and threshold of each kind."""

    kinds: dict[str, tuple[Trees, tuple[np.ndarray, np.ndarray], float]]

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposals that pass, best first where they overlap; none that touches a span in ``taken``."""
        free = [s for s in proposals(text) if s[0] in self.kinds]
        if not free:
            return []
        used = np.zeros(len(text), bool)
        for _, start, end in taken:
            used[start:end] = True
        free = [s for s in free if not used[s[1] : s[2]].any()]
        scored = []
        for kind in {s[0] for s in free}:
            spans = [s for s in free if s[0] == kind]
            trees, points, threshold = self.kinds[kind]
            score = np.interp(trees.margin(np.array([features(text, s) for s in spans], float)), *points)
            scored += [(-p, s[1] - s[2], s) for p, s in zip(score.tolist(), spans) if p >= threshold]
        chosen = []
        for _, _, span in sorted(scored):
            if not used[span[1] : span[2]].any():
                used[span[1] : span[2]] = True
                chosen.append(span)
        return chosen


def lowest_threshold(score: np.ndarray, y: np.ndarray, least_precision: float) -> float | None:
    """The lowest score from which on enough examples are personal data, if half of all were."""
    order = np.argsort(-score, kind="stable")
    right, wrong = (np.cumsum(y[order] == label) / max((y == label).sum(), 1) for label in (1, 0))
    right = right / (right + wrong)
    ends = np.append(np.diff(score[order]) != 0, True)  # equal scores pass or fail together
    good = np.flatnonzero((right >= least_precision) & ends)
    return float(score[order][good[-1]]) if len(good) else None


def learn(docs: DataFrame, sample_docs: int, most_examples: int, least_precision: float, key: str, text: str) -> Judge:
    """Fit on examples from about ``sample_docs`` documents, chosen by id."""
    share = min(1.0, sample_docs / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share)).select(F.col(text).alias("text"))
    columns = ["kind", "label", "calibrates", *FEATURES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch["text"]:
                rows = [(k, y, zlib.crc32((t or "").encode()) % 3 == 0, *x) for k, y, x in examples(t or "")]
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(FEATURES, float))

    schema = "kind string, label int, calibrates boolean, " + ", ".join(f"{name} double" for name in FEATURES)
    # Copies count once, so a text with many copies does not outweigh the others.
    found = chosen.where("text is not null").mapInPandas(run, schema).distinct()
    rows = found.orderBy(F.xxhash64(*columns), *columns).limit(most_examples).toPandas()
    kinds = {}
    for kind, part in rows.groupby("kind"):
        x, y, held = part[list(FEATURES)].to_numpy(), part["label"].to_numpy(), part["calibrates"].to_numpy()
        if len(set(y[~held])) < 2 or len(set(y[held])) < 2:
            continue
        trees = fit_trees(x[~held], y[~held], list(FEATURES.values()), trees=60, depth=4)
        points = isotonic(trees.margin(x[held]), y[held])
        threshold = lowest_threshold(np.interp(trees.margin(x[held]), *points), y[held], least_precision)
        if threshold is not None:
            kinds[kind] = trees, points, threshold
    return Judge(kinds)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans share the first one's."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def with_redactions(
    docs: DataFrame,
    sample_docs: int = 20_000,
    most_examples: int = 60_000,
    least_precision: float = 0.99,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``spans`` and ``redacted``, replacing columns of those names.

    ``spans`` lists kind, start and end (code points) of all redactions and whether a
    fixed rule found them; ``redacted`` is the text with kinds in their place.
    """
    judge = learn(docs, sample_docs, most_examples, least_precision, key, text)

    @F.arrow_udf(f"spans {SPANS_SQL}, redacted string")
    def find(texts: pa.Array) -> pa.Array:
        spans, redacted = [], []
        for value in texts:
            body = value.as_py() or ""
            known = rule_spans(body)
            added = judge.accepted(body, known)
            every = [(*s, True) for s in known] + [(*s, False) for s in added]
            every.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            spans.append([dict(zip(("kind", "start", "end", "by_rule"), s)) for s in every])
            redacted.append(redact(body, known + added) if every else body)
        return pa.StructArray.from_arrays([pa.array(spans, SPANS), pa.array(redacted, pa.string())], ["spans", "redacted"])

    found = docs.select(*(docs[c] for c in docs.columns if c not in ("spans", "redacted")), find(text).alias("_found"))
    return found.select("*", "_found.spans", "_found.redacted").drop("_found")


def redaction_report(docs: DataFrame) -> DataFrame:
    """What every document holds: spans by fixed rules, counted and as a digest, and all spans."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = with_redactions(docs.select("doc_id", "text"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
