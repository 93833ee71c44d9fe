"""Personal data: the fixed rules against plain patterns, and learned notations on texts set aside.

All names, addresses and numbers are made up.
"""

import hashlib
import random
import re

from pulseboard.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_rules_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "_", "%", "+", "1", "25", "256", "007", "4111111111111111", "4111 1111 1111 1111", "(", ")", "é", "+1 (555) 010-0", "1.2.3.4", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pii.rule_spans(text) == plain_spans(text), text


def test_long_runs_without_any_span_are_read_once():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "a@" * 150_000, "1." * 150_000, "+1" * 150_000):
        assert len(pii.rule_spans(text)) in (0, 37_500)
        pii.proposals(text)


def card_number(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if pii.passes_check(digits + d))


def made_up_documents(spark, n=500):
    """Texts with data in usual notation, and eleven last ones with none or in other notations."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abdeilnorst", k=rng.randrange(2, 8)))
    texts = []
    for i in range(n):
        data = [
            f"{word()}.{word()}@{word()}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), card_number(rng),
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}", "", str(rng.randrange(10**15, 10**16)),
        ][i % 6]
        texts.append(f"{' '.join(word() for _ in range(20))} {data} {' '.join(word() for _ in range(20))}")
    others = {
        "reach ann.lee (at) sample (dot) org": "reach [EMAIL]", "cards 4111.1111.1111.1111 too": "cards [CARD] too",
        "host 172[.]20[.]110[.]5 is up": "host [IP] is up", "ring 555-010-2345 or so": "ring [PHONE] or so",
        "on 2024-06-03 at noon. Then": None, "number 4111.1111.1111.1112 fails": None, "x@y.zz": "[EMAIL]", "": None,
    }
    rows = [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(others)), (None, None), (None, "x@y.zz"), (None, "x@y.zz")]
    return spark.createDataFrame(rows, "doc_id long, text string"), others


def test_other_notations_are_redacted_and_look_alikes_left(spark):
    docs, others = made_up_documents(spark)
    found = pii.with_redactions(docs.selectExpr("*", "1 as spans")).cache()
    by_text = {r.text: r for r in found.where("doc_id >= 1000").collect()}
    assert {t: r.redacted for t, r in by_text.items()} == {t: want or t for t, want in others.items()}
    rows = found.where("doc_id < 1000").collect()
    for r in rows:
        assert [tuple(s)[:3] for s in r.spans if s.by_rule] == plain_spans(r.text)
    assert sum(not s.by_rule for r in rows for s in r.spans) <= 5
    assert sorted((r.redacted for r in found.where("doc_id is null").collect())) == ["", "[EMAIL]", "[EMAIL]"]


def test_report_lists_places(spark):
    docs = spark.createDataFrame([(1, "é x@y.zz 1.2.3.4"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in pii.redaction_report(docs).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found == {1: (1, 1, 0, 0, digest("email:2:8,ip:9:16"), "email:2:8,ip:9:16"), 2: (0, 0, 0, 0, digest(""), "")}
    assert pii.redaction_report(docs.limit(0)).count() == 0
