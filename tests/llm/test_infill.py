"""Examples with a missing middle against cuts of plain strings."""

import hashlib
import random
import re

import zstandard

from pulseboard.llm import infill

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def made_up_text(rng, most=60):
    return "".join(rng.choice(["word", "x", " ", "é", "\n", "😀", "<", ">", "P", "7", "longerword"]) for _ in range(rng.randrange(most)))


def test_cuts_fall_where_units_end():
    rng = random.Random(1)
    for _ in range(500):
        text, size = made_up_text(rng), rng.choice([1, 3, 8, 1000])
        frames, units = infill.to_frames(text.encode(), size), UNITS.findall(text)
        assert (frames[-1][1:] if frames else (0, 0)) == (len(units), len(text))
        at = rng.randint(0, len(units))
        for part, want in zip(infill.cut(frames, at), ("".join(units[:at]), "".join(units[at:]))):
            assert b"".join(infill.decompress(f[0]) for f in part).decode() == want


def plain_example(doc_id, text):
    """The example's form, parts and text from the whole string."""
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return n, "plain", None, None, text
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if d % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_those_of_plain_strings(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng) + rng.choice(["", "", "", "<S>"]), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (None, "a null id", "x"), (5, rows[5][1], "x"), (302, "z" * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    wants = sorted(((i, *plain_example(i, t or "")) for i, t, _ in rows), key=str)
    for size in (4, 1 << 16):
        examples = infill.fill_in_middle(docs, frame_bytes=size)
        found = examples.withColumn("text", infill.text_column("example"))
        assert sorted((tuple(r)[:5] + (r.text,) for r in found.drop("example").collect()), key=str) == wants
    assert {w[2] for w in wants} == {"plain", "psm", "spm"}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = infill.with_digests(examples).select("doc_id", "output_sha256", "restored_sha256").collect()
    texts = sorted((str(i), digest(plain_example(i, t or "")[-1]), digest(t or "")) for i, t, _ in rows)
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == texts
    assert infill.with_digests(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_the_frames_of_an_example_are_a_file_of_its_text():
    example, *_ = infill.arrange(infill.to_frames(b"one two three four", 5), "psm", 2, 4)
    reader = zstandard.ZstdDecompressor().stream_reader(b"".join(example), read_across_frames=True)
    assert reader.read() == b"<P>one <S>three four<M>two "
