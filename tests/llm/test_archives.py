"""Archives written and read back, and the ZIP directory reader on its own."""

import hashlib
import io
import zipfile

from pulseboard.llm import warc


def test_members_are_found_in_plain_and_zip64_files():
    for wide in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            for name in ("archive/a", "indexes/é"):
                with archive.open(name, "w", force_zip64=wide) as file:
                    file.write(name.encode() * 3)
            archive.comment = b"a comment"
        found = warc.members(out, len(out.getvalue()))
        assert {n: out.getvalue()[a : a + k] for n, (a, k) in found.items()} == {
            n: n.encode() * 3 for n in ("archive/a", "indexes/é")
        }


def test_very_many_members_use_the_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(66_000):
            archive.writestr(f"{i}", b"x")
    assert len(warc.members(out, len(out.getvalue()))) == 66_000


def test_pages_come_back_with_repeats_as_revisits(spark):
    # Made-up pages: a long payload three times, a short one twice, none and null.
    html = {1: "short", 2: "short", 5: "é" * 80, 3: "é" * 80, 9: "é" * 80, 4: "", 6: None, 7: "<p>\r\n\r\n</p>" * 9000}
    urls = {1: None, 2: "http://a/ b\r\nX: y"}
    pages = spark.createDataFrame([(i, urls.get(i, "http://a/é"), h) for i, h in html.items()], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_small_archives_hold_the_same_records(spark):
    pages = spark.createDataFrame([(i, "http://a", f"page {i} " * 50) for i in range(40)], "page_id long, url string, html string")
    archives = warc.write_archives(pages.coalesce(1), archive_bytes=500)
    assert archives.count() > 5
    records = warc.read_archives(archives).collect()
    assert {bytes(r.payload).decode() for r in records} == {f"page {i} " * 50 for i in range(40)}


def test_large_ids_stay_exact(spark):
    # Made-up pages with ids beyond what a float can hold, one without an id and one twice.
    ids = [2**60 + 1, 2**60 + 2, None, 2**60 + 5, 2**60 + 5]
    pages = spark.createDataFrame([(i, "http://a", "same page " * 20) for i in ids], "page_id long, url string, html string")
    found = [(r.page_id, r.refers_to) for r in warc.archive_round_trip(pages.coalesce(1)).collect()]
    first = 2**60 + 1
    assert sorted(found, key=str) == sorted([(first, None), (None, first), *((i, first) for i in ids[1:] if i)], key=str)
