"""Web archives packaged in ZIP files, read by byte ranges.

Each archive is a ZIP file that stores, uncompressed, a WARC file of
separately compressed records and an index with every record's place in it.
The reader parses the ZIP's directories itself (ZIP64 included), finds where
the members start, and then fetches only the byte ranges that the index names:
nothing is extracted and no task reads an archive whole.

Pages with an equal payload of at least ``least_bytes`` bytes are stored once;
the others become revisit records that refer to the one with the smallest id.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.staging import stored
from pulseboard.sources.tables import new_run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORDS = (
    "path string, record_id string, record_type string, refers_to string, target_uri string, "
    "payload binary, payload_digest string, payload_bytes long"
)
END_RECORD, END_64, LOCATOR_64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location; plain paths are local to a shared mount."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member of a ZIP file."""

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(END_RECORD)
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        place = read(tail_start + end - 20, 20)
        if place[:4] != LOCATOR_64:
            raise ValueError("no ZIP64 locator")
        record = read(struct.unpack("<Q", place[8:16])[0], 56)
        if record[:4] != END_64:
            raise ValueError("no ZIP64 end record")
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("broken ZIP directory")
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain = struct.unpack("<II", directory[at + 20 : at + 28])
        name_length, extra_length, comment_length = struct.unpack("<HHH", directory[at + 28 : at + 34])
        header, = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length :][:extra_length]
        at += 46 + name_length + extra_length + comment_length
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            local = read(header, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"no local header for {name}")
            found[name] = header + 30 + sum(struct.unpack("<HH", local[26:30])), packed
    return found


def record(kind: str, page_id, url: str | None, refers_to, payload: bytes, digest: str, when: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": when,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple:
    """Fields of ``RECORDS`` after the path; payload digests are checked."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    name = lambda field: fields[field][1:-1] if field in fields else None
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {name('WARC-Record-ID')} does not match its digest")
    return (
        name("WARC-Record-ID"), fields["WARC-Type"], name("WARC-Refers-To"), fields["WARC-Target-URI"],
        payload, digest, int(sizes[0]),
    )


def write_archives(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 100, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the paths of the archives.

    Null html is an empty payload. Rows with a null or repeated page_id are archived
    like others; of equal pages with one id, none refers to another. A task starts a new archive after
    ``archive_bytes`` compressed bytes. A task that runs twice leaves a second
    archive behind, which the returned table does not list.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = F.octet_length("html") >= least_bytes
    first = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        data, index = io.BytesIO(), []

        def close() -> pd.DataFrame:
            out = io.BytesIO()
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(DATA, data.getvalue())
                archive.writestr(INDEX, "".join(index))
            name = f"{uuid.uuid4().hex}.wacz"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(f"{base}/{name}") as file:
                file.write(out.getbuffer())
            return pd.DataFrame({"path": [f"{folder}/{name}"]})

        for batch in batches:
            for page_id, url, text, digest, refers_to in batch.itertuples(index=False):
                packed = record("revisit" if refers_to else "response", page_id, url, refers_to, text.encode(), digest, when)
                place = {"offset": data.tell(), "length": len(packed), "filename": DATA, "url": url}
                index.append(f"{page_id} {when} {json.dumps(place)}\n")
                data.write(packed)
                if data.tell() >= archive_bytes:
                    yield close()
                    data, index = io.BytesIO(), []
        if index:
            yield close()

    # Ids travel as text: pandas turns whole numbers beside nulls into floats.
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("page_id", "refers_to")]
    written = rows.select(texts[0], "url", "html", "digest", texts[1]).mapInPandas(run, "path string")
    return stored(written, "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the ZIP-packaged archives at ``path``.

    One step reads directories and indexes, the next fetches the records'
    byte ranges, dealt out evenly. Members that are not named by an index are
    not read; a compressed member counts as missing.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    found = members(file, file.size())
                    places = []
                    for start, length in (found[m] for m in found if m.startswith("indexes/")):
                        file.seek(start)
                        for line in file.read(length).decode().splitlines():
                            place = json.loads(line[line.index("{") :])
                            places.append((path, found[place["filename"]][0] + int(place["offset"]), int(place["length"])))
                yield pd.DataFrame(places, columns=["path", "start", "length"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, ranges in batch.groupby("path"):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    ranges = ranges.sort_values("start")
                    for i in range(0, len(ranges), 256):
                        rows = []
                        for start, length in ranges[["start", "length"]].iloc[i : i + 256].itertuples(index=False):
                            file.seek(start)
                            rows.append((path, *parse_record(file.read(length))))
                        yield pd.DataFrame(rows, columns=columns)

    ranges = archives.select("path").mapInPandas(locate, "path string, start long, length long")
    # A fixed number, since places are small rows that would be put together into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = ranges.repartition(tasks, "path", F.floor(F.col("start") / (4 << 20)))
    return dealt.mapInPandas(fetch, RECORDS)


def archive_round_trip(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Archive pages, read the archives back and report each page's record."""
    records = read_archives(write_archives(pages, least_bytes=least_bytes))
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) as long)")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
