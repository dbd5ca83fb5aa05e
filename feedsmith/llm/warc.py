"""Write web pages as WARC archives, and read archives that may be damaged.

Archives hold one gzip member per record.  The reader also takes plain archives.  When a record
fails a check, the reader searches for the next gzip member or version line that starts a sound record,
goes on there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.session import work_path

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
#: Records of one archive file; it bounds what a task holds when it reads the file.
ARCHIVE_RECORDS = 5_000
#: Bytes of payload that the reader hands on at a time.
BATCH_BYTES = 1 << 24
#: Bytes unpacked at a time, so that finding a member's end copies little of what follows it.
READ_BYTES = 1 << 15

READ_SCHEMA = pa.schema(
    [
        *(("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string())),
        *(
            ("record_type", pa.string()),
            ("record_id", pa.string()),
            ("target_uri", pa.string()),
            ("refers_to", pa.string()),
        ),
        *(("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())),
    ]
)
READ_DDL = "archive string, offset long, length long, problem string, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; one that refers to another leaves its payload out."""
    block = HTTP_HEAD if refers_to else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri) if uri else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Payload-Length": str(len(payload)),
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": PROFILE if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id`` is
    the response and the others are revisits that refer to it.  A null html is an empty payload.  Rows
    that repeat the response's ``page_id``, and rows without an id that no page with one equals, are responses too.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    first = rows.where(
        F.octet_length("html") >= min_revisit_bytes
    ).groupBy("digest").agg(F.max("page_id").alias("keeper"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    dealt = rows.join(first, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urn = lambda i: f"urn:page:{'' if i is None else i}"
        for b in batches:
            packed = []
            for page_id, url, payload, refers_to in zip(*b.columns):
                to = refers_to.as_py()
                packed.append(
                    gzip_member(
                        record(
                            urn(page_id.as_py()), url.as_py(), payload.as_py(), None if to is None else urn(to), date
                        )
                    )
                )
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    # The text writer puts a separator after every row.  An empty gzip member is one that readers pass over.
    writer = dealt.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write
    separator = gzip_member(b"").decode("latin-1")
    writer.option("lineSep", separator).option("encoding", "ISO-8859-1").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS
    ).text(path)


def _plain_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends; a ``ValueError`` says which check failed."""
    version = VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header without end")
    fields = {}
    for line in data[version.end() : end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("broken header line")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not size.isascii() or not size.isdigit() or "warc-type" not in fields:
        raise ValueError("no length or type")
    start, stop = end + 4, end + 4 + int(size)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("no record end after the stated length")
    block = data[start:stop]
    method, _, value = fields.get("warc-block-digest", "").partition(":")
    if method.lower() == "sha1" and value.upper() != digest(block):
        raise ValueError("block digest differs")
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    revisit = fields["warc-type"] == "revisit"
    stated = fields.get("warc-payload-length", "")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get(
            "warc-payload-digest", ""
        ).rpartition(":")[2] or None if revisit else digest(payload),
        "payload_bytes": (int(stated) if stated.isdecimal() else None) if revisit else len(payload),
        "payload": None if revisit else payload,
    }, stop + 4


class BrokenMember(ValueError):
    """A gzip member that fails a check, with the sound records found in what could be unpacked."""

    def __init__(self, problem: str, records: list[dict]) -> None:
        super().__init__(problem)
        self.records = records


def _member(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records of the gzip member that starts at ``at``, and where it ends."""
    packer, parts, end, problem = zlib.decompressobj(31), [], at, None
    while not packer.eof and not problem:
        piece = data[end : end + READ_BYTES]
        try:
            parts.append(packer.decompress(piece))
        except zlib.error:
            problem = "broken gzip member"
            parts = [_unpacked(data, at, end + len(piece))]
        end += len(piece)
        if not piece:
            problem = "gzip member without end"
    text, found, inner, unsound, located = b"".join(parts), [], 0, None, False
    while inner < len(text):
        try:
            row, inner = _plain_record(text, inner)
            found.append(row)
        except ValueError as e:
            unsound = unsound or str(e)
            located = located or VERSION.match(text, inner) is not None
            following = VERSION.search(text, inner + 1)
            inner = following.start() if following else len(text)
    if problem and not located:
        # The member is damaged, but no record that starts in it is: the damage is taken to be in the last one.
        found = found[:-1]
    problem = problem or unsound
    if problem:
        raise BrokenMember(problem, found)
    return found, end - len(packer.unused_data)


def _unpacked(data: bytes, at: int, end: int) -> bytes:
    """What a broken gzip member gives before the byte at which unpacking fails."""
    packer, parts = zlib.decompressobj(31), []
    try:
        for i in range(at, end):
            parts.append(packer.decompress(data[i : i + 1]))
    except zlib.error:
        pass
    return b"".join(parts)


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and a row with ``problem`` for every gap between them.

    Offsets and lengths are bytes of the archive as stored.  Gaps and intact members cover the archive without overlap, but for
    empty gzip members.  The sound records of a damaged or cut-off member follow its gap, with its offset and length.
    """
    at, lost, problem, saved = 0, None, None, []
    while at < len(data):
        try:
            found, end = _member(data, at) if data[at : at + 2] == b"\x1f\x8b" else _one(data, at)
        except ValueError as e:
            if lost is None:
                lost, problem = at, str(e)
            saved += getattr(e, "records", [])
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        yield from _gap(lost, at, problem, saved)
        lost, saved = None, []
        for row in found:
            yield {"offset": at, "length": end - at, **row}
        at = end
    yield from _gap(lost, at, problem, saved)


def _gap(lost: int | None, at: int, problem: str | None, saved: list[dict]) -> Iterator[dict]:
    if lost is not None:
        yield {"offset": lost, "length": at - lost, "problem": problem}
        for row in saved:
            yield {"offset": lost, "length": at - lost, **row}


def _one(data: bytes, at: int) -> tuple[list[dict], int]:
    row, end = _plain_record(data, at)
    return [row], end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives below ``path``.

    Gaps have a ``problem`` and no record columns.  A revisit has no payload; its digest and length are those
    stated for the full payload.  An archive file is read whole by one task and may have up to 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(*b.columns):
                archive, rows, held = name.as_py(), [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": archive, **row})
                    held += len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, READ_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, READ_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ_DDL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every record's payload and what it refers to."""
    path = work_path(spark, "warc")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path, "2026-01-01T00:00:00Z")
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS long)")
    return read_archives(spark, path).where("problem IS NULL").select(
        *(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type"),
        *(page("refers_to").alias("refers_to"), "target_uri", "archive", "offset", "length"),
    )
