"""Write web pages to WARC archives and read archives back, damaged ones too.

Archives are ordinary gzip files with one member per record, written in parallel
by Spark.  The reader checks every record.  Where a check fails it looks for the
next place at which a sound record starts, goes on from there and reports the
bytes in between, so a fault costs the records it touches and no others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import read_table, stored
from tidewater.session import run_dir

RECORDS_PER_FILE = 5000
CAPTURED = "1970-01-01T00:00:00Z"    # pages carry no capture time of their own
_END = b"\r\n\r\n"
_PAGE_ID = "urn:page:"
_STEP = 1 << 16
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
_DAMAGED = "gzip member is damaged"

# Spark's text writer puts a separator after each row.  An empty gzip member is
# one that leaves the archive valid.
_SEPARATOR = gzip.compress(b"", mtime=0).decode("latin-1")

RECORDS = ("archive string, start long, end long, problem string, record_type string, "
           "record_id string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes,
                refers_to: int | None) -> bytes:
    """One uncompressed record: a response, or a revisit of page ``refers_to``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"),
             ("WARC-Record-ID", f"<{_PAGE_ID}{'' if page_id is None else page_id}>"),
             ("WARC-Date", CAPTURED), ("WARC-Target-URI", uri),
             ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
             ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
    if refers_to is not None:
        lines += [("WARC-Refers-To", f"<{_PAGE_ID}{refers_to}>"),
                  ("WARC-Profile",
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines += [("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines) + "\r\n"
    return head.encode() + block + _END


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(data: bytes, start: int = 0, needs_digest: bool = False) -> tuple[dict, int]:
    """The record that starts at ``start`` and the place after it.

    Raises ValueError, naming the fault, unless the record is sound.  With
    ``needs_digest`` a record that has none is not.
    """
    if not re.match(rb"WARC/1\.[01]\r\n", data[start:start + 10]):
        raise ValueError("no version line")
    head_end = data.find(_END, start)
    if head_end < 0:
        raise ValueError("header is cut off")
    head = _headers(data[start:head_end])
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no length")
    end = head_end + 4 + int(head["content-length"])
    if data[end:end + 4] != _END:
        raise ValueError("length is wrong")
    if needs_digest and "warc-block-digest" not in head and (
            "warc-payload-digest" not in head or head.get("warc-type") == "revisit"):
        raise ValueError("no digest")
    block = data[head_end + 4:end]
    if "warc-block-digest" in head and head["warc-block-digest"] != f"sha1:{payload_digest(block)}":
        raise ValueError("block digest differs")
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        size = len(payload)
        if head.get("warc-type") == "revisit":
            length = _headers(http).get("content-length", "")
            size = int(length) if length.isdecimal() else size
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if head.get("warc-type") != "revisit":
        if digest and digest != payload_digest(payload):
            raise ValueError("payload digest differs")
        digest = digest or payload_digest(payload)
    return {"record_type": head.get("warc-type"), "target_uri": head.get("warc-target-uri"),
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_bytes": size, "payload_digest": digest, "payload": payload}, end + 4


def _inflate(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``start`` up to its end or first fault.

    Also returns the place where reading stopped, and the fault.
    """
    member, parts, read, step = zlib.decompressobj(31), [], start, _STEP
    while not member.eof and read < len(data):
        before = member.copy() if step > 1 else member
        try:
            parts.append(member.decompress(data[read:read + step]))
            read += step
        except zlib.error:
            if step == 1:
                return b"".join(parts), read, _DAMAGED
            member, step = before, 1      # once more, byte by byte up to the fault
    end = min(read, len(data)) - len(member.unused_data)
    return b"".join(parts), end, None if member.eof else "gzip member is cut off"


def _place(member: bytes, size: int) -> int:
    """How many bytes of a gzip member hold the first ``size`` bytes of its content."""
    if not size:
        return 0
    reader = zlib.decompressobj(31)
    reader.decompress(member, size)
    return len(member) - len(reader.unconsumed_tail) - len(reader.unused_data)


def _read_at(data: bytes, start: int) -> tuple[list[dict], int, str | None]:
    """Entries of the gzip member or plain record at ``start``, and the place after them.

    If the fault returned is not None, no entry covers what follows that place.
    """
    if data[start:start + 2] != b"\x1f\x8b":
        try:
            record, end = read_record(data, start)
        except ValueError as error:
            return [], start, str(error)
        return [{"start": start, "end": end} | record], end, None
    plain, end, fault = _inflate(data, start)
    entries, at, sound, problem = [], 0, 0, None
    while at < len(plain):
        try:
            record, after = read_record(plain, at, needs_digest=fault == _DAMAGED)
        except ValueError as error:
            problem = problem or str(error)
            following = _VERSION.search(plain, at + 1)
            at = following.start() if following else len(plain)
            continue
        if problem:
            member = data[start:end]
            entries.append({"start": start + _place(member, sound),
                            "end": start + _place(member, at), "problem": problem})
        entries.append({"start": start, "end": end} | record)
        at, sound, problem = after, after, None
    if fault or problem and not entries:
        # At least the last byte read is part of the gap, so that no fault goes unreported.
        rest = min(_place(data[start:end], sound), max(end - start - 1, 0))
        return entries, start + rest, fault or problem
    if problem:
        entries.append({"start": start + _place(data[start:end], sound), "end": end,
                        "problem": problem})
    return entries, end, None


def read_archive(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and an entry for each gap between them.

    Entries have ``start`` and ``end`` in the file; those of gaps have ``problem``.
    A record in a gzip member has the place of the member, which may hold several.
    Of a damaged member only records with a digest can be told to be sound.
    """
    at = 0
    while at < len(data):
        entries, at, problem = _read_at(data, at)
        yield from entries
        if problem and at < len(data):
            gap, at = at, len(data)
            for found in _START.finditer(data, gap + 1):
                entries, _, fault = _read_at(data, found.start())
                if entries or not fault:
                    at = found.start()
                    break
            yield {"start": gap, "end": at, "problem": problem}


def _archive_rows(batches):
    for batch in batches:
        made = [gzip.compress(make_record(*row), 6, mtime=0) for row in
                zip(*(batch.column(name).to_pylist()
                      for name in ("page_id", "url", "payload", "refers_to")), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page (page_id, url, html) to new archives under ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads the one with the largest page_id is a response and the others are
    revisits that refer to it; repeated rows of one page_id are all of its kind.
    Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                         .alias("payload"))
    marks = stored(pages.select("page_id", F.sha2("payload", 256).alias("same")), "page-marks")
    last = stored(marks.groupBy("same").agg(F.max("page_id").alias("refers_to"),
                                            F.count("*").alias("pages"))
                  .where("pages > 1").select("same", "refers_to"), "page-originals")
    revisits = (marks.join(last, "same").where("page_id < refers_to")
                .select(F.col("page_id").alias("_page"), "refers_to").distinct())
    (pages.join(revisits, F.col("page_id") == F.col("_page"), "left")
     .select("page_id", "url", "payload", "refers_to")
     .mapInArrow(_archive_rows, "record binary").select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _archive_records(payloads: bool):
    schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("problem", pa.string()), ("record_type", pa.string()),
                        ("record_id", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, held = [], 0
                for entry in read_archive(content.as_py()):
                    row = {"archive": path.as_py()} | entry
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read WARC files, gzipped or plain, record by record.

    Sound records have a null ``problem``.  Other rows are gaps: bytes ``start``
    to ``end`` of ``archive`` hold no sound record, for the reason given.  Each
    task holds one file at a time.  Without ``payloads`` that column is null.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select("path", "content"))
    return files.mapInArrow(_archive_records(payloads), RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``pages`` to WARC archives and list what the archives hold."""
    path = out_dir or run_dir(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len(_PAGE_ID) + 1}) AS long)")
    return (read_archives(spark, path, payloads=False).where("problem IS NULL")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", page("refers_to").alias("refers_to")))
