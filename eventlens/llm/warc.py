"""WARC archives: write records, and read them back even where the files are damaged.

Every record is a gzip member of its own, so a reader can start at any of them.
The reader checks each record's length and digest. Where a check fails it looks for
the next gzip member or version line that starts a sound record, goes on from there
and reports the bytes in between as quarantined.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.arrays import column, steps
from eventlens.session import new_work_dir

_MAGIC = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")

RECORD = "file string, position long, length long, fault string, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes
    size: int


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the form that WARC headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(number: int | None) -> str:
    return f"<urn:page:{number}>"


def render(record_id: str, kind: str, uri: str | None, payload: bytes, sha: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit holds no payload, only the digest and the id of the record that does."""
    block = b"" if kind == "revisit" else payload
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\r\n]", "", uri or "") or None,
        "WARC-Payload-Digest": f"sha1:{sha}", "WARC-Payload-Length": str(len(payload)), "WARC-Refers-To": refers_to,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Content-Type": "text/html", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def _parse(data: bytes, at: int) -> Record | None:
    """The record whose version line is at ``at``, or None if it is cut short or its digest is wrong."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0 or not _VERSION.match(data, at):
        return None
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
    length = headers.get("content-length", "")
    stop = end + 4 + int(length) if length.isascii() and length.isdigit() else len(data)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    block, sha = data[end + 4 : stop], headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and sha.startswith("sha1:") and sha[5:] != digest(block):
        return None
    return Record(headers, block, stop + 4 - at)


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and size of the gzip member at ``at``; the size is 0 if the member is damaged."""
    inflate, parts, to = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof and to < len(data):
            parts.append(inflate.decompress(data[to : to + (1 << 14)]))
            to = min(len(data), to + (1 << 14))
    except zlib.error:
        return b"", 0
    return b"".join(parts), to - len(inflate.unused_data) - at if inflate.eof else 0


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """``position, length, record`` of every sound record and, with None, of every gap between them; together they cover the file."""
    at = gap = 0
    while at < len(data):
        found = []
        size = 0
        if data.startswith(_MAGIC, at):
            plain, size = _member(data, at)
            if size:
                inner = 0
                while inner < len(plain) and (record := _parse(plain, inner)):
                    found.append(record)
                    inner += record.size
                if inner < len(plain):
                    size = 0
        elif record := _parse(data, at):
            found, size = [record], record.size
        if size:
            if gap < at:
                yield gap, at - gap, None
            for record in found:
                yield at, size, record
            at = gap = at + size
        else:
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap < len(data):
        yield gap, len(data) - gap, None


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row under ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is the response and the others revisit it. Null payloads count as
    empty. Files are written by Spark, so ``path`` may be in any store it can write.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("sha", "kept")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "payload"):
            out = []
            for row in batch.to_pylist():
                again = row["kept"] is not None and row["kept"] != row["id"]
                sha = base64.b32encode(bytes.fromhex(row["sha"])).decode()
                member = render(_urn(row["id"]), "revisit" if again else "response", row["url"], row["payload"], sha, _urn(row["kept"]) if again else None, date)
                # A member ends with the high byte of its length. An empty member makes that 0 after 16 MB or more.
                out.append((member if not member[-1] else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    # The text writer ends each row with the separator, here the members' own last byte: what it writes is exact.
    rows.join(shared, "sha", "left").mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archives under ``path``, with the columns of ``RECORD``.

    ``fault`` is null for a record and says what is wrong for a gap, whose position
    and length are the bytes that were passed over. An empty folder gives no rows.
    """
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, rows, held = column(batch, "path")[i].as_py(), [], 0
                for position, length, record in salvage(column(batch, "content")[i].as_buffer().to_pybytes()):
                    if record is None:
                        rows.append(dict.fromkeys(schema.names) | {"file": file, "position": position, "length": length, "fault": "no sound record"})
                        continue
                    h = record.headers.get
                    rows.append({
                        "file": file, "position": position, "length": length, "fault": None, "record_id": h("warc-record-id"), "record_type": h("warc-type"), "target_uri": h("warc-target-uri"),
                        "refers_to": h("warc-refers-to"), "payload_digest": (h("warc-payload-digest") or "").removeprefix("sha1:") or digest(record.block), "payload_length": int(h("warc-payload-length") or len(record.block)), "payload": record.block,
                    })
                    held += len(record.block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content").mapInArrow(read, RECORD)


def archive_and_read(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and read them back."""
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, min_revisit_bytes=min_revisit_bytes)
    return read_archives(pages.sparkSession, path)
