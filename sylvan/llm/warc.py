"""WARC archives: writing deduplicated records, and a reader that salvages damaged files.

Each record is a gzip member of its own.  A payload that another record already holds is
written as a revisit of that record.  The reader checks every record (compression checksum,
version line, lengths, payload digest).  After a failed check it looks for the next member
or version line that starts a valid record, goes on from there, and reports the bytes in
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.llm.files import create, open_file

ARCHIVE_BYTES = 256 << 20
WINDOW = 1 << 20
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_TABLE = T.StructType([T.StructField("file", T.StringType()), T.StructField("records", T.LongType())])
RECORD_TABLE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def same_digest(stated: str, payload: bytes) -> bool:
    """Whether a SHA-1 in base 32 or hexadecimal, in letters of either case, is that of the payload."""
    raw = hashlib.sha1(payload)
    return stated.lower() in (raw.hexdigest(), base64.b32encode(raw.digest()).decode().lower())


def digest(payload: bytes) -> str:
    """Upper-case base-32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def plan_records(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Append ``refers_to``: the smallest key with the same payload, NULL for that row itself.

    Payloads under ``least_bytes`` never refer to others.  NULL counts as an empty payload.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    keyed = pages.drop("refers_to").withColumn("_sha", F.when(F.octet_length(body) >= least_bytes, F.sha1(body)))
    first = keyed.where(F.col("_sha").isNotNull()).groupBy("_sha").agg(F.min(key).alias("_first"))
    joined = keyed.join(first, "_sha", "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_sha", "_first")


def record(key, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the payload's length and digest but not its bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row and return the table of archives with their record counts.

    ``date`` is the records' time stamp.  A task starts a new archive once one holds
    ``archive_bytes``.  An empty table writes no archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem, sink, done = f"pages-{TaskContext.get().partitionId():06d}", None, []
        for batch in batches:
            for k, u, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None or sink.tell() >= archive_bytes:
                    if sink:
                        sink.close()
                    path, sink = create(folder, stem, ".warc.gz")
                    done.append([path, 0])
                pack = zlib.compressobj(5, wbits=31)
                sink.write(pack.compress(record(k, u, (text or "").encode(), refers_to, date)) + pack.flush())
                done[-1][1] += 1
        if sink:
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["file", "records"])

    rows = plan_records(pages.select(key, url, payload), key, payload, least_bytes).select(key, url, payload, "refers_to")
    # Collected once, which runs the write: one row per archive of up to 256 MB.
    return pages.sparkSession.createDataFrame(rows.mapInArrow(write, FILE_TABLE).collect(), FILE_TABLE)


def payload_of(fields: dict[str, str], block: bytes) -> bytes:
    """What follows the HTTP head, or the whole block of other protocols, such as a DNS answer."""
    kind = fields.get("content-type", "application/http").lower()
    return block.partition(b"\r\n\r\n")[2] if kind.startswith("application/http") else block


@dataclass
class Record:
    fields: dict[str, str]
    block: bytes
    size: int  # bytes in the file


class Archive:
    """Random access to the records of one archive, compressed or not."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()

    def bytes_at(self, offset: int, size: int) -> bytes:
        return self.file.read_at(min(size, max(0, self.size - offset)), offset)

    def parse(self, data: bytes) -> tuple[dict[str, str], int, int] | None:
        """Fields, start of the block and end of the record, if ``data`` starts with a whole head."""
        end = data.find(b"\r\n\r\n")
        if not VERSION_LINE.match(data) or end < 0:
            return None
        lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, found, v in (x.partition(":") for x in lines) if found}
        if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
            return None
        return fields, end + 4, end + 4 + int(fields["content-length"]) + 4

    def records_at(self, offset: int) -> tuple[list[Record], int] | None:
        """The record that starts at ``offset``, or all those of the gzip member there, and the bytes they take up.

        None if one of them fails any check.
        """
        data = self.bytes_at(offset, WINDOW)
        if data.startswith(MEMBER):
            plain, at, size = [], offset, 0
            unpack = zlib.decompressobj(wbits=31)
            try:
                while data and not unpack.eof:
                    plain.append(unpack.decompress(data))
                    at += len(data)
                    data = b"" if unpack.eof else self.bytes_at(at, WINDOW)
            except zlib.error:
                return None
            if not unpack.eof:
                return None
            size = at - len(unpack.unused_data) - offset
            data = b"".join(plain)
        else:
            head = self.parse(data)
            if not head or offset + head[2] > self.size:
                return None
            size = head[2]
            data = self.bytes_at(offset, size)
        found = []
        while data:
            head = self.parse(data)
            if not head or head[2] > len(data):
                return None
            fields, start, end = head
            block = data[start : end - 4]
            if data[end - 4 : end] != b"\r\n\r\n" or not self.digest_holds(fields, block):
                return None
            found.append(Record(fields, block, size))
            data = data[end:]
        return (found, size) if found else None

    @staticmethod
    def digest_holds(fields: dict[str, str], block: bytes) -> bool:
        name, _, value = fields.get("warc-payload-digest", "").partition(":")
        if name.lower() not in ("sha1", "sha-1") or fields["warc-type"] not in ("response", "resource"):
            return True
        return same_digest(value, payload_of(fields, block))

    def next_start(self, offset: int) -> int:
        """The next place from ``offset`` on where a member or a version line begins, or the end."""
        while offset < self.size:
            data = self.bytes_at(offset, WINDOW)
            found = [i for i in (data.find(MEMBER), data.find(VERSION)) if i >= 0]
            if found:
                return offset + min(found)
            offset += max(1, len(data) - len(VERSION) + 1)
        return self.size

    def records(self) -> Iterator[tuple[int, int, Record | None]]:
        """(offset, length, record) in file order; the record is None for a gap of damaged bytes."""
        at = gap = 0
        while at < self.size:
            found = self.records_at(at)
            if found:
                if gap < at:
                    yield gap, at - gap, None
                for record in found[0]:
                    yield at, found[1], record
                at = gap = at + found[1]
            else:
                at = self.next_start(at + 1)
        if gap < self.size:
            yield gap, self.size - gap, None


def _row(path: str, offset: int, length: int, found: Record | None, payloads: bool) -> dict:
    if found is None:
        return {"file": path, "offset": offset, "length": length, "record_type": "gap"}
    head, payload = found.block.partition(b"\r\n\r\n")[0], payload_of(found.fields, found.block)
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    kind = found.fields["warc-type"]
    return {
        "file": path,
        "offset": offset,
        "length": length,
        "record_type": kind,
        "record_id": found.fields.get("warc-record-id", "").strip("<>"),
        "target_uri": found.fields.get("warc-target-uri"),
        "refers_to": found.fields["warc-refers-to"].strip("<>") if "warc-refers-to" in found.fields else None,
        "payload_digest": found.fields.get("warc-payload-digest", "").partition(":")[2] or None,
        "payload_bytes": int(stated[1]) if kind == "revisit" and stated else len(payload),
        "payload": payload if payloads and kind != "revisit" else None,
    }


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in the column ``file``, with gaps as rows of type ``gap``.

    A gap row says where bytes were skipped because they belong to no valid record.
    """
    schema = pa.schema(
        [(f.name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.dataType.simpleString()]) for f in RECORD_TABLE]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows, held = [], 0
                for found in Archive(open_file(path)).records():
                    rows.append(_row(path, *found, payloads))
                    held += len(rows[-1].get("payload") or b"") + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, RECORD_TABLE)
