"""Write web pages to WARC archives and read archives in parallel byte ranges.

Each record is a gzip member of its own. A reading task looks for gzip's magic bytes in its
range, accepts a place only if the bytes there decode to a WARC header, and owns the records
that start inside the range. So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import spread
from skyblotter.session import checkpointed, storage_root

MAGIC = b"\x1f\x8b\x08"
MIN_SHARED_BYTES = 1000
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
RECORD = ("page_id long, uri string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``response`` is another page."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = response is not None and response != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(f"%{ord(c):02X}" if c < "!" else c for c in url or f"urn:page:{page_id}")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{response}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write ``page_id`` (unique), ``url`` and ``html`` as archives below ``folder``.

    Of pages with equal payloads of ``MIN_SHARED_BYTES`` or more, that with the largest
    ``page_id`` becomes a response and the others revisit it. A null ``html`` is an empty
    payload. Returns ``path`` and ``bytes`` of every archive. Archives of lost or repeated
    task attempts have names of their own and are not in that list.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        sized.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(_record(row["page_id"], row["url"], row["payload"], row["response"], date))
            size = out.tell()
        yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])

    rows = sized.join(shared, "digest", "left").select("page_id", "url", "payload", "response")
    return checkpointed(rows.mapInArrow(write, "path string, bytes long"))


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The uncompressed records that start in a byte range."""
    at, data = start, b""  # data: what has been read from position at on

    def more() -> bool:
        nonlocal data
        file.seek(at + len(data))
        got = file.read(READ_BYTES)
        data += got
        return bool(got)

    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            keep = min(len(data), len(MAGIC) - 1)
            at, data = at + len(data) - keep, data[len(data) - keep :]
            if not more():
                return
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        unpack, parts, given = zlib.decompressobj(31), [], 0
        try:
            while not unpack.eof:
                if given == len(data) and not more():
                    break
                parts.append(unpack.decompress(data[given:]))
                given = len(data)
                head = b"".join(parts[:2])[:7]
                if len(head) == 7 and head != b"WARC/1.":
                    break
        except zlib.error:
            pass
        if unpack.eof and parts and b"".join(parts)[:7] == b"WARC/1.":
            yield b"".join(parts)
            used = len(data) - len(unpack.unused_data)
        else:  # these bytes only look like a member
            used = 1
        at, data = at + used, data[used:]


def _page(uri: str | None) -> int | None:
    """The page id in a record's id. Other programs use ids of other kinds, which give None."""
    last = (uri or "").strip("<>").rpartition(":")[2]
    return int(last) if last.isdecimal() else None


def _parsed(record: bytes) -> dict | None:
    """What a response or revisit record says, or None for records of other types."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    told = [x.split(b":", 1)[1].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind == "response":
        size, sha1 = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(told[0]) if told else None
        sha1 = base64.b32decode(digest).hex() if algorithm == "sha1" and len(digest) == 32 else None
    return {
        "page_id": _page(fields.get("warc-record-id")), "uri": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": _page(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": sha1,
        "payload": payload if kind == "response" else None,
    }


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All response and revisit records of archives (``path``, ``bytes``) in ``folder``'s file system.

    Revisit records have no payload, but the length and SHA-1 of the one that they refer to, where
    the archive tells them. ``page_id`` and ``refers_to`` are null if a record's id doesn't end in a
    number, as in archives of other programs. Records of other types are left out.
    """
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                with store.open_input_file(row["path"]) as file:
                    for record in _members(file, row["start"], row["start"] + range_bytes):
                        if found := _parsed(record):
                            rows.append(found)
                            size += len(record)
                        if size > range_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(ranges).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that are read back."""
    target = f"{storage_root(spark)}/archives-{uuid.uuid4().hex}"
    if "://" not in target:
        target = "file://" + target.removeprefix("file:")
    records = read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target), target)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
