"""Web archives (WARC, one gzip member per record): a writer and a splittable reader.

The reader cuts archives into byte ranges. A task looks for gzip's magic number
in its range, takes a place for a record when the member there decodes to a WARC
header, and owns every record that starts inside the range, wherever it ends.
From one record the next is found without searching.

Archives are read and written through Arrow's file systems, so their folder can
be any store that executors reach by its URI.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import column, saved

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
LEAST_SHARED = 1000
DATE = "1970-01-01T00:00:00Z"


def _record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header, not the payload."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:{name}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: str = DATE) -> DataFrame:
    """Write every row as a record to archives in ``folder``; returns their path and bytes.

    The payload is the text in UTF-8 (null: empty). Of rows with equal payloads
    of at least ``least_shared`` bytes, the one with the largest id is a response
    and the others are revisits of it; all other rows are responses, and so are
    rows with a null id. A record is named ``page:<id>``. A task that is run again
    writes a new file; only files of finished tasks are in the result.
    """
    rows = pages.select(column(id_col).alias("id"), column(url_col).alias("url"),
                        F.coalesce(column(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    long = rows.filter(F.octet_length("payload") >= least_shared).select("id", "digest")
    kept = long.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = long.join(kept, "digest").filter("id <> first").distinct()
    marked = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path, size, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for name, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{path.rsplit('/', 1)[1]}", compression=None)
                data = _record(f"page:{'' if name is None else name}", url, payload.encode(), digest,
                               None if first is None else f"page:{first}", date)
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return saved(marked.mapInArrow(write, "path string, bytes bigint"), "archives")


def _member(source: pa.NativeFile, start: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts here, and where the member ends; None if there is none."""
    unpack, parts, at, checked = zlib.decompressobj(31), [], start, False
    source.seek(start)
    try:
        while not unpack.eof:
            data = source.read(READ_BYTES)
            if not data:
                return None
            at += len(data)
            parts.append(unpack.decompress(data))
            if not checked and sum(map(len, parts)) >= 5:
                checked = True
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unpack.unused_data)) if checked else None


def _records(source: pa.NativeFile, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Start and content of every record that starts in the range."""
    at = begin
    while at < end:
        source.seek(at)
        data = source.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(len(data) - len(MAGIC) + 1, 1)
        elif record := _member(source, at + found):
            yield at + found, record[0]
            at = record[1]
        else:
            at += found + 1


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _sha1(named: str) -> str | None:
    """A digest header's SHA-1 in lower-case hex, from base 32 or hex in any case; None for other digests."""
    kind, _, value = named.rpartition(":")
    if kind.lower() not in ("", "sha1"):
        return None
    try:
        return (bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value.upper())).hex() or None
    except ValueError:
        return None


def _size(text: str | None, default: int) -> int:
    return int(text) if text and text.isascii() and text.isdigit() else default


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives (path, bytes), read in ranges of ``split_bytes``.

    Returns path, start, record_type, record_id, target_uri, refers_to, payload
    (null for revisits), payload_bytes and payload_digest (lower-case hex SHA-1) of the full
    payload, and intact: whether a stored payload has the length and digest its
    headers name. Bytes that belong to no record are passed over, a last record that was
    cut off included.

    Only HTTP messages are split into headers and payload; the payload of other records
    (warcinfo, metadata and the like) is their whole content. Digests other than SHA-1 and
    lengths that are no numbers count as absent. A revisit's payload_digest is that of its header.
    """
    schema = ("path string, start bigint, record_type string, record_id string, target_uri string, refers_to string, "
              "payload binary, payload_bytes bigint, payload_digest string, intact boolean")
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, local = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(local) as source:
                    for start, record in _records(source, begin, end):
                        head, _, rest = record.partition(b"\r\n\r\n")
                        fields = _fields(head)
                        block = rest[:_size(fields.get("content-length"), len(rest))]
                        is_http = fields.get("content-type", "").lower().startswith("application/http")
                        http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
                        digest = _sha1(fields.get("warc-payload-digest", ""))
                        # Chunked or compressed bodies have another length than their header tells, or tell none.
                        length, whole, intact = _size(_fields(http).get("content-length"), len(payload)), payload, None
                        if fields.get("warc-type") == "revisit":
                            whole = None
                        else:
                            own = hashlib.sha1(payload).hexdigest()
                            intact, length, digest = length == len(payload) and digest in (None, own), len(payload), own
                        name, first = (fields.get(key) and fields[key].strip("<>").removeprefix("urn:")
                                       for key in ("warc-record-id", "warc-refers-to"))
                        rows.append((path, start, fields.get("warc-type"), name, fields.get("warc-target-uri"), first,
                                     whole, length, digest, intact))
                        held += len(record)
                        if held >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    ranges = archives.filter("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint"))).alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + split_bytes, "bytes").alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, schema)
