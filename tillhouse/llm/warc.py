"""Web archives: WARC files written from pages and read back in byte ranges.

Each record is a gzip member of its own. A page whose content repeats another's becomes a
revisit record that names the first one instead of holding the content again.

The reader deals the files out as byte ranges, whatever record they begin in. A task looks
for the gzip magic bytes, takes a place for the start of a record only if decoding from
there gives a WARC header, and owns the records that start inside its range, reading past
the end to finish the last one. Files are opened through Arrow's file systems, so the
archive may lie on a shared disk or in an object store. Archives of other writers can be
read as well, WARC/1.0 included, if each of their records is a gzip member of its own.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm.storage import keep, read_table
from tillhouse.session import run_dir

SHORTEST_REVISIT = 100
RANGE_BYTES = 16 << 20
CHUNK = 1 << 18
# Tasks that read an archive; in a very large one each reads several ranges.
MOST_TASKS = 20_000

_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_FOLDED = re.compile(r"\r?\n[ \t]+")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORDS = ("path string, start long, record_type string, page_id long, url string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A gzip member with one record. Revisits carry the digest and length of the content, not the content.

    A page without a url goes by the id of its record.
    """
    record_id = f"urn:uuid:{uuid.uuid4()}"
    kind, body = ("response", payload) if refers_to is None else ("revisit", b"")
    body = _HTTP.format(len(payload)).encode() + body
    target = record_id if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}", f"X-Payload-Length: {len(payload)}"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if url is not None and (not url or url != target.strip().strip("<>")):  # else readers would change it
        head.append(f"X-Page-URL: {json.dumps(url)}")
    if refers_to is not None:
        head += [f"X-Refers-To-Page: {refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _write_batches(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes a file of its own; only the one whose row Spark keeps belongs to the archive.
        store, path = fs.FileSystem.from_uri(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
        size = records = 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(i).to_pylist() for i in range(4))):
                    payload = (html or "").encode()
                    record = _record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)
                    out.write(record)
                    size += len(record)
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "bytes": [size],
                                          "records": [records]})
    return write


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns the files that make it up.

    ``folder`` must exist and be reachable from every executor. Of pages with equal content
    of at least SHORTEST_REVISIT bytes, the one with the smallest page_id is a response and
    the others revisits of it. Smaller pages, and pages without an id, are always responses.
    Null content counts as empty. Rows repeated with the smallest id are all responses.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    content = F.sha2("html", 256)
    long_enough = (F.octet_length("html") >= SHORTEST_REVISIT) & F.col("page_id").isNotNull()
    first = pages.filter(long_enough).groupBy(content.alias("content")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    records = pages.withColumn("content", F.when(long_enough, content)).join(first, "content", "left").select(
        "page_id", "url", "html", refers_to.alias("refers_to"))
    return keep(records.mapInArrow(_write_batches(folder), "path string, bytes long, records long"), "archive-files")


def _parse(record: bytes) -> dict:
    """The columns of a record. What its writer left out is null, but length and digest follow from a payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    lines = _FOLDED.sub(" ", head.decode("utf-8", "replace")).split("\n")[1:]
    named = {name.strip().lower(): value.strip() for name, found, value in (line.partition(":") for line in lines) if found}
    kind, url = named.get("warc-type"), named.get("warc-target-uri", "").strip("<>") or None
    if "x-page-url" in named:
        url = json.loads(named["x-page-url"])
    elif url == named.get("warc-record-id", "").strip("<>"):
        url = None
    payload = None if kind == "revisit" else body[:int(named.get("content-length", len(body)))]
    if payload is not None and named.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    number = {k: int(named[k]) if k in named else None for k in ("x-page-id", "x-refers-to-page", "x-payload-length")}
    digest = named.get("warc-payload-digest")
    if payload is not None and not (digest or "").startswith("sha256:"):
        digest = hashlib.sha256(payload).hexdigest()
    return {"record_type": kind, "page_id": number["x-page-id"], "url": url,
            "payload_bytes": number["x-payload-length"] if payload is None else len(payload),
            "refers_to": number["x-refers-to-page"], "payload_digest": digest and digest.removeprefix("sha256:"), "payload": payload}


def records_in_range(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record whose gzip member starts in [start, end) of an open file."""
    at, held, held_at = start, b"", start  # held: bytes of the file from held_at on

    def more() -> bool:
        nonlocal held
        file.seek(held_at + len(held))
        chunk = file.read(CHUNK)
        held += chunk
        return bool(chunk)

    while at < end:
        found = held.find(_MAGIC, at - held_at)
        if found < 0:
            at = max(at, held_at + len(held) - len(_MAGIC) + 1)
            held, held_at = held[at - held_at:], at
            if not more():
                return
            continue
        at = held_at + found
        if at >= end:
            return
        held, held_at = held[found:], at
        unpacker, parts, used, size = zlib.decompressobj(31), [], 0, 0
        try:
            while not unpacker.eof:
                if used == len(held) and not more():
                    break
                parts.append(unpacker.decompress(held[used:]))
                used = len(held)
                size += len(parts[-1])
                if size >= len(_VERSION) and not b"".join(parts[:2])[:len(_VERSION)] == _VERSION and len(parts) < 3:
                    break
        except zlib.error:
            pass
        record = b"".join(parts)
        if unpacker.eof and record.startswith(_VERSION):
            yield at, record
            at += used - len(unpacker.unused_data)
        else:
            at += 1  # the magic bytes stood within compressed data


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("record_type", pa.string()),
                        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for path, start, end in zip(*(batch.column(i).to_pylist() for i in range(3))):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_file(name) as file:
                for at, record in records_in_range(file, start, end):
                    rows.append({"path": path, "start": at, **_parse(record)})
                    size += len(record)
                    if size >= 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archive(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the WARC files in ``files`` (path, bytes), each with its place in its file.

    Revisits have no ``payload``, only its digest and, in archives written here, its length.
    ``payload_digest`` is a bare SHA-256, or for revisits by other writers what they wrote. Their
    records have no ``page_id``, and a payload that was sent compressed or in chunks stays so.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start")).withColumn("end", F.col("start") + range_bytes)
    # With a number given, Spark does not merge the short rows of many ranges into one task.
    count = files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    return ranges.repartition(min(int(count), MOST_TASKS)).mapInArrow(_read_batches, RECORDS)


def archived_pages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all ``pages`` to an archive in the shared folder and return what its records say of them."""
    folder = run_dir(spark, "archive")
    files = write_archive(read_table(spark, source_dir, "pages"), folder if ":" in folder else f"file://{folder}")
    found = read_archive(files)
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
