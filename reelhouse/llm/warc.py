"""Writing pages as WARC archives, and reading archives in splits.

Each record is a gzip member of its own. The reader deals out byte ranges of
the archives: a task searches its range for the gzip magic, takes a candidate
for a record only if it decompresses to a WARC header, and owns the records
that start inside its range, reading past its end to finish the last one.

The writer stores a payload once. Of pages with equal payloads of at least 100
bytes, the one with the smallest id is a ``response`` and the others are
``revisit`` records that refer to it; smaller payloads are always responses.

Defined results: a null html is an empty payload; pages without an id are
revisits where a page with an id has their payload, and responses otherwise;
rows that repeat the smallest id are all responses; an empty table gives an
archive without records.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT = 8 << 20
SMALLEST_REVISIT = 100
_PIECE = 1 << 14
_VERSION = b"WARC/"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"
RECORD = ("record_type string, record_id string, refers_to string, target_uri string, "
          "payload_digest string, payload_length long, payload binary")


def _member(kind: str, page_id: int | None, refers_to: int | None, url: str, date: str, digest: str,
            size: int, payload: bytes) -> bytes:
    block = _HTTP + (payload if kind == "response" else b"")
    safe = url.replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {safe}", f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    content = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packed = _gzip(content)
    # Members end in the content's length, so with a zero byte up to 16 MB; an empty member ends longer ones.
    return packed if packed[-1] == 0 else packed + _gzip(b"")


def _gzip(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into gzipped WARC files under ``path``.

    Spark's text writer puts the members into files, so only finished tasks
    leave output. It ends every line with the zero byte that ends a member.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).cast("long").alias("size"))
    firsts = sized.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("digest").alias("key"), "first")
    # Small payloads never match; a key of their own keeps them from meeting in one task.
    key = F.when(F.col("size") >= SMALLEST_REVISIT, F.col("digest")).otherwise(F.concat(F.lit("page "), F.xxhash64("page_id", "url")))
    records = sized.withColumn("key", key).join(firsts, "key", "left").select(
        "page_id", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"),
        F.coalesce("url", F.lit("")).alias("url"), "digest", "size", "payload")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.slice(k, 256).to_pylist()
                yield pa.record_batch({"member": pa.array([
                    _member("response" if r["refers_to"] is None else "revisit", r["page_id"], r["refers_to"],
                            r["url"], date, r["digest"], r["size"], r["payload"].encode())[:-1]
                    for r in rows], type=pa.binary())})

    records.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").text(path)


def _open(path: str) -> io.BufferedReader:
    store, inner = fs.FileSystem.from_uri(path)
    return io.BufferedReader(store.open_input_file(inner), 1 << 20)


def _record(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at``, and where the member ends.

    None if no gzip member starts there, or as soon as it proves to hold something else.
    """
    file.seek(at)
    unpacker = zlib.decompressobj(31)
    content = bytearray()
    while not unpacker.eof:
        piece = file.read(_PIECE)
        if not piece:
            return None
        at += len(piece)
        try:
            content += unpacker.decompress(piece)
        except zlib.error:
            return None
        if not _VERSION.startswith(content[:len(_VERSION)]):
            return None
    return (bytes(content), at - len(unpacker.unused_data)) if content else None


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records that start in bytes ``start`` to ``end`` of an archive."""
    with _open(path) as file:
        at = start
        while at < end:
            file.seek(at)
            block = file.read(min(_PIECE, end - at) + len(MAGIC) - 1)
            found = block.find(MAGIC)
            if found < 0:
                at += min(_PIECE, end - at)
                continue
            at += found
            if at >= end:
                return
            record = _record(file, at)
            if record is None:
                at += 1
                continue
            yield _parse(record[0])
            at = record[1]


def _parse(content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[:int(fields.get("content-length", 0))]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    length = fields.get("x-payload-length")
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_length": int(length) if length else None, "payload": block,
    }


def read_archives(spark: SparkSession, path: str, split: int = SPLIT) -> DataFrame:
    """All records of the gzipped WARC files under ``path``, read in ranges of ``split`` bytes."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split).cast("long"))).alias("start"))
    n = ranges.count()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        types = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in names])
        for batch in batches:
            for r in batch.to_pylist():
                rows: list[dict] = []
                size = 0
                for record in read_range(r["path"], r["start"], min(r["start"] + split, r["length"])):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > SPLIT:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return ranges.repartition(max(1, n)).mapInArrow(read, RECORD)


def _page(uri: Column) -> Column:
    return F.nullif(F.replace(uri, F.lit(_ID), F.lit("")), F.lit("")).cast("long")


def page_records(records: DataFrame) -> DataFrame:
    """Per page record: its id, the size and digest of its full payload, its type and what it refers to.

    A response is measured by the payload read; a revisit has what its header says of the payload it saw.
    """
    response = F.col("record_type") == "response"
    return records.select(
        _page(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", _page(F.col("refers_to")).alias("refers_to"), "target_uri")
