"""WARC archives of web pages: writing them in segments, and putting the records together again.

Long records are split: the first segment has the headers, continuation records name it as their
origin and carry their number, and the last one has the total length. Responses are stored as they
came over the wire, in chunked transfer framing. A payload that occurs more than once is stored once;
the other pages get a revisit record with its digest.

Spark's text source writes and reads the archives, as gzip files in any store. A file is read as a
stream of pieces between record marks, and the declared length decides where a record ends, so a mark
inside a payload does no harm. Only split records are shuffled, by their origin.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table
from panelindex.sources.store import new_run_dir

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096
#: Shorter payloads aren't worth a revisit record.
REVISIT_BYTES = 1000
_MARK = "\r\n\r\nWARC/1."
_START = b"WARC/1."
_BATCH_BYTES = 8_000_000


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """`payload` in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload in a chunked body; None if the framing is broken or ends early."""
    at, parts = 0, []
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if size < 0 or len(part) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            return None
        parts.append(part)
        at = end + 4 + size


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response; None if it is damaged."""
    head, mark, body = block.partition(b"\r\n\r\n")
    if not mark:
        return None
    fields = dict(line.lower().partition(b":")[::2] for line in head.split(b"\r\n")[1:])
    return unchunked(body) if fields.get(b"transfer-encoding", b"").strip() == b"chunked" else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}".replace("\r", " ").replace("\n", " ") for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def _records(key: int | None, uri: str | None, payload: bytes, digest: str, original: int | None, date: str) -> Iterator[bytes]:
    name = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": uri, "Source-Key": key}
    common["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    if original is not None and original != key:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **common, "WARC-Profile": profile}, b"")
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    kind = {"Content-Type": "application/http; msgtype=response"}
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response", **common, **kind}, block)
        return
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record({"WARC-Type": "response", **common, **kind, "WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        own = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
        yield _record({"WARC-Type": "continuation", **own, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row (key long, uri string, payload binary) to gzip files in `path`.

    Among rows with equal payloads of at least 1000 bytes, that with the largest key holds the payload and
    the others are revisits; rows that share the largest key all hold it. A null payload is an empty
    one. Null keys and addresses are left out of the record.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("key", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    long = pages.where(F.length("payload") >= REVISIT_BYTES)
    repeated = long.groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in parts:
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                for record in _records(*row, date):
                    held.append(record)
                    size += len(record)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    rows = pages.join(repeated, "digest", "left").select("key", "uri", "payload", "digest", "original")
    records = rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def _pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record, from the pieces between marks in file order."""
    fields, held, missing = {}, [], 0
    for part in parts:
        for piece in part.column(0).to_pylist():
            if missing > 0 and not piece.startswith(_START):
                held += [_MARK.encode(), piece]
                missing -= len(_MARK) + len(piece)
            else:
                head, _, block = piece.partition(b"\r\n\r\n")
                lines = head.decode("utf-8", "replace").split("\r\n")[1:]
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                if "content-length" not in fields:
                    continue
                held, missing = [block], int(fields["content-length"]) - len(block)
            if missing <= 0:
                yield fields, b"".join(held)[: int(fields["content-length"])]
                missing = 0


_FIELDS = {"id": "warc-record-id", "type": "warc-type", "uri": "warc-target-uri", "key": "source-key", "digest": "warc-payload-digest", "origin": "warc-segment-origin-id", "number": "warc-segment-number", "total": "warc-segment-total-length"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in `path`: id, type, uri, key, digest (hexadecimal), payload, complete.

    Split records are one row. A record is complete if all its segments are there, with the declared length,
    and its transfer framing is whole; otherwise its payload is null. A record that its file cuts off
    is left out, and with it a split record is incomplete. Revisits have no payload.
    """

    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = {name: pa.array([f.get(field) for f, _ in held], pa.string()) for name, field in _FIELDS.items()}
            return pa.RecordBatch.from_pydict(columns | {"block": pa.array([b for _, b in held], pa.binary())})

        for record in _pieces(parts):
            held.append(record)
            size += len(record[1]) + 500
            if size > _BATCH_BYTES:
                yield batch()
                held, size = [], 0
        yield batch()

    def unframe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(0, len(part), 500):
                rows = part.slice(i, 500)
                found = [b if b is None or t != "response" else payload_of(b) for b, t in zip(rows.column("block").to_pylist(), rows.column("type").to_pylist(), strict=True)]
                digest = [d and base64.b32decode(d.partition(":")[2]).hex() for d in rows.column("digest").to_pylist()]
                columns = {c: rows.column(c) for c in ("id", "type", "uri", "key")}
                yield pa.RecordBatch.from_pydict(columns | {"digest": pa.array(digest, pa.string()), "payload": pa.array(found, pa.binary())})

    pieces = spark.read.option("lineSep", _MARK).text(path).select(F.col("value").cast("binary"))
    records = pieces.mapInArrow(parse, ", ".join(f"{c} string" for c in _FIELDS) + ", block binary")
    records = records.withColumns({"number": F.col("number").cast("int"), "total": F.col("total").cast("long")})
    head = ["id", "type", "uri", "key", "digest"]
    split = records.where("number is not null").groupBy(F.coalesce("origin", "id").alias("origin")).agg(
        F.max(F.when(F.col("number") == 1, F.struct(*head))).alias("head"),
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("number", F.col("block").cast("string").alias("block")))).alias("parts"),
    )
    block = F.array_join("parts.block", "").cast("binary")
    whole = (F.size("parts") == F.element_at("parts", -1)["number"]) & F.col("head").isNotNull() & (F.length(block) == F.col("total"))
    joined = split.select(F.coalesce("head.id", "origin").alias("id"), *[F.col(f"head.{c}").alias(c) for c in head[1:]], F.when(whole, block).alias("block"))
    out = records.where("number is null").select(*head, "block").unionByName(joined)
    out = out.mapInArrow(unframe, "id string, type string, uri string, key string, digest string, payload binary")
    out = out.withColumns({"key": F.col("key").cast("long"), "complete": (F.col("type") == "revisit") | F.col("payload").isNotNull()})
    return out.withColumn("payload", F.when(F.col("type") != "revisit", F.col("payload")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell what each page's record holds."""
    path = new_run_dir(spark, "archives")
    pages = read_table(spark, sf_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")), path)
    found = read_archives(spark, path).select(
        F.col("key").alias("page_id"), "type", F.length("payload").cast("long").alias("own_bytes"), F.coalesce(F.sha1("payload"), "digest").alias("payload_digest")
    )
    held = found.where((F.col("type") == "response") & (F.col("own_bytes") >= REVISIT_BYTES))
    held = held.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.max("own_bytes").alias("bytes"))
    revisit = F.col("type") == "revisit"
    again = found.where(revisit).join(held, "payload_digest", "left").select("page_id", F.col("bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to"))
    return again.unionByName(
        found.where(~revisit).select("page_id", F.col("own_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    )
