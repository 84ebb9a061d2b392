"""Web archives (WARC files): writing pages as records, and reading any archive back.

A page becomes a `response` record whose payload travels in chunked transfer framing. A long
record is cut into segments: the first keeps its type, the others are `continuation` records
that name it. Of pages with equal payloads, one is a response and the others are `revisit`
records, which refer to it and carry headers only.

Spark's text sink writes the records, so a lost task leaves nothing behind. Reading streams
each archive record by record. Only segments are shuffled: they are grouped by the record
they belong to, ordered by number, and checked against the total length.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import map_batches, raw
from railyard.session import durable, read_table, scratch_path

MIN_REVISIT_BYTES = 1_000
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
BROADCAST_PAYLOADS = 100_000  # repeated payloads known to every task, the most frequent ones

_END = b"\r\n\r\n"
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_BATCH_BYTES = 8 << 20
_PARTS = "headers map<string,string>, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    chunks = (payload[at : at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing; None where the framing is broken."""
    parts, at = [], 0
    while match := _CHUNK_HEAD.match(body, at):
        size, begin = int(match[1], 16), match.end()
        if size == 0:
            return b"".join(parts)
        parts.append(body[begin : begin + size])
        at = begin + size + 2
        if body[at - 2 : at] != b"\r\n":
            return None
    return None


def _head(first: str, fields: dict[str, object]) -> bytes:
    """A start line and header fields; missing values are left out, control characters and spaces escaped."""
    lines = [first]
    for name, value in fields.items():
        if value is not None:
            lines.append(f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", str(value)))
    return "\r\n".join(lines).encode() + _END


def page_records(
    page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str, segment_bytes: int
) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each of them."""
    revisit = refers_to is not None
    kind = {"Content-Type": "text/html; charset=utf-8"}
    if revisit:
        block = _head("HTTP/1.1 200 OK", kind | {"Content-Length": len(payload)})
    else:
        block = _head("HTTP/1.1 200 OK", kind | {"Transfer-Encoding": "chunked"}) + chunked(payload)
    record = f"<urn:uuid:{uuid.uuid4()}>"
    pieces = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    for number, piece in enumerate(pieces, 1):
        first = number == 1
        fields = {
            "WARC-Type": ("revisit" if revisit else "response") if first else "continuation",
            "WARC-Record-ID": record if first else f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Length": len(piece),
        }
        if first:
            fields |= {
                "Content-Type": "application/http; msgtype=response",
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Page-ID": page_id,
                "Refers-To-Page-ID": refers_to,
            }
            if revisit:
                fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        else:
            fields["WARC-Segment-Origin-ID"] = record
        if len(pieces) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(pieces):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _head("WARC/1.1", fields) + piece


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """`pages` (`id`, `payload`, `digest`, ...) and `original`: the largest id that holds an equal long payload.

    It is NULL where a payload is short or occurs once. The most frequent payloads are
    broadcast, so that only rows of the others meet in a shuffle.
    """
    long = F.when(F.octet_length("payload") >= min_bytes, F.col("digest"))
    groups = pages.select("id", long.alias("same")).filter("same is not null").groupBy("same")
    groups = durable(groups.agg(F.max("id").alias("original"), F.count("*").alias("copies")).filter("copies > 1"))
    rows = pages.withColumn("same", long)
    if groups.count() <= BROADCAST_PAYLOADS:
        return rows.join(F.broadcast(groups.drop("copies")), "same", "left").drop("same")
    frequent = durable(groups.orderBy(F.desc("copies"), "same").limit(BROADCAST_PAYLOADS)).select("same", F.col("original").alias("known"))
    rest = groups.join(F.broadcast(frequent), "same", "left_anti").drop("copies")
    rows = rows.join(F.broadcast(frequent), "same", "left")
    # Rows that need no second look get a key of their own, which spreads them evenly.
    open_ = F.col("known").isNull() & F.col("same").isNotNull()
    rows = rows.withColumn("same", F.when(open_, F.col("same")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url"))))
    return rows.join(rest, "same", "left").withColumn("original", F.coalesce("known", "original")).drop("same", "known")


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write the rows of `pages` as gzipped WARC files into the new folder `path`.

    Of equal payloads with at least `min_revisit_bytes`, the rows with the largest id are
    responses and the others revisits; without any id, all are responses. A missing payload
    is an empty one. Ids are kept in the field `Page-ID`, which a row without an id lacks.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), raw(payload_col).alias("payload"))
    rows = with_originals(rows.withColumn("digest", F.sha1("payload")), min_revisit_bytes)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                pages = zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))
                written = [record for page in pages for record in page_records(*page, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], names=["record"])

    found = rows.select("id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(records, "record binary")
    # A cast to string keeps all bytes as they are, and the sink ends each record with blank lines.
    found.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep=_END.decode())


def archive_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields, with lower-case names, and its block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_records(spark: SparkSession, path: str, *, segments: bool) -> DataFrame:
    """(`headers`, `block`) of the archives' records that are segments, or of those that are not."""

    def batch_of(records: list[tuple]) -> pa.RecordBatch:
        headers, blocks = zip(*records)
        columns = [pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["headers", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                system, name = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                held, size = [], 0
                with system.open_input_stream(name) as stream:
                    for headers, block in archive_records(io.BufferedReader(stream, 1 << 20)):
                        if ("warc-segment-number" in headers) == segments:
                            held.append((list(headers.items()), block))
                            size += len(block)
                        if size > _BATCH_BYTES:
                            yield batch_of(held)
                            held, size = [], 0
                if held:
                    yield batch_of(held)

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(read, _PARTS)


def _joined_segments(parts: list[dict]) -> bytes | None:
    """The segments' blocks in a row; None if one is missing or the length is not the announced one."""
    blocks = {part["number"]: part["block"] for part in parts}
    total = max((part["total"] for part in parts if part["total"] is not None), default=None)
    block = b"".join(blocks[number] for number in sorted(blocks))
    return block if sorted(blocks) == list(range(1, len(blocks) + 1)) and len(block) == total else None


def http_payload(block: bytes) -> tuple[dict[str, str], bytes | None]:
    """The header fields, with lower-case names, and the decoded body of an HTTP message."""
    head, _, body = block.partition(_END)
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    return headers, unchunked(body) if "chunked" in headers.get("transfer-encoding", "").lower() else body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: its `headers`, `http` headers, and `payload`.

    Segments are put together first. A record that lacks a segment, has another length than
    it says, or breaks its framing has no payload; segments without a first one give a row
    without headers. Copies of a segment count once. Records that hold no HTTP message,
    such as `warcinfo`, have their whole block as payload.
    """
    segments = read_records(spark, path, segments=True)
    part = F.struct(
        F.col("headers")["warc-segment-number"].cast("int").alias("number"),
        F.col("headers")["warc-segment-total-length"].cast("long").alias("total"),
        "block",
    )
    first = F.when(F.col("headers")["warc-type"] != "continuation", F.col("headers"))
    origin = F.coalesce(F.col("headers")["warc-segment-origin-id"], F.col("headers")["warc-record-id"])
    grouped = segments.groupBy(origin.alias("origin")).agg(
        F.first(first, ignorenulls=True).alias("headers"), F.collect_list(part).alias("parts")
    )
    single = read_records(spark, path, segments=False)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        https, payloads = [], []
        for headers, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            block = _joined_segments(content) if isinstance(content, list) else content
            http = dict(headers or []).get("content-type", "").startswith("application/http")
            fields, payload = http_payload(block) if http and block is not None else ({}, block)
            https.append(list(fields.items()))
            payloads.append(payload)
        kind = pa.map_(pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(https, kind), pa.array(payloads, pa.binary())], names=["headers", "http", "payload"]
        )

    schema = "headers map<string,string>, http map<string,string>, payload binary"
    return map_batches(single, decode, schema, 256).unionByName(map_batches(grouped.select("headers", "parts"), decode, schema, 256))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds."""
    pages = read_table(spark, data_dir, "pages")
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    revisit = F.col("headers")["warc-type"] == "revisit"
    length = F.when(revisit, F.col("http")["content-length"].cast("long")).otherwise(F.octet_length("payload"))
    digest = F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload"))
    return read_archives(spark, path).select(
        F.col("headers")["page-id"].cast(kind).alias("page_id"),
        length.alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.col("headers")["refers-to-page-id"].cast(kind).alias("refers_to"),
    )
