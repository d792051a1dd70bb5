"""Web pages in WARC archives: writing them, and reading segmented records back.

A long record is stored in segments: the first carries the record's own headers,
continuations name it as their origin and the last one states the total length.
Reading groups continuations by origin, orders them by segment number, checks the
length and decodes the chunked framing of the HTTP response inside.

Pages with equal payloads are stored once; the others are revisit records that
refer to it. Both directions go through Spark's text source, with the record
separators as line separators, so archives can lie on any storage Spark reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# What separates two records for a reader.
BORDER = RECORD_END + VERSION
SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 13
# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """Frame a payload in HTTP chunks, none of which holds the name of the WARC version.

    So a reader can cut an archive at its version lines, whatever follows a chunk.
    """
    mark = VERSION.strip().encode()
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    cuts |= {m.start() + len(mark) // 2 for m in re.finditer(re.escape(mark), payload)}
    ordered = sorted(cuts)
    chunks = [b"%x\r\n%s\r\n" % (b - a, payload[a:b]) for a, b in zip(ordered, ordered[1:])]
    return b"".join(chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return None
        start, n = end + 2, int(size, 16)
        if not n:
            return b"".join(parts)
        if body[start + n : start + n + 2] != b"\r\n":
            return None
        parts.append(body[start : start + n])
        at = start + n + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([VERSION.strip(), *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    """The WARC records of one page: a response in segments, or a revisit."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        more = {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile}
        yield _record(headers | more, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    starts = range(0, len(block), SEGMENT_BYTES)
    for i, start in enumerate(starts, 1):
        part = block[start : start + SEGMENT_BYTES]
        if len(starts) == 1:
            yield _record(headers, part)
        elif i == 1:
            yield _record(headers | {"WARC-Segment-Number": 1}, part)
        else:
            own = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{name}:{i}>",
                "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Segment-Number": i,
                "WARC-Segment-Total-Length": len(block) if i == len(starts) else None,
            }
            yield _record(own, part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record under ``path``.

    Of rows with equal payloads of at least MIN_REVISIT_BYTES, the one with the
    smallest page_id is a response and the others revisit it; of repeated rows
    one counts as the smallest. A null html is an empty payload. ``pages`` must
    be a stored table or a plan on one without a shuffle, as its rows are
    numbered in two passes.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.monotonically_increasing_id().alias("row"),
        F.col("url").cast("string"),
        html.alias("html"),
        F.when(F.octet_length(html) >= MIN_REVISIT_BYTES, F.sha2(html, 256)).alias("digest"),
    )
    shared = (
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "row")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.page_id").alias("first_page"), F.col("first.row").alias("first_row"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda page, row: f"urn:page:{'' if page is None else page}:{row}"
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                records: list[bytes] = []
                for page, row, url, text, first_page, first_row in zip(
                    *(c.to_pylist() for c in batch.slice(low, 1000).columns)
                ):
                    refers_to = None if first_row in (None, row) else name(first_page, first_row)
                    records += page_records(name(page, row), url, text.encode(), refers_to)
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (
        rows.join(shared, "digest", "left")
        .select("page_id", "row", "url", "html", "first_page", "first_row")
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.options(lineSep=RECORD_END, compression="gzip")
        .text(path)
    )


SEGMENTS = (
    "record_id string, record_type string, url string, digest string, refers_to string, segment int, "
    "total_length long, block binary"
)
HEADERS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Refers-To",
    "WARC-Segment-Number",
    "WARC-Segment-Total-Length",
)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Every WARC record under ``path`` with its main headers and its block.

    A continuation goes by the id of its origin. A record without a
    Content-Length, or with fewer bytes, is cut short: its block is null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
                size = int(fields.get("Content-Length", -1))
                found = [fields.get(name) for name in HEADERS]
                found[0] = fields.get("WARC-Segment-Origin-ID", found[0])
                found[5:] = [None if x is None else int(x) for x in found[5:]]
                rows.append((*found, rest[:size] if 0 <= size <= len(rest) else None))
            types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SEGMENTS.split(", ")])

    lines = spark.read.option("lineSep", BORDER).text(path).where("value != ''")
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, SEGMENTS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Reassemble the records under ``path``.

    Returns record_id, record_type, url, refers_to, payload, payload_bytes,
    payload_digest (bare hexadecimal SHA-256) and complete. For a revisit the
    payload is null, its size and digest are those it states. A record is
    incomplete, and its payload null, when a segment is missing or cut short,
    when its length isn't the stated total, when the chunked framing is broken
    or when the payload doesn't have the stated digest. Of a segment that occurs
    twice one is used. Only segmented records are shuffled.
    """
    segments = read_segments(spark, path)
    part = F.struct("segment", "block", "total_length")
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    whole = segments.where("segment is null").select(
        "record_id", "record_type", "url", "digest", "refers_to", F.array(part).alias("parts")
    )
    split = (
        segments.where("segment is not null")
        .groupBy("record_id")
        .agg(
            *[first(name) for name in ("record_type", "url", "digest", "refers_to")],
            F.array_sort(F.collect_list(part)).alias("parts"),
        )
    )
    schema = (
        "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, "
        "payload_digest string, complete boolean"
    )

    def join_parts(parts: list[dict]) -> bytes | None:
        parts = list({p["segment"]: p for p in parts}.values())
        if any(p["block"] is None for p in parts):
            return None
        block = b"".join(p["block"] for p in parts)
        if parts[0]["segment"] is None:
            return block
        numbers = [p["segment"] for p in parts]
        right = numbers == list(range(1, len(parts) + 1)) and parts[-1]["total_length"] == len(block)
        return block if right else None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record_id, kind, url, digest, refers_to, parts in zip(*(batch.column(i) for i in range(6))):
                stated = (digest.as_py() or "").removeprefix("sha256:")
                head, _, body = (join_parts(parts.as_py()) or b"").partition(b"\r\n\r\n")
                payload, size = None, None
                if kind.as_py() == "revisit":
                    found = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
                    size = int(found[1]) if found else None
                elif head:
                    payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
                    if payload is not None and stated and sha256(payload).hexdigest() != stated:
                        payload = None
                    size = None if payload is None else len(payload)
                names = record_id.as_py(), kind.as_py(), url.as_py(), refers_to.as_py()
                rows.append((*names, payload, size, stated or None, size is not None))
            types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return whole.union(split).mapInArrow(decode, schema)


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored pages and report every record as it reads back."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, "page:(-?[0-9]*):", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "url",
        "complete",
    )
