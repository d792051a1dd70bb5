"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint holds, bit by bit, the majority among the hashes of a document's
word shingles, so documents that share most shingles differ in few bits.

Pairs within the radius are found without chance. Every bit position gets a
random non-zero vector of radius + 1 bits. Every non-zero vector v of that
length makes one table, whose key keeps the positions whose vector has an odd
inner product with v. The vectors of at most ``radius`` differing positions
don't span the whole space, so some v has an even product with all of them: in
its table the key keeps none of them, and the two fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.llm.components import connected_components
from tenantlab.session import new_work_dir

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64
# A bucket with more fingerprints is covered anew over the bits its key leaves free.
BUCKET_LIMIT = 4096
FINGERPRINTS = "doc_id long, digest long, bits long"


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts.tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``digest`` (a hash of the text) and ``bits``, the fingerprint as a signed
    long, for each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            columns = [batch.column(0), batch.column(2), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text)).mapInArrow(scan, FINGERPRINTS)


def covering_masks(radius: int, free: int = -1, seed: int = 0) -> list[int]:
    """Masks over the ``free`` bits (default: all) of which, for any ``radius``
    positions, at least one keeps none of them."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(1, 1 << (radius + 1), BITS).tolist()
    odd = lambda x: x.bit_count() & 1
    full = free & ((1 << BITS) - 1)
    return [
        sum(1 << i for i in range(BITS) if full >> i & 1 and odd(vectors[i] & v)) for v in range(1, 1 << (radius + 1))
    ]


def _spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all values that such links connect."""
    links, waiting = [], np.arange(len(values))
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            here = frontier.pop()
            near = np.bitwise_count(values[waiting] ^ values[here]) <= radius
            links += [(int(values[here]), int(values[i])) for i in waiting[near]]
            frontier += waiting[near].tolist()
            waiting = waiting[~near]
    return links


def _bucket_links(rows: DataFrame, radius: int, limit: int, level: int) -> DataFrame:
    """Compare the fingerprints that meet in a table of ``rows`` (bits, free, bucket).

    ``free`` are the bits that the keys so far leave open, ``bucket`` names those
    keys. Returns links (a, b), as few as connect what the radius connects; a
    bucket over the limit is returned as rows with a null b instead.
    """

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, frees, old = (batch.column(i).to_numpy().view(np.uint64) for i in range(3))
            for free in np.unique(frees):
                own = frees == free
                for table, mask in enumerate(covering_masks(radius, int(free), level)):
                    key = (bits[own] & np.uint64(mask)) ^ (old[own] * np.uint64(0x9E3779B97F4A7C15))
                    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(table)
                    key = (key ^ (key >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
                    left = np.full(len(key), free & ~np.uint64(mask))
                    columns = [pa.array(x.view(np.int64)) for x in (bits[own], left, key)]
                    yield pa.RecordBatch.from_arrays(columns, ["bits", "free", "bucket"])

    def answer(links: list[tuple[int, int]], again: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        rows = np.vstack([np.zeros((0, 3), np.int64), *again])
        none = lambda n: pa.nulls(n, pa.int64())
        columns = [
            [pa.array(pairs[:, 0]), pa.array(rows[:, 0])],
            [pa.array(pairs[:, 1]), none(len(rows))],
            [none(len(pairs)), pa.array(rows[:, 1])],
            [none(len(pairs)), pa.array(rows[:, 2])],
        ]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], ["a", "b", "free", "bucket"])

    def settle(table: np.ndarray) -> pa.RecordBatch:
        """``table`` holds whole buckets."""
        links, again = [], []
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(table[:, 2])) + 1, [len(table)]))
        for i in np.flatnonzero(np.diff(bounds) > 1):
            run = table[bounds[i] : bounds[i + 1]]
            if len(run) > limit:
                again.append(run)
            else:
                links += _spanning_links(run[:, 0].copy().view(np.uint64), radius)
        return answer(links, again)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros((0, 3), np.int64)  # of a bucket that the next batch may go on with
        large = None  # the bucket that has gone over the limit
        for batch in batches:
            table = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            if large is not None:
                more = table[:, 2] == large
                yield answer([], [table[more]])
                table = table[~more]
            table = np.vstack([tail, table])
            if not len(table):
                continue
            whole = table[:, 2] != table[-1, 2]
            yield settle(table[whole])
            tail = table[~whole]
            if len(tail) > limit:
                large = tail[0, 2]
                yield answer([], [tail])
                tail = tail[:0]
        yield settle(tail)

    return (
        rows.mapInArrow(cover, "bits long, free long, bucket long")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare, "a long, b long, free long, bucket long")
    )


def fingerprint_links(bits: DataFrame, radius: int = RADIUS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``bits`` that connect
    whatever a chain of pairs within ``radius`` bits connects.

    A bucket over ``limit`` is covered anew over its free bits. These halve each
    time and a bucket holds no fingerprint twice, so the buckets soon fit, while
    the rows grow in proportion to the bucket, not to its square.
    """
    spark = bits.sparkSession
    rows = bits.select("bits", F.lit(-1).cast("long").alias("free"), F.lit(0).cast("long").alias("bucket"))
    links, level = None, 0
    while links is None or not rows.isEmpty():
        path = new_work_dir(spark, "simhash-links")
        _bucket_links(rows, radius, limit, level).write.parquet(path)
        found = spark.read.schema("a long, b long, free long, bucket long").parquet(path)
        own = found.where("b is not null").select("a", "b")
        links = own if links is None else links.union(own)
        rows = found.where("b is null").select(F.col("a").alias("bits"), "free", "bucket")
        level += 1
    return links


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``fingerprints`` of ``docs`` with the ``first`` row of each one's group: the
    smallest doc_id, and of different texts with that id the smallest digest."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.schema(FINGERPRINTS).parquet(path)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    least = marked.groupBy("bits").agg(F.min(row).alias("first"))
    roots = connected_components(fingerprint_links(marked.select("bits").distinct(), radius))
    members = least.join(roots, least.bits == roots.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(members.select("bits", "root").join(groups, "root").select("bits", "first"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links of at most ``radius`` differing bits reach, the
    document itself included. A null or wordless text has fingerprint 0 and is
    linked like any other. Repeated rows are returned as often as they occur; a
    null doc_id is never the smallest unless its whole group has none.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row stays.

    That is the one with the smallest doc_id; rows without an id stay only where
    their whole group has none. Different texts with one id are rows like any others.
    """
    groups = _grouped(docs, shingle_words, radius)
    own_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    first = (
        groups.where(own_id & (F.col("digest") == F.col("first.digest")))
        .groupBy("doc_id", "digest")
        .agg(F.count("*").alias("copies"))
        .select(F.col("doc_id").alias("first_id"), "digest", "copies")
    )
    text = F.col("text").cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("digest"))
    kept = rows.join(first, (rows.digest == first.digest) & rows.id.eqNullSafe(first.first_id)).select(
        "row", "id", rows.digest, "copies"
    )
    repeated = kept.where("copies > 1").dropDuplicates(["id", "digest"])
    return kept.where("copies = 1").union(repeated).select("row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
