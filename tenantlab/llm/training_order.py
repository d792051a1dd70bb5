"""Token sequences on disk in the order in which training reads them.

Every document is cut into sequences of a fixed number of token ids. A keyed
Feistel permutation with cycle-walking gives each sequence its own slot among
all of them, and slots are written in ranges: shard k holds the slots from
``k * shard_slots`` on, as records of equal length. A reader finds slot s in
shard ``s // shard_slots`` at byte ``(s % shard_slots) * stride``, so training
reads files from front to back and resumes at any step by a seek.

The permutation is a formula, so neither a sort by random keys nor a table of
the order is needed, and the same key always gives the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from struct import unpack_from
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.llm.tokens import END_ID, document_ids, vocabulary_path
from tenantlab.session import new_work_dir

SEQUENCE_LENGTH = 512
# 2^17 records of about 1 kB: shards of about 140 MB.
SHARD_SLOTS = 1 << 17
ROUNDS = 6
# Another key gives another order, as for a second epoch.
KEY = "epoch-0"
HEADER = np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("start", "<i8"), ("length", "<i4"), ("has_id", "<i1")])
HEAD = "<qqqib"
# Ends each record; the text writer puts it there.
RECORD_END = "\0\0\0\0"


def _round_keys(key: str, rounds: int) -> list[np.uint64]:
    return [np.uint64(int.from_bytes(hashlib.sha256(f"{key}/{i}".encode()).digest()[:8])) for i in range(rounds)]


def permute(index: np.ndarray, n: int, key: str, rounds: int = ROUNDS) -> np.ndarray:
    """The slots of ``index`` under a keyed permutation of range(n).

    A Feistel network permutes the smallest even number of bits that holds n;
    a value beyond n is put through it again until it falls inside.
    """
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = _round_keys(key, rounds)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def stride(length: int = SEQUENCE_LENGTH) -> int:
    """Bytes of a record: header, 16-bit ids, record end."""
    return HEADER.itemsize + 2 * length + len(RECORD_END)


def _sequence_counts(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column(0))
            sizes = [-(-len(ids) // length) for ids in document_ids(vocabulary, texts)]
            yield pa.RecordBatch.from_arrays([pa.array([sum(sizes)], pa.int64())], ["sequences"])

    return docs.select("text").mapInArrow(count, "sequences long").withColumn("part", F.spark_partition_id())


def write_training_order(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    key: str,
    length: int = SEQUENCE_LENGTH,
    shard_slots: int = SHARD_SLOTS,
) -> int:
    """Write the sequences of ``docs`` (doc_id, text) to ``path`` in training order.

    Returns the number of sequences. The last sequence of a document is padded
    with the end id; its header holds the true length. A null text is empty and
    makes a sequence of its end id; a null doc_id is marked as missing; repeated
    rows give a sequence each time; an empty table writes an empty folder.
    Ids must fit in 16 bits.

    The first pass only counts sequences for each partition, which fixes every
    sequence's number; the second pass makes the records. Both read ``docs`` in
    the same partitions, so ``docs`` must be a stored table or a plan without a
    shuffle.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = dict(
        _sequence_counts(docs, vocabulary, length).groupBy("part").agg(F.sum("sequences")).collect()
    )
    offsets, total = {}, 0
    for part in sorted(counts):
        offsets[part], total = total, total + counts[part]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        at = offsets.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows = batch.slice(low, 1000)
                heads, bodies = [], []
                texts = (text.as_py() for text in rows.column(1))
                for doc_id, ids in zip(rows.column(0).to_pylist(), document_ids(vocabulary, texts)):
                    pieces = -(-len(ids) // length)
                    body = np.full(pieces * length, END_ID, "<u2")
                    body[: len(ids)] = ids
                    bodies.append(body.reshape(pieces, length))
                    own = doc_id or 0, doc_id is not None
                    heads += [(0, own[0], s, min(length, len(ids) - s), own[1]) for s in range(0, len(ids), length)]
                head = np.array(heads, HEADER)
                head["slot"] = permute(np.arange(at, at + len(head)), total, key)
                at += len(head)
                raw = np.hstack([head.view(np.uint8).reshape(len(head), -1), np.vstack(bodies).view(np.uint8)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head["slot"]), pa.array([r.tobytes() for r in raw], pa.binary())], ["slot", "record"]
                )

    shards = max(1, -(-total // shard_slots))
    (
        docs.mapInArrow(records, "slot long, record binary")
        .repartitionById(shards, (F.col("slot") / F.lit(shard_slots)).cast("int"))
        .sortWithinPartitions("slot")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .text(path)
    )
    return total


def read_training_order(spark: SparkSession, path: str, length: int = SEQUENCE_LENGTH, with_ids: bool = True) -> DataFrame:
    """Read the shards back: slot, doc_id, start, length and ids_crc32 (of the
    ids without padding, as little-endian 16-bit numbers); ``with_ids`` adds the ids."""
    size = HEADER.itemsize

    def parse(records: Iterator[bytes]) -> Iterator[tuple]:
        for record in records:
            slot, doc_id, start, n, has_id = unpack_from(HEAD, record)
            ids = record[size : size + 2 * n]
            row = slot, doc_id if has_id else None, start, n, crc32(ids)
            yield (*row, np.frombuffer(ids, "<u2").tolist()) if with_ids else row

    schema = "slot long, doc_id long, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids
    records = spark.sparkContext.binaryRecords(path, stride(length))
    return spark.createDataFrame(records.mapPartitions(parse), schema, verifySchema=False)


def training_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Materialise all documents and list every record as the shards give it back."""
    path = new_work_dir(spark, "training-order")
    write_training_order(spark.read.parquet(f"{root}/documents.parquet"), path, vocabulary_path(), KEY)
    records = read_training_order(spark, path, with_ids=False)
    return records.withColumn("shard", (F.col("slot") / SHARD_SLOTS).cast("int"))
