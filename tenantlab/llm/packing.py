"""Bounded-space packing of documents into fixed-length training sequences.

Each partition keeps a fixed number of open windows. A document's full windows
are cut off and leave at once; its remainder goes to the open window that it
fills best. When none has room, the fullest window leaves and a new one opens.
At the end of a partition the leftover windows are merged, cutting documents
where a window fills up, so at most one window of a partition stays short.

Nothing is shuffled, memory is bounded by the open windows and one document,
and a repeated task packs its partition in the same way.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.llm.tokens import document_ids, vocabulary_path

SEQUENCE_LENGTH = 1024
OPEN_WINDOWS = 64
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

# A piece while it waits: (doc_id, start, ids, doc_tokens).
Piece = tuple


class Packer:
    """Places pieces into windows; ``place`` and ``finish`` yield closed windows."""

    def __init__(self, length: int = SEQUENCE_LENGTH, open_windows: int = OPEN_WINDOWS):
        self.length, self.open_windows = length, open_windows
        self.room: list[tuple[int, int]] = []  # (free ids, window), ascending
        self.windows: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        full = len(ids) - len(ids) % self.length
        for start in range(0, full, self.length):
            yield [(doc_id, start, ids[start : start + self.length], len(ids))]
        rest = ids[full:]
        if not len(rest):
            return
        at = bisect_left(self.room, (len(rest), -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.open_windows:
                yield self.windows.pop(self.room.pop(0)[1])
            free, window = self.length, self.opened
            self.opened += 1
            self.windows[window] = []
        self.windows[window].append((doc_id, full, rest, len(ids)))
        if free == len(rest):
            yield self.windows.pop(window)
        else:
            insort(self.room, (free - len(rest), window))

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is still open into full windows and one last window."""
        merged: list[Piece] = []
        free = self.length
        for window in self.windows.values():
            for doc_id, start, ids, total in window:
                while len(ids):
                    merged.append((doc_id, start, ids[:free], total))
                    start, ids, free = start + free, ids[free:], free - min(free, len(ids))
                    if not free:
                        yield merged
                        merged, free = [], self.length
        if merged:
            yield merged
        self.windows, self.room = {}, []


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
    with_ids: bool = False,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``length`` ids.

    A document's ids are those of its text followed by the end id. Returns one
    row for each piece of a document: ``start`` counts the document's ids before
    it, ``offset`` its place in the sequence, ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit numbers; ``with_ids`` adds the ids.

    A null text is empty and packs its end id; repeated rows are packed as often
    as they occur; a null doc_id stays null; other columns are ignored.
    """
    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    row = (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset)
                    rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                    offset += len(ids)
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * (8 if with_ids else 7)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            arrays += [pa.array(c, pa.list_(pa.int32())) for c in columns[7:]]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), document_ids(vocabulary, texts)):
                close(packer.place(doc_id, ids))
                if len(rows) >= 10_000:
                    yield flush()
        close(packer.finish())
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path())
