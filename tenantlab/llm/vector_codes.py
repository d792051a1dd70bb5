"""Short codes for vectors: one codebook entry for each of their parts.

Codebooks are learned by Lloyd's algorithm with two trees. One holds the vectors'
parts: every task builds it once for its blocks and stores it with the sum and the
corners of each node. The other holds the codebook's entries and is grown anew in
each round. Both are walked down together: where even the nearest corner of a
group of entries is farther from a node than the farthest corner of another group,
that group is out for the whole node. A node with one entry left adds its stored
sum at once; only the vectors of leaves that stay uncertain are compared one by one.

All components are integers, so results don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components of this size or more count as not finite: their squares would overflow.
LARGEST = 4096.0
# Vectors in one tree and, at most, in one of its leaves.
BLOCK_VECTORS = 8192
LEAF_VECTORS = 64

TREES = "ids array<long>, labels array<{label}>, ranks array<int>, points array<int>, sums array<long>, low array<int>, high array<int>"


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id, label and ``ints`` = floor(SCALE * component) of every usable vector.

    Left out are null vectors, those with a null, infinite or undefined component
    or one of LARGEST or more, and those whose length isn't the commonest usable one.
    """
    usable = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where(
        F.forall("x", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
        & (F.size("x") > 0)
        & (F.size("x") % PARTS == 0)
    )
    common = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("x") == (common["n"] if common else 0)).select(
        "vec_id", "label", F.transform("x", lambda x: F.floor(x * SCALE).cast("int")).alias("ints")
    )


def _edges(n: int) -> list[np.ndarray]:
    """For each level of a tree over ``n`` vectors, where its nodes begin and end."""
    levels = [np.array([0, n])]
    while np.diff(levels[-1]).max() > LEAF_VECTORS:
        last = levels[-1]
        levels.append(np.sort(np.concatenate([last, (last[:-1] + last[1:]) // 2])))
    return levels


def _grow(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order of ``points`` in their tree, then sums and corners of all nodes."""
    order, levels = np.arange(len(points)), _edges(len(points))
    for above, below in zip(levels, levels[1:]):
        for k, (a, b) in enumerate(zip(above, above[1:])):
            own = points[order[a:b]]
            widest = np.ptp(own, axis=0).argmax()
            order[a:b] = order[a:b][np.argpartition(own[:, widest], below[2 * k + 1] - a)]
    sorted_points = points[order].astype(np.int64)
    of_nodes = lambda f: np.vstack([f.reduceat(sorted_points, e[:-1], axis=0) for e in levels])
    return order, of_nodes(np.add), of_nodes(np.minimum), of_nodes(np.maximum)


def _as_trees(vectors: DataFrame, label: str) -> DataFrame:
    """One row per block of vectors, with a tree for each part position."""

    def trees(ids: pa.Array, labels: pa.Array, ints: np.ndarray) -> pa.RecordBatch:
        parts = ints.reshape(len(ints), PARTS, -1).swapaxes(0, 1)
        ranks, sums, low, high = (np.stack(x) for x in zip(*map(_grow, parts)))
        points = np.take_along_axis(parts, ranks[:, :, None], axis=1)
        columns = [ids, labels] + [pa.array(x.ravel()) for x in (ranks.astype(np.int32), points, sums)]
        columns += [pa.array(x.ravel().astype(np.int32)) for x in (low, high)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays(lists, ["ids", "labels", "ranks", "points", "sums", "low", "high"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                piece = batch.slice(at, BLOCK_VECTORS)
                if rows + len(piece) > BLOCK_VECTORS:
                    yield block(waiting)
                    waiting, rows = [], 0
                waiting.append(piece)
                rows += len(piece)
        if rows:
            yield block(waiting)

    def block(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(pieces).combine_chunks()
        ids, labels, ints = (table.column(i).combine_chunks() for i in range(3))
        return trees(ids, labels, ints.flatten().to_numpy().reshape(len(table), -1))

    return vectors.mapInArrow(build, TREES.format(label=label))


def _read_trees(batch: pa.RecordBatch) -> Iterator[tuple]:
    """ids, labels, ranks, points, sums, low and high of each block; all but the first two by part."""
    for i in range(len(batch)):
        ids, labels, *arrays = (batch.column(c)[i].values for c in range(7))
        ranks, points, sums, low, high = (a.to_numpy() for a in arrays)
        n = len(ids)
        width = len(points) // n // PARTS
        by_node = [a.reshape(PARTS, -1, width) for a in (sums, low, high)]
        yield ids, labels, ranks.reshape(PARTS, n), points.reshape(PARTS, n, width).astype(np.int64), *by_node


def _entry_tree(entries: np.ndarray) -> list[list[np.ndarray]]:
    """Levels of groups of entry numbers, from all of them down to single ones."""
    levels = [[np.arange(len(entries))]]
    while max(map(len, levels[-1])) > 1:
        below = []
        for group in levels[-1]:
            own = entries[group]
            by_widest = group[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
            half = (len(group) + 1) // 2
            below += [by_widest[:half], by_widest[half:]] if len(group) > 1 else [group]
        levels.append(below)
    return levels


def nearest_entries(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[int | None, int, int, np.ndarray | int]]:
    """Walk down the tree of ``points`` and that of ``entries``.

    Yields (node, start, stop, entry) for nodes that have one nearest entry, and
    (None, start, stop, entry of each point) for leaves compared one by one. Of
    equally near entries the one with the smaller number counts.
    """
    levels, groups = _edges(len(points)), _entry_tree(entries)
    corners = [[np.array([f(entries[g], axis=0) for g in level]) for f in (np.min, np.max)] for level in groups]
    nodes, first = np.array([0]), 0
    possible = np.ones((1, len(entries)), bool)  # by node and entry
    for depth, edges in enumerate(levels):
        level = min(depth + 1, len(groups) - 1)
        least, most = corners[level]
        a, b = (x[first + nodes][:, None].astype(np.int64) for x in (low, high))
        gap = np.maximum(0, np.maximum(a - most, least - b))
        reach = np.maximum(b - least, most - a)
        nearest, farthest = (gap**2).sum(axis=2), (reach**2).sum(axis=2)
        open_groups = np.array([possible[:, g].any(axis=1) for g in groups[level]]).T
        bound = np.where(open_groups, farthest, np.iinfo(np.int64).max).min(axis=1, keepdims=True)
        for g, out in zip(groups[level], (nearest > bound).T):
            possible[np.ix_(out, g)] = False
        sure = possible.sum(axis=1) == 1
        for node, entry in zip(nodes[sure], possible[sure].argmax(axis=1)):
            yield first + node, edges[node], edges[node + 1], entry
        nodes, possible = nodes[~sure], possible[~sure]
        if depth == len(levels) - 1:
            break
        first += len(edges) - 1
        nodes, possible = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel(), np.repeat(possible, 2, axis=0)
    for node, left in zip(nodes, possible):
        own, numbers = points[edges[node] : edges[node + 1]], np.flatnonzero(left)
        far = ((own[:, None] - entries[numbers]) ** 2).sum(axis=2)
        yield None, edges[node], edges[node + 1], numbers[far.argmin(axis=1)]


def _improved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` after one round: each entry moves to the mean of its parts."""
    size = books.shape[1] * books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for _, _, _, points, sums, low, high in _read_trees(batch):
                for part in range(PARTS):
                    for node, a, b, entry in nearest_entries(points[part], low[part], high[part], books[part]):
                        if node is not None:
                            totals[part, entry] += sums[part, node]
                            counts[part, entry] += b - a
                        else:
                            np.add.at(totals[part], entry, points[part, a:b])
                            counts[part] += np.bincount(entry, minlength=books.shape[1])
        places = pa.array(np.arange(totals.size))
        n = pa.array(np.repeat(counts.ravel(), books.shape[2]))
        yield pa.RecordBatch.from_arrays([places, pa.array(totals.ravel()), n], ["place", "total", "n"])

    # As many rows as the codebooks have components, whatever the number of vectors.
    rows = trees.mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    better = books.copy()
    for place, total, n in rows.where("n > 0").collect():
        part, rest = divmod(place, size)
        better[part, rest // books.shape[2], rest % books.shape[2]] = total // n
    return better


def _coded(trees: DataFrame, books: np.ndarray, label: str) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, ranks, points, _, low, high in _read_trees(batch):
                codes, errors = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part in range(PARTS):
                    entries = np.zeros(len(ids), np.int64)
                    for _, a, b, entry in nearest_entries(points[part], low[part], high[part], books[part]):
                        entries[a:b] = entry
                    codes[ranks[part], part] = entries
                    errors[ranks[part]] += ((points[part] - books[part][entries]) ** 2).sum(axis=1)
                texts = pa.array([c.tobytes().hex() for c in codes])
                yield pa.RecordBatch.from_arrays([ids, labels, texts, pa.array(errors)], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def encode_vectors(table: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for the vectors of ``table`` (vec_id, embedding, label) and encode them.

    Returns a table of vec_id, label, code (two hexadecimal digits for each part)
    and error (squared distance to the coded vector), and the codebooks as an array
    by part, entry and component. The codebooks start from the vectors with the
    smallest ids; fewer vectors than ENTRIES give as many entries. Unusable vectors
    (see ``whole_vectors``) have no row, repeated ones a row each, and an empty
    table gives none and empty codebooks.
    """
    spark = table.sparkSession
    label = table.schema["label"].dataType.simpleString()
    vectors = whole_vectors(table.select(F.col("vec_id").cast("long"), "embedding", "label"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "ints").limit(ENTRIES).collect()
    if not first:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros(
            (PARTS, 0, 0), np.int64
        )
    books = np.array([r.ints for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    path = new_work_dir(spark, "vector-trees")
    trees = _as_trees(vectors.select("vec_id", "label", "ints"), label)
    trees.write.parquet(path)
    trees = spark.read.schema(trees.schema).parquet(path)
    for _ in range(ROUNDS):
        books = _improved(trees, books)
    return _coded(trees, books, label), books


def encode_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all stored embeddings and compare the error of each label."""
    codes, books = encode_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    path = new_work_dir(spark, "vector-codes")
    codes.write.parquet(path)
    codes = spark.read.schema(codes.schema).parquet(path)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
