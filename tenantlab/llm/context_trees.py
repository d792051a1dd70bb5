"""Code lengths of texts by context-tree weighting.

A text is a stream of bytes, each coded as eight binary choices. A choice is
predicted from the contexts of zero to five bytes before it: every context keeps
how often each bit followed it in training, estimates the next bit by the
Krichevsky-Trofimov rule, and the estimates of all depths are mixed by the
weights that context-tree weighting gives them after reading the training texts.

All of this only depends on how often each byte followed each longest context.
So the corpus is reduced to counts of six-byte strings:

1. every block of texts counts its own strings (and words, for the base model);
2. Spark sums the counts; strings that share their nearest three context bytes
   make a subtree, which is weighted and priced as one piece;
3. every block gets back the prices of just the strings that it holds and adds
   them up for each text.

Nothing but the tree's first levels (at most 65,793 contexts) meets on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir

DEPTH = 5
# Contexts of this many bytes name a subtree.
TOP = 3
FOLDS = 10
# Added to each token's count in the base model.
SMOOTHING = 0.1
END = b"\n"
BLOCK_BYTES = 48 << 20
SLICE_BYTES = 1 << 20
SUBTREE_STRINGS = 1 << 20

_8 = np.int64(8)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of so many zeros and ones by the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """The binary nodes of one context depth at one of the eight choices.

    ``keys`` are the distinct (context, byte) pairs in order, ``of`` leads from a
    pair to its node, ``first`` from a node to its first pair.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, choice: int):
        prefix = keys >> np.int64(8 - choice)
        begins = np.concatenate(([True], prefix[1:] != prefix[:-1]))
        self.first = np.flatnonzero(begins)
        self.of = np.cumsum(begins) - 1
        bits = keys >> np.int64(7 - choice) & 1
        self.ones = np.add.reduceat(counts * bits, self.first)
        self.zeros = np.add.reduceat(counts, self.first) - self.ones
        self.total = self.ones + self.zeros

    def weigh(self, below: np.ndarray | None) -> None:
        """Mix the node's own estimate with what its longer contexts say (``below``)."""
        own = _log_kt(self.zeros, self.ones)
        self.log_weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.weight = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - self.log_weighted)
        self.one = (self.ones + 0.5) / (self.total + 1)


def _shorter(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the farthest context byte: distinct keys, their counts, and the place of each old key."""
    short, place = np.unique((keys >> np.int64(16)) << _8 | keys & 255, return_inverse=True)
    return short, np.bincount(place, counts, len(short)), place


def subtrees(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[Level, np.ndarray, np.ndarray]]:
    """For each of the eight choices: the nodes at depth TOP, the probability of
    a one that the depths from TOP on give each key, and whether they know it.

    ``keys`` are sorted six-byte strings, the nearest context byte first and the
    coded byte last; ``counts`` may be zero for strings to be priced only.
    """
    shapes = {DEPTH: (keys, counts, None)}
    rows = {DEPTH: np.arange(len(keys))}
    for depth in range(DEPTH - 1, TOP - 1, -1):
        shapes[depth] = _shorter(*shapes[depth + 1][:2])
        rows[depth] = shapes[depth][2][rows[depth + 1]]
    for choice in range(8):
        deeper = below = one = known = None
        for depth in range(DEPTH, TOP - 1, -1):
            level = Level(*shapes[depth][:2], choice)
            if deeper is not None:
                place = level.of[shapes[depth][2][deeper.first]]
                below = np.bincount(place, deeper.log_weighted, len(level.first))
            level.weigh(below)
            node = level.of[rows[depth]]
            mixed = level.one[node]
            if one is not None:
                weight = level.weight[node]
                mixed = np.where(known, weight * mixed + (1 - weight) * one, mixed)
            one, known, deeper = mixed, level.total[node] > 0, level
        yield deeper, one, known


def _node(keys: np.ndarray, choice: int) -> np.ndarray:
    """Names a binary node: context, then a one and the bits chosen so far."""
    return keys >> _8 << _8 | 1 << choice | (keys & 255) >> np.int64(8 - choice)


class FirstLevels:
    """What the contexts shorter than TOP say about each node of depth TOP - 1.

    ``fixed`` is their part of the probability of a one, ``rest`` the weight left
    to longer contexts, ``last`` the estimate that stands in where those are new.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, nodes: np.ndarray, below: np.ndarray):
        order = np.argsort(nodes)
        nodes, below = nodes[order], below[order]
        shapes, rows = [(keys, counts, None)], [np.arange(len(keys))]
        for _ in range(TOP - 1):
            shapes.append(_shorter(*shapes[-1][:2]))
            rows.append(shapes[-1][2][rows[-1]])
        found = []
        for choice in range(8):
            levels: list[Level] = []
            for own, n, place in shapes:
                level = Level(own, n, choice)
                if not levels:
                    under = below[np.searchsorted(nodes, _node(own[level.first], choice))]
                else:
                    child = levels[-1]
                    under = np.bincount(level.of[place[child.first]], child.log_weighted, len(level.first))
                level.weigh(under)
                levels.append(level)
            first = levels[0].first
            fixed, rest, last = np.zeros(len(first)), np.ones(len(first)), np.full(len(first), 0.5)
            for level, row in zip(levels[::-1], rows[::-1]):
                node = level.of[row[first]]
                known = level.total[node] > 0
                last = np.where(known, level.one[node], last)
                weight = np.where(known, level.weight[node], 0)
                fixed, rest = fixed + rest * weight * last, rest * (1 - weight)
            found.append((_node(keys[first], choice), fixed, rest, last))
        parts = [np.concatenate(x) for x in zip(*found)]
        order = np.argsort(parts[0])
        self.nodes, self.fixed, self.rest, self.last = (x[order] for x in parts)

    def price(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the others."""
        total = np.zeros(len(keys))
        top = keys >> np.int64(8 * (DEPTH - TOP + 2)) << _8 | keys & 255
        for choice, (_, one, known) in enumerate(subtrees(keys, counts)):
            at = np.searchsorted(self.nodes, _node(top, choice))
            one = self.fixed[at] + self.rest[at] * np.where(known, one, self.last[at])
            total += np.log10(np.where(keys >> np.int64(7 - choice) & 1, one, 1 - one))
        return total


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z), then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def strings(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The coded strings of all texts and where those of each text begin."""
    pad = END * DEPTH
    joined = np.frombuffer(pad + pad.join(streams), np.uint8)
    sizes = np.array([len(s) for s in streams])
    starts = np.cumsum(sizes + DEPTH) - sizes
    coded = np.ones(len(joined), bool)
    for i in range(DEPTH):
        coded[starts - 1 - i] = False
    at = np.flatnonzero(coded)
    keys = joined[at].astype(np.int64)
    for i in range(1, DEPTH + 1):
        keys |= joined[at - i].astype(np.int64) << np.int64(8 * (DEPTH - i + 1))
    return keys, np.cumsum(sizes) - sizes


def _slices(texts: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Cut rows (.., text) into lists of about SLICE_BYTES."""
    held, size = [], 0
    for row in texts:
        held.append(row)
        size += len(row[-1] or "")
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _measure(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings and word hashes of texts, each with the start of every text's own."""
    from xxhash import xxh64_intdigest

    split = [tokens(t) for t in texts]
    keys, starts = strings([b" ".join(t[:-1]) + END for t in split])
    words = np.array([xxh64_intdigest(w) for t in split for w in t], np.uint64).view(np.int64)
    sizes = np.array([len(t) for t in split])
    return keys, starts, words, np.cumsum(sizes) - sizes


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; so is one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put ``block`` before the columns: neighbours of one partition, up to BLOCK_BYTES."""
    block, size = TaskContext.get().partitionId() << 24, 0
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(batch.num_rows, block)), *batch.columns], ["block", *batch.schema.names]
        )
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            block, size = block + 1, 0


def _count_terms(docs: DataFrame) -> DataFrame:
    """The distinct strings and words of every block with their counts in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[bool, list] = {False: [], True: []}
        block = None

        def give() -> Iterator[pa.RecordBatch]:
            for word, parts in sums.items():
                if parts:
                    keys, n = _add_up(parts)
                    columns = [np.full(len(keys), block), keys, np.full(len(keys), word), n]
                    table = pa.Table.from_arrays([pa.array(c) for c in columns], ["block", "key", "word", "n"])
                    yield from table.to_batches(100_000)
                    parts.clear()

        for batch in _number_blocks(batches):
            new = batch.column(0)[0].as_py() if batch.num_rows else block
            if new != block:
                yield from give()
                block = new
            rows = zip(batch.column(2).to_pylist(), (t.as_py() for t in batch.column(3)))
            for part in _slices(rows):
                keys, starts, words, word_starts = _measure([t for _, t in part])
                training = np.array([not h for h, _ in part], np.int64)
                for word, found, begin in ((False, keys, starts), (True, words, word_starts)):
                    n = np.repeat(training, np.diff(begin, append=len(found)))
                    sums[word].append(_add_up([(found, n)]))
                    if len(sums[word]) > 7:
                        sums[word][:] = [_add_up(sums[word])]
        yield from give()

    return docs.mapInArrow(count, "block long, key long, word boolean, n long")


def _by_subtree(counts: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(keys, counts)`` over whole subtrees of the summed strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        names = [field.split()[0] for field in schema.split(", ")]
        give = lambda columns: pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= SUBTREE_STRINGS:
                keys, n = (np.concatenate(x) for x in zip(*held))
                subtree = keys >> np.int64(8 * (DEPTH - TOP + 1))
                whole = np.searchsorted(subtree, subtree[-1])
                if whole:
                    yield give(work(keys[:whole], n[:whole]))
                held, size = [(keys[whole:], n[whole:])], len(keys) - whole
        if size:
            yield give(work(*(np.concatenate(x) for x in zip(*held))))

    subtree = F.shiftright("key", 8 * (DEPTH - TOP + 1))
    return counts.repartition(subtree).sortWithinPartitions("key").mapInArrow(run, schema)


def _first_levels(counts: DataFrame) -> FirstLevels:
    def weigh(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = _shorten(keys)
        found = []
        for choice, (level, _, _) in enumerate(subtrees(keys, n)):
            found.append((_node(top[level.first], choice), level.log_weighted))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _shorten(keys: np.ndarray) -> np.ndarray:
        """Distinct pairs of depth TOP, named by their context of depth TOP - 1."""
        deep = np.unique(keys >> np.int64(8 * (DEPTH - TOP + 1)) << _8 | keys & 255)
        return deep >> np.int64(16) << _8 | deep & 255

    below = _by_subtree(counts, weigh, "node long, below double").groupBy("node").agg(F.sum("below").alias("below"))
    pair = F.shiftleft(F.shiftright("key", 8 * (DEPTH - TOP + 2)), 8).bitwiseOR(F.col("key").bitwiseAND(F.lit(255)))
    pairs = counts.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).orderBy("pair")
    pairs, below = pairs.toArrow(), below.toArrow()
    columns = [t.column(c).to_numpy() for t, c in ((pairs, 0), (pairs, 1), (below, 0), (below, 1))]
    return FirstLevels(*columns)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed token counts), score
    (by context-tree weighting, of the words with one blank between them and the
    end) and bits_per_byte.

    A null or empty text is its end alone. Repeated rows count as often as they
    occur; rows without an id are scored, not learnt from. ``docs`` is read
    twice in the same partitions, so it must be a stored table or a plan on one
    without a shuffle.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id, held_out(doc_id).alias("held_out"), F.col("text").cast("string"))

    def stored(table: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(spark, purpose)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    terms = stored(_count_terms(texts), "block-terms")
    counts = stored(terms.groupBy("word", "key").agg(F.sum("n").alias("n")), "term-counts")
    words, grams = counts.where("word"), counts.where("not word").select("key", "n")
    if grams.isEmpty():
        return spark.createDataFrame([], SCORES)
    total, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    first = spark.sparkContext.broadcast(_first_levels(grams))
    prices = _by_subtree(grams, lambda keys, n: (keys, first.value.price(keys, n)), "key long, value double")
    share = (F.col("n") + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
    values = prices.select(F.lit(False).alias("word"), "key", "value", F.lit(True).alias("known")).union(
        words.select("word", "key", F.log10(share), F.col("n") > 0)
    )
    answers = terms.select("block", "word", "key").join(values, ["word", "key"])

    def add(texts: pa.Table, known: pa.Table) -> pa.Table:
        tables = {}
        is_word = known.column("word").to_numpy()
        columns = [known.column(c).to_numpy() for c in ("key", "value", "known")]
        for word in (False, True):
            own = [c[is_word == word] for c in columns]
            order = np.argsort(own[0])
            tables[word] = [c[order] for c in own]
        out = []
        rows = zip(*(texts.column(c).to_pylist() for c in ("doc_id", "held_out")), (t.as_py() for t in texts["text"]))
        for part in _slices(rows):
            keys, starts, tokens_, word_starts = _measure([t for *_, t in part])
            grams_, words_ = tables[False], tables[True]
            score = np.add.reduceat(grams_[1][np.searchsorted(grams_[0], keys)], starts)
            at = np.searchsorted(words_[0], tokens_)
            base = np.add.reduceat(words_[1][at], word_starts)
            seen = np.add.reduceat(words_[2][at].astype(np.int64), word_starts)
            n_tokens, n_bytes = np.diff(word_starts, append=len(tokens_)), np.diff(starts, append=len(keys))
            ids, flags, _ = zip(*part)
            columns = [pa.array(ids, pa.int64()), pa.array(flags, pa.bool_())]
            columns += [pa.array(c) for c in (n_tokens, seen, np.full(len(part), total), base, score)]
            columns.append(pa.array(-score / np.log10(2) / n_bytes))
            out.append(pa.Table.from_arrays(columns, [f.split()[0] for f in SCORES.split(", ")]))
        return pa.concat_tables(out)

    blocks = texts.mapInArrow(_number_blocks, "block long, doc_id long, held_out boolean, text string")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, SCORES)


SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "bits_per_byte double"
)


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all stored documents."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
