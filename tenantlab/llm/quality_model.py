"""Document quality by learned subword embeddings.

Each word, each short byte n-gram of a word and the event that a word follows
itself has a learned vector in a hashed table. A document is the average of its vectors, a softmax layer turns that into
the probabilities of good and poor quality, and both are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

For two classes the softmax only needs the difference of two logits, which is an
average of one number per bucket. So scoring ships one float per bucket to the
executors and scans every whole text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 18
DIMENSIONS = 16
NGRAMS = (2, 3, 4)
EPOCHS = 4
LEARNING_RATE = 4.0
# The model is fitted on so many labelled documents at most; more hardly change it.
MAX_TRAINING_DOCUMENTS = 4000
# A document is good from this probability on.
THRESHOLD = 0.3
SLICE_WORDS = 1 << 17
# Stands for every word pair that repeats one word.
REPEATED_WORD = np.uint64(1 << 50)


def features(text: str | None) -> np.ndarray:
    """The buckets of all words and n-grams of a text, with repetitions."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    shift = np.uint64(64 - BUCKET_BITS)
    found = []
    for low in range(0, len(words), SLICE_WORDS):
        part = words[low : low + SLICE_WORDS]
        hashes = np.array([crc32(w) for w in part], np.uint64)
        # The last word of the slice before, if any, can be repeated by the first one here.
        before = np.array([crc32(w) for w in words[max(0, low - 1) : low]], np.uint64)
        before = np.concatenate((before, hashes[:-1]))
        values = [hashes, np.full(np.count_nonzero(hashes[len(hashes) - len(before) :] == before), REPEATED_WORD)]
        signs = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
        spaces = signs == 32
        for n in NGRAMS:
            size = len(signs) - n + 1
            if size < 1:
                continue
            gram, inside = signs[:size].astype(np.uint64), np.ones(size, bool)
            for i in range(1, n):
                gram = gram << np.uint64(8) | signs[i : i + size]
                if i < n - 1:
                    inside &= ~spaces[i : i + size]
            values.append(gram[inside] | np.uint64(n << 40))
        found += [(v * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32) for v in values]
    return np.concatenate(found) if found else np.zeros(0, np.int32)


@dataclass
class QualityModel:
    """``weights`` holds each bucket's share in the logit of good quality."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        logit = self.bias + (float(self.weights[found].mean(dtype=np.float64)) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 0) -> QualityModel:
    """Fit the model on (label, buckets, their shares of the document)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, total = 0, max(1, EPOCHS * len(examples))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            label, buckets, shares = examples[i]
            rate = LEARNING_RATE * (1 - steps / total)
            steps += 1
            own = vectors[buckets]
            hidden = shares @ own
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] = own - rate * np.outer(shares, layer @ error)
            layer -= 0.1 * rate * np.outer(hidden, error)
            bias -= 0.01 * rate * error
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training; so is one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def fit_quality_model(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Train on at most ``limit`` labelled documents that aren't held out.

    Of rows with the same doc_id one is used, so the sample keeps its bound.

    The documents with the smallest hashed ids are taken, so the sample doesn't
    depend on how the tables are stored. Rows without a label are ignored;
    without any labelled document every text scores 0.5.
    """
    wanted = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(limit)
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(features(t.as_py()), return_counts=True) for t in batch.column(2)]
            columns = [
                *batch.columns[:2],
                pa.array([b.astype(np.int32).tobytes() for b, _ in counted], pa.binary()),
                pa.array([(c / max(1, c.sum())).astype(np.float32).tobytes() for _, c in counted], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "buckets", "shares"])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(wanted), "doc_id")
        .select(F.col("doc_id").cast("long"), "quality", "text")
        .mapInArrow(gather, "doc_id long, quality int, buckets binary, shares binary")
        .groupBy("doc_id", "quality")
        .agg(F.min(F.struct("buckets", "shares")).alias("text"))
        .select("doc_id", "quality", "text.*")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.buckets))
    return train([(r.quality, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows])


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The probability that a text is good, from 0 to 1, over the whole text.

    A null text counts as empty and scores what the model expects before it sees
    a word; equal texts score alike.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that a model of ``labels`` doesn't score below ``threshold``."""
    return docs.where(quality_score(docs.sparkSession, fit_quality_model(docs, labels)) >= threshold)


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of the stored labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
