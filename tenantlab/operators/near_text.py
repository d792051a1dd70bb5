"""Pairs of texts that are at most two edits apart, without comparing all pairs.

An edit inserts, deletes or replaces one character. Two short texts within two edits
have a variant in common: what is left of each after deleting at most two characters.
The variants grow with the square of the length, so long texts meet in another way.
One is cut into three chunks, of which two edits leave at least one whole, and the
other holds that chunk at the same place or shifted by up to two characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Longer texts are matched by chunks of at least a third of this length.
SHORT_CHARS = 40
# A text of average length has hundreds of variants, so a task takes few texts.
TEXTS_PER_TASK = 2_000


def _variants(texts: DataFrame) -> DataFrame:
    """``text`` and the hash of each rest after deleting no, one or two characters."""
    i, j = F.col("i"), F.col("j")
    rest = F.concat(
        F.substring("text", F.lit(1), i - 1),
        F.substring("text", i + 1, j - i - 1),
        F.substring("text", j + 1, F.length("text")),
    )
    length = F.length("text")
    return (
        texts.select("text", F.explode(F.sequence(F.lit(0), length)).alias("i"))
        .select("text", "i", F.explode(F.sequence(i, length)).alias("j"))
        .where((j > i) | (i == 0))
        .select("text", F.xxhash64(rest).alias("key"))
        .distinct()
    )


def _chunk_key(text: Column, size: Column, chunk: Column, shift: Column) -> Column:
    """The hash of the part of ``text`` where a text of ``size`` characters has that chunk."""
    start, end = F.floor(size * chunk / 3).cast("int"), F.floor(size * (chunk + 1) / 3).cast("int")
    return F.xxhash64(F.substring(text, start + shift + 1, end - start), size, chunk)


def _candidates(texts: DataFrame, short_chars: int) -> DataFrame:
    """Pairs (a, b) that may be near, in either order, some of them repeatedly."""
    length = F.length("text")
    # Lengths just over the limit take part in both ways, so that no pair falls between them.
    variants = _variants(texts.where(length <= short_chars + MAX_EDITS))
    long = texts.where(length > short_chars)
    chunk, shift = F.sequence(F.lit(0), F.lit(2)), F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    chunks = long.select(F.col("text").alias("a"), F.explode(chunk).alias("chunk")).select(
        "a", _chunk_key(F.col("a"), F.length("a"), F.col("chunk"), F.lit(0)).alias("key")
    )
    grams = (
        long.select(F.col("text").alias("b"), F.explode(chunk).alias("chunk"))
        .select("*", F.explode(shift).alias("longer"))
        .select("*", F.explode(shift).alias("shift"))
        .where((F.col("shift") >= 0) | (F.col("chunk") > 0))
        .select("b", _chunk_key(F.col("b"), F.length("b") + F.col("longer"), F.col("chunk"), F.col("shift")).alias("key"))
        .distinct()
    )
    # A text has hundreds of variants, so small tables become large join sides. Spark plans by
    # the size of the table and would send them whole to every executor.
    variants, grams = variants.hint("merge"), grams.hint("merge")
    short = variants.withColumnRenamed("text", "a").join(variants.withColumnRenamed("text", "b"), "key").where("a < b")
    return short.select("a", "b").union(chunks.join(grams, "key").where("a != b").select("a", "b"))


def near_pairs(texts: DataFrame, short_chars: int = SHORT_CHARS) -> DataFrame:
    """All pairs of different texts among ``texts`` (text) within MAX_EDITS edits.

    Returns text_a, text_b (the first in code-point order is text_a) and edits.
    Repeated texts count once, null ones are ignored, and an empty text is a text.
    """
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    texts = texts.repartition(texts.count() // TEXTS_PER_TASK + 1, "text")
    edits = F.levenshtein("a", "b", MAX_EDITS)
    return (
        _candidates(texts, short_chars)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .select(F.col("a").alias("text_a"), F.col("b").alias("text_b"), edits.alias("edits"))
        .where("edits > 0")
    )
