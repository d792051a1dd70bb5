"""Word lists and repetition counts of texts as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


def words_of(text: Column) -> Column:
    """The runs of other signs than blanks; none for a null text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x09-\\x0D\\x20]+")).otherwise(
        F.array().cast("array<string>")
    )


def window_hashes(hashes: Column, width: int) -> Column:
    """One hash for each window of ``width`` neighbouring word hashes."""
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])
    return F.when(F.size(hashes) >= width, F.transform(F.sequence(F.lit(0), F.size(hashes) - width), window)).otherwise(
        F.array().cast("array<bigint>")
    )


def with_word_stats(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    word_chars counts the code points of words; n_dup_lines the lines with a
    word that equal an earlier line; n_repeat_words the words inside windows of
    five words that the text holds twice or more, the first time included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    covered = F.aggregate(
        "_places",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("n"), at.alias("last")
        ),
        lambda seen: seen["n"],
    )
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = F.filter(
        "_sorted",
        lambda x, i: same(x, F.get("_sorted", i + 1)) | same(x, F.get("_sorted", i - 1)),
    )
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        docs.withColumn("_words", words_of(text))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
            }
        )
        .withColumn("_windows", window_hashes(F.col("_hashes"), WINDOW_WORDS))
        # Only texts that do hold a window twice pay for finding its places.
        .withColumn(
            "_sorted",
            F.when(
                has_repeats,
                F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn("_places", F.array_sort(F.transform(repeated, lambda x: x["at"])))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_places")
    )
