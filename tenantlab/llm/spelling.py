"""Spelling variants: rare words next to the common word they differ from in one letter.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. Near words are found without comparing all pairs. A word is cut into two
disjoint chunks, and one edit leaves at least one of them whole; the other word then
holds that chunk at the same place or shifted by one, as the edit adds or removes a
letter before it. So one side offers its two chunks, the other its grams at those
places, and equal ones meet in a join.

Chunks such as "tion" stand in very many words. Where too many would meet, the chunk
is extended by half of the letters that are still free, in two ways, since one edit
leaves one of these halves whole as well. That repeats until few words meet or a
single letter is free, when almost all that meet are near indeed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlab.llm.equal_texts import lower_ascii
from tenantlab.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 7
LEAST_COUNT = 2
# How many times as frequent as a variant its form has to be.
DOMINANCE = 10
# Chunks times grams that may meet at one key before the key is extended.
MEETING_LIMIT = 4096


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, f"spelling/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and ``word`` for each longest run of letters in the texts of ``docs``.

    Runs under ``shortest`` letters are left out; A-Z are lower-cased. A null text
    has no runs.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _sides(words: DataFrame) -> DataFrame:
    """Each word as the one that offers chunks and as the one that offers grams.

    ``size`` is the length of the word whose chunks are looked for, ``low`` to
    ``high`` its letters left free by the chunk, counted from 0.
    """
    length = F.length("word")
    halves = lambda size: F.array(
        F.struct(F.lit(0).alias("low"), F.floor(size / 2).cast("int").alias("high")),
        F.struct(F.floor(size / 2).cast("int").alias("low"), size.alias("high")),
    )
    chunks = words.select("word", "n", F.lit(True).alias("chunk"), length.alias("size"))
    grams = words.select("word", "n", F.lit(False).alias("chunk"), F.explode(F.array(length - 1, length, length + 1)).alias("size"))
    return chunks.union(grams).select("*", F.inline(halves(F.col("size"))))


def _key() -> Column:
    """A hash of the letters outside the free ones; equal hashes are verified later."""
    after = F.col("high") + F.length("word") - F.col("size")
    return F.xxhash64(
        F.substring("word", F.lit(1), F.col("low")),
        F.substring("word", after + 1, F.length("word")),
        "size",
        "low",
        "high",
    )


def near_words(words: DataFrame, meeting_limit: int = MEETING_LIMIT) -> DataFrame:
    """All ordered pairs of near words among the distinct ``words`` (word, n).

    Returns word, near and near_n, the count ``n`` of the near word.
    """
    pairs, sides = [], _sides(words)
    while not pairs or not sides.isEmpty():
        sides = sides.withColumn("key", _key())
        meeting = F.sum(F.col("chunk").cast("long")) * F.sum((~F.col("chunk")).cast("long"))
        crowded = sides.groupBy("key").agg(meeting.alias("meeting"), F.max(F.col("high") - F.col("low")).alias("free"))
        crowded = _stored(crowded.where((F.col("meeting") > meeting_limit) & (F.col("free") > 1)).select("key"), "keys")
        few = sides.join(crowded, "key", "left_anti")
        chunks, grams = few.where("chunk").select("key", "word"), few.where("not chunk")
        met = chunks.join(grams.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
        # The distance of two words is -1 when it is over the limit of 1.
        pairs.append(_stored(met.where(F.levenshtein("word", "near", 1) == 1), "pairs"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        freed = F.array(
            F.struct(F.col("low").alias("low"), middle.alias("high")),
            F.struct(middle.alias("low"), F.col("high").alias("high")),
        )
        many = sides.join(crowded, "key", "left_semi")
        sides = _stored(many.select("word", "n", "chunk", "size", F.inline(freed)), "sides")
    # A pair can meet at several keys.
    return reduce(DataFrame.union, pairs).select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow the forms of ``forms`` (word, form) to the last one.

    A form is at least DOMINANCE times as frequent as its variant, so there are no
    circles. Each step doubles the distance covered.
    """
    links = _stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        moved = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        links = _stored(moved, "roots")


def spelling_variants(occurrences: DataFrame, meeting_limit: int = MEETING_LIMIT) -> DataFrame:
    """Group the words of ``occurrences`` (one row for each time a word occurs).

    Words are those of at least SHORTEST letters that occur LEAST_COUNT times or
    more. Returns for each: word; form, its most frequent near word (of several
    the first in code-point order) if that occurs DOMINANCE times as often, else
    null; root, the end of the chain of forms, or the word itself; n, its
    occurrences; n_near, the number of its near words; form_n, the form's
    occurrences. Null words are ignored and no words give no rows.
    """
    counted = occurrences.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
    words = _stored(counted.where(F.col("n") >= LEAST_COUNT), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words, meeting_limit).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    told = _stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(dominant, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(dominant, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    return told.join(_roots(told.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
