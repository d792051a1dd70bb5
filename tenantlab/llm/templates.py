"""Benchmark questions in a corpus, found even with other numbers and names.

Texts are reduced to templates: numbers, units after numbers and names inside a
sentence become typed placeholders, one for each run of the same type, everything
else lower-case words without punctuation. Windows of template words are hashed and joined with those of the
benchmark. A document that shares enough of an item's windows at one place is
then checked slot by slot: every value that the item puts into a placeholder
must have one counterpart in the document, as it has in a copy (the value
itself) and in a re-parameterised question (a new value each time).

Items with too few windows that say something, such as short questions and rows
of numbers, are found where a document holds all their words in a row. One or two
words have to be a line or a sentence of their own.

The work is in DataFrame functions: one pass over the corpus makes the windows,
a second reads only the documents that have matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.llm.word_stats import window_hashes
from tenantlab.session import new_work_dir

WINDOW_WORDS = 8
# A document must hold so many of an item's telling windows, at one place.
MIN_SHARE = 0.5
# Windows with fewer plain words say too little.
MIN_PLAIN_WORDS = 4
# So many matches are asked for where only some of an item's windows are telling.
MIN_MATCHES = 4
# Matches count together while the words before them differ by up to so many.
MAX_DRIFT = 8
# Shorter items count only where they stand alone.
LEAST_INSIDE_WORDS = 3
# Benchmark windows are broadcast up to this many rows (24 bytes each), else shuffled.
MAX_BROADCAST_WINDOWS = 500_000

# Letters that texts don't use stand for the placeholders, so that each remains one word.
NUMBER, UNIT, NAME = "ǀ", "ǁ", "ǂ"
UNITS = (
    "mm cm dm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs ms kb mb gb tb w kw kwh v a hz khz mhz ghz "
    "meters metres miles feet inches grams kilograms pounds ounces liters litres seconds minutes hours days weeks "
    "months years percent dollars euros cents usd eur gbp degrees"
).split()


def _spaced(text: Column) -> Column:
    """Words of letters and digits with one space between them."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " "))


def _plain(text: Column) -> Column:
    """The words of ``_spaced``."""
    return F.split(_spaced(text), " ")


def _marked(text: Column) -> Column:
    """The words of ``_spaced`` with placeholders, one for one."""
    named = F.regexp_replace(text, "(?<=[\\p{Ll}\\p{N},;] )\\p{Lu}\\p{Ll}+", NAME)
    counted = F.regexp_replace(named, "\\p{N}+", NUMBER)
    measured = F.regexp_replace(counted, f"(?<={NUMBER}[ -]?)(?i:{'|'.join(UNITS)})(?![\\p{{L}}\\p{{N}}])", UNIT)
    return _spaced(measured)


def _template(text: Column) -> Column:
    """The words of ``_marked``, of each run of equal placeholders only one."""
    run = f"(?<!\\S)([{NUMBER}{UNIT}{NAME}])(?: \\1(?!\\S))+"
    return F.split(F.regexp_replace(_marked(text), run, "$1"), " ")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, not for each element that a lambda visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slots(text: Column) -> Column:
    """Each ``word`` of the template with the plain words it stands for (``values``)."""

    def cut(both: Column) -> Column:
        words, marks = both["words"], both["marks"]
        mark = lambda i: F.get(marks, i)
        goes_on = lambda i: mark(i).isin(NUMBER, UNIT, NAME) & mark(i).eqNullSafe(mark(i - 1))
        starts = F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda i: ~goes_on(i))

        def slots(starts: Column) -> Column:
            end = lambda k: F.coalesce(F.get(starts, k + 1), F.size(words))
            slot = lambda i, k: F.struct(mark(i).alias("word"), F.slice(words, i + 1, end(k) - i).alias("values"))
            return F.transform(starts, slot)

        return _let(starts, slots)

    return _let(F.struct(_plain(text).alias("words"), F.split(_marked(text), " ").alias("marks")), cut)


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """One row for each window: key, ``at`` (its first word) and ``hash``."""
    hashes = F.transform(_template(F.col("text")), lambda word: F.xxhash64(word))
    return (
        rows.select(key, hashes.alias("hashes"))
        .select(key, F.posexplode(window_hashes(F.col("hashes"), WINDOW_WORDS)).alias("at", "hash"))
    )


def _placeholders(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(NUMBER, UNIT, NAME)))


def _whole_copies(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item in a row: doc_id, item_id and slots.

    ``items`` has item_id, item_text and slots. Candidates meet by a hash of the
    item's first words, up to a window; None if there are no items.
    """
    spark = docs.sparkSession
    hashes = lambda text: F.transform(_plain(text), lambda word: F.xxhash64(word)).alias("hashes")
    runs = (
        items.select("item_id", "slots", _spaced(F.col("item_text")).alias("run"), hashes(F.col("item_text")))
        .where("run != ''")
        .withColumn("width", F.least(F.size("hashes"), F.lit(WINDOW_WORDS)))
        # Words that a short item doesn't have leave the hash as it is.
        .withColumn("hash", F.xxhash64(*[F.get("hashes", F.lit(i)) for i in range(WINDOW_WORDS)]))
        .drop("hashes")
    )
    path = new_work_dir(spark, "benchmark-runs")
    runs.write.parquet(path)
    runs = spark.read.schema(runs.schema).parquet(path)
    widths = [r.width for r in runs.select("width").distinct().collect()]
    if not widths:
        return None
    starts = F.flatten(F.array(*[window_hashes(F.col("hashes"), width) for width in widths]))
    wanted = runs.select("hash").distinct()
    small = wanted.count() <= MAX_BROADCAST_WINDOWS
    found = (
        docs.select("doc_id", hashes(F.col("text")))
        .select("doc_id", F.explode(F.array_distinct(starts)).alias("hash"))
        .join(F.broadcast(wanted) if small else wanted, "hash")
        .distinct()
    )
    around = lambda words: F.concat(F.lit(" "), words, F.lit(" "))
    alone = F.exists(F.split("text", "[.!?\\n\\r]+"), lambda sentence: _spaced(sentence) == F.col("run"))
    return (
        docs.select("doc_id", "text", around(_spaced(F.col("text"))).alias("words"))
        .join(found, "doc_id")
        .join(runs, "hash")
        .where(F.contains("words", around(F.col("run"))) & ((F.col("width") >= LEAST_INSIDE_WORDS) | alone))
        .select("doc_id", "item_id", "slots")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold an item of ``benchmark`` (item_id, text).

    Returns one row for each pair: doc_id, item_id, share (of the item's windows
    that are telling), slots (values the item puts into placeholders) and changed
    (those that the document replaces). An item with few telling windows, or none,
    is found by all its words in a row, and one of one or two words only where they
    are a line or a sentence of their own. Null texts and texts without words match nothing; repeated rows
    give a pair once; rows without an id are ignored.
    """
    spark = docs.sparkSession
    # Lower-cased too, since a copy in other letters shows no names.
    texts = benchmark.where("item_id is not null").select("item_id", "text")
    last = F.size("item_template") - WINDOW_WORDS
    telling = F.filter(
        F.sequence(F.lit(0), last),
        lambda i: WINDOW_WORDS - _placeholders(F.slice("item_template", i + 1, WINDOW_WORDS)) >= MIN_PLAIN_WORDS,
    )
    items = (
        texts.union(texts.withColumn("text", F.lower("text")))
        .where("text is not null")
        .distinct()
        .select("item_id", F.col("text").alias("item_text"), F.xxhash64("item_id", "text").alias("form"))
        .withColumn("item_slots", _slots(F.col("item_text")))
    )
    path = new_work_dir(spark, "benchmark-items")
    items.write.parquet(path)
    items = (
        spark.read.schema(items.schema)
        .parquet(path)
        .withColumn("item_template", F.col("item_slots.word"))
        .withColumn("telling", F.when(last >= 0, telling).otherwise(F.array().cast("array<int>")))
        .withColumn("item_windows", F.size("telling"))
        .withColumn(
            "needed",
            F.least(
                min_share * F.greatest(last + 1, F.lit(1)),
                F.greatest(min_share * F.col("item_windows"), F.lit(float(MIN_MATCHES))),
            ),
        )
    )
    wanted = (
        _windows(items.withColumnRenamed("item_text", "text"), "form")
        .join(items.select("form", "telling", "needed"), "form")
        .where(F.array_contains("telling", F.col("at")))
        .select("hash", "form", F.col("at").alias("item_at"), "needed")
    )
    path = new_work_dir(spark, "benchmark-windows")
    wanted.write.parquet(path)
    wanted = spark.read.schema(wanted.schema).parquet(path)
    small = wanted.count() <= MAX_BROADCAST_WINDOWS
    path = new_work_dir(spark, "benchmark-matches")
    # Each shift alone, and in two ranges, so that one of them holds any shifts within the drift.
    shift = F.col("at") - F.col("item_at")
    part = F.floor(shift / MAX_DRIFT)
    ranges = [(0, shift), (1, part), (1, part - 1)]
    ranges = F.array(*[F.struct(F.lit(wide).alias("wide"), at.cast("long").alias("at")) for wide, at in ranges])
    places = (
        _windows(docs.where("doc_id is not null"), "doc_id")
        .join(F.broadcast(wanted) if small else wanted, "hash")
        .select(
            *["doc_id", "form", "needed"],
            F.struct("item_at", shift.alias("shift")).alias("match"),
            F.explode(ranges).alias("range"),
        )
        .groupBy("doc_id", "form", "needed", "range")
        .agg(F.collect_set("match").alias("matches"))
        .withColumn("matched", F.size(F.array_distinct("matches.item_at")))
        .where("matched >= needed")
        .drop("needed", "range")
    )
    places.write.parquet(path)
    places = spark.read.schema(places.schema).parquet(path)

    # A slot of the item lies in the document where the match around it says, or the nearest one.
    away = lambda m, i: F.abs(2 * (m["item_at"] - i) + WINDOW_WORDS - 1)
    nearest = lambda i: F.array_min(F.transform("matches", lambda m: F.struct(away(m, i), m["shift"].alias("shift"))))
    place = lambda i: i + nearest(i)["shift"]
    filled = lambda slots: F.filter(
        F.transform(
            F.filter(
                F.transform("item_slots", lambda s, i: F.struct(s.alias("item"), i.alias("i"))),
                lambda s: s["item"]["word"].isin(NUMBER, UNIT, NAME),
            ),
            lambda s: F.struct(s["item"].alias("item"), s["i"].alias("i"), F.get(slots, place(s["i"])).alias("own")),
        ),
        lambda s: s["item"]["word"] == s["own"]["word"],
    )

    def inside(s: Column) -> Column:
        """The values at the item's ends without those of the text around it."""
        own, size = s["own"]["values"], F.size(s["item"]["values"])
        return (
            F.when(s["i"] == 0, F.slice(own, F.greatest(F.size(own) - size, F.lit(0)) + 1, size))
            .when(s["i"] == F.size("item_slots") - 1, F.slice(own, F.lit(1), size))
            .otherwise(own)
        )

    def pairs(value) -> Column:
        pair = lambda s: F.struct(s["item"]["values"].alias("item_value"), value(s).alias("value"))
        return F.array_distinct(F.transform("filled", pair))

    found = (
        docs.select("doc_id", "text")
        .join(places.join(items, "form"), "doc_id")
        .withColumn("filled", _let(_slots(F.col("text")), filled))
        .withColumn("pairs", F.explode(F.array(pairs(inside), pairs(lambda s: s["own"]["values"]))))
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_value"))))
        .select(
            "doc_id",
            "item_id",
            (F.col("matched") / F.col("item_windows")).alias("share"),
            F.size("pairs").alias("slots"),
            F.size(F.filter("pairs", lambda p: p["item_value"] != p["value"])).alias("changed"),
        )
    )
    # The first word may be a name in one text only, which costs a window.
    few = items.where(F.col("item_windows") - 1 < F.col("needed"))
    values = F.filter("item_slots", lambda s: s["word"].isin(NUMBER, UNIT, NAME))["values"]
    copies = _whole_copies(
        docs.where("doc_id is not null"), few.withColumn("slots", F.size(F.array_distinct(values)))
    )
    if copies is not None:
        whole = copies.select("doc_id", "item_id", F.lit(1.0).alias("share"), "slots", F.lit(0).alias("changed"))
        found = found.union(whole)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("slots").alias("slots"), F.min("changed").alias("changed")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    Rows are told apart by their texts, so missing and repeated ids don't matter.
    """
    leaks = find_leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    return docs.join(leaks.select(F.col("doc_id").alias("_leak")).distinct(), F.xxhash64(docs["text"]) == F.col("_leak"), "anti")


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the stored benchmark in all documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
