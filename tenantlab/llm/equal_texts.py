"""Groups of equal texts by radix partitioning, from the first byte on.

All texts are split by their first bytes, each group by the bytes that follow,
and so on. A group that is down to one text is settled, and so is one whose texts
have ended: they agreed in every byte, so no digest has to stand for them. Every
run of bytes is WIDENING times as long as the one before, which keeps the number
of steps small for long texts, while most texts leave after the first short one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir

FIRST_BYTES = 128
WIDENING = 8
# Numbers of 64 bits in the table that tells which texts can't have a copy.
SIEVE_WORDS = 1 << 18

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, f"equal-texts/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _without_lone_texts(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with a null ``rest`` where no other text can have the same bytes so far.

    Such texts needn't be shuffled. A bit for each hash of the shared bytes tells
    them apart; a bit set by chance costs time only. The bits are at most
    SIEVE_WORDS rows, whatever the number of texts.
    """
    place = F.xxhash64("part", "digit")
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(SIEVE_WORDS)), F.expr("shiftleft(1L, cast(xxhash64(part, digit) & 63 as int))")
    sieve = shared.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    maybe = F.col("bits").bitwiseAND(bit) != 0
    return rows.withColumn("word", word).join(F.broadcast(sieve), "word", "left").withColumn("rest", F.when(maybe, F.col("rest")))


def _split(rows: DataFrame, width: int, row_number: Column) -> DataFrame:
    """Split the groups of ``rows`` (row, own, part, rest) by the next ``width`` bytes.

    ``part`` becomes the number of the new group, or null for a text that is alone
    in it; ``rest`` what is left to compare, or null where nothing is.

    Counting combines copies before the shuffle, so a group of any size arrives as
    a few rows. The groups then go back to their texts by a join, which Spark turns
    into a broadcast where they are few and splits where one of them is large.
    """
    rows = rows.withColumn("digit", F.substring("rest", 1, width))
    shared = rows.groupBy("part", "digit").count().where("count > 1")
    shared = _stored(shared.select("part", "digit", F.monotonically_increasing_id().alias("next")), "groups")
    rows = _without_lone_texts(rows, shared)
    goes_on = F.col("next").isNotNull() & (F.octet_length("digit") == width)
    return _stored(
        rows.join(shared, ["part", "digit"], "left").select(
            row_number.alias("row"),
            "own",
            F.col("next").alias("part"),
            F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        ),
        "texts",
    )


def equal_texts(docs: DataFrame) -> DataFrame:
    """Find the rows of ``docs`` (doc_id, text, ...) with equal texts.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest doc_id stays; a null
    doc_id is the smallest, and of repeated rows exactly one stays.

    Returns one row per row of ``docs``: its columns without text, then keep_id
    (doc_id of the row that stays), group_size and kept. Columns of ``docs`` with
    these three names are left out. An empty table gives no rows.
    """
    found = ("keep_id", "group_size", "kept")
    own = [c for c in docs.columns if c.lower() not in ("text", *found)]
    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"),
        F.lit(0).cast("long").alias("part"),
        text.cast("binary").alias("rest"),
    )
    levels, width, number = [], FIRST_BYTES, F.monotonically_increasing_id()
    while not levels or not rows.isEmpty():
        split = _split(rows, width, number)
        levels.append(split.where("rest is null").drop("rest").withColumn("level", F.lit(len(levels))))
        rows, width, number = split.where("rest is not null"), width * WIDENING, F.col("row")
    settled = reduce(DataFrame.union, levels)
    members = settled.where("part is not null")
    groups = members.groupBy("level", "part").agg(
        F.max(F.struct("own.doc_id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    doc_id = F.col("own.doc_id")
    alone = settled.where("part is null").select(
        "own.*", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return alone.union(
        members.join(groups, ["level", "part"]).select(
            "own.*", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept")
        )
    )


def equal_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the equal texts among all documents, with a digest of each for other tools."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    text = lower_ascii(F.coalesce("text", F.lit("")))
    found = equal_texts(docs.withColumn("text_sha256", F.sha2(text.cast("binary"), 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
