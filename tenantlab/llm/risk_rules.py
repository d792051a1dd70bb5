"""Quality rules whose cutoffs carry a guarantee against false rejection.

Each rule rejects a document when a measure (symbols, repeated words, repeated
lines, capitals) exceeds a cutoff. Labelled good documents decide how strict the
cutoffs may be, for each stratum:

1. one half of them proposes sets of cutoffs, one for each measure, at quantiles;
2. the other half tests each set: how many good documents would it reject?
3. a set passes when so few rejections are too unlikely under a true rate of
   ``max_false_rejection``, by the exact binomial distribution, at a level that
   is divided by the number of tests;
4. the strictest set that passes is taken; where none does, the rules are off.

Documents that the base rule rejects (too short or too repetitive) take no part.
So with probability ``1 - error`` the rules together reject no more than that
share of the other good documents of any stratum. All work is in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.llm.word_stats import with_word_stats
from tenantlab.session import new_work_dir

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Of the good documents of a stratum all rules together may reject so many.
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05
# Proposed cutoffs leave these shares of good documents above them.
TAILS = (0.002, 0.001, 0.0)

MEASURES = ("symbols", "repeated_words", "repeated_lines", "capitals")


def _values() -> dict[str, Column]:
    """The value of each measure, from a document's counts."""
    letters, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    counts = (("n_symbols", letters), ("n_repeat_words", words), ("n_dup_lines", words), ("n_capitals", letters))
    return {measure: F.col(count) / of for measure, (count, of) in zip(MEASURES, counts)}


def _base_failed() -> Column:
    """Whether a document is too short or has too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n draws of probability p; 1 where k >= n * p.

    The terms are summed in logarithms, each from the one before.
    """
    first = n * F.log1p(F.lit(-p))
    odds = F.log(F.lit(p / (1 - p)))

    def add(seen: Column, i: Column) -> Column:
        term = seen["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(seen["total"], term), F.least(seen["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(total)


def fit_cutoffs(
    stats: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR
) -> DataFrame:
    """Cutoffs (stratum, measure, cutoff) from ``stats`` and the good documents of ``labels``.

    Conflicting or repeated labels of a document count once, as good if any is.
    A stratum without enough good documents gets no rows.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    known = stats.where(~_base_failed()).join(good, "doc_id").select(
        "stratum",
        F.struct(*[v.alias(m) for m, v in _values().items()]).alias("values"),
        (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("tests"),
    )
    shares = F.array(*[F.lit(1 - t) for t in TAILS])
    quantiles = [F.percentile_approx(F.col("values")[m], shares, 10_000).alias(m) for m in MEASURES]
    sets = F.array(*[F.struct(*[F.get(m, F.lit(i)).alias(m) for m in MEASURES]) for i in range(len(TAILS))])
    proposed = (
        known.where("not tests")
        .groupBy("stratum")
        .agg(*quantiles)
        .select("stratum", F.array_distinct(sets).alias("cutoffs"))
    )
    # A row for each stratum: stored, so that Spark needn't shuffle the documents by stratum.
    path = new_work_dir(stats.sparkSession, "proposed-cutoffs")
    proposed.write.parquet(path)
    proposed = stats.sparkSession.read.schema(proposed.schema).parquet(path)

    def rejects(cutoffs: Column) -> Column:
        return reduce(or_, [F.col("values")[m] > cutoffs[m] for m in MEASURES])

    # No cutoff of a set is under that of the set before, so the first ``above`` sets reject a document.
    counted = (
        known.where("tests")
        .join(proposed, "stratum")
        .groupBy("stratum", F.size(F.filter("cutoffs", rejects)).alias("above"))
        .agg(F.count("*").alias("documents"), F.first("cutoffs").alias("cutoffs"))
    )
    tested = (
        counted.groupBy("stratum")
        .agg(
            F.sum("documents").alias("n"),
            F.collect_list(F.struct("above", "documents")).alias("bins"),
            F.first("cutoffs").alias("cutoffs"),
        )
        .select("stratum", "n", "bins", F.posexplode("cutoffs").alias("at", "cutoffs"))
        .withColumn(
            "rejected",
            F.aggregate(
                "bins",
                F.lit(0).cast("long"),
                lambda total, b: total + F.when(b["above"] > F.col("at"), b["documents"]).otherwise(0),
            ),
        )
    )
    tests = tested.agg(F.count("*").alias("tests"))
    level = F.lit(error) / F.col("tests")
    chance = binomial_tail(F.col("rejected"), F.col("n"), max_false_rejection)
    named = [F.struct(F.lit(m).alias("measure"), F.col("cutoffs")[m].alias("cutoff")) for m in MEASURES]
    return (
        tested.join(F.broadcast(tests), F.lit(True))
        .where(chance <= level)
        .groupBy("stratum")
        .agg(F.min_by("cutoffs", "at").alias("cutoffs"))
        .select("stratum", F.inline(F.array(*named)))
    )


def apply_rules(docs: DataFrame, labels: DataFrame, with_rows: bool = False) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang) by cutoffs from ``labels``.

    The language is the stratum. Returns doc_id, the counts of
    ``with_word_stats``, base_failed (under ten words, or over a fifth of the
    words in repeated windows), broken (the measures over their cutoffs) and
    kept. A null text has no words and fails; repeated rows are judged alike; a
    null or unknown language is a stratum of its own; without labels only the
    base rule counts. ``with_rows`` adds each row of ``docs`` as a struct ``row``.
    """
    spark = docs.sparkSession
    rows = [F.struct("*").alias("row")] if with_rows else []
    plain = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"), *rows)
    stats = with_word_stats(plain.withColumn("n_capitals", F.regexp_count("text", F.lit("\\p{Lu}")))).drop("text")
    path = new_work_dir(spark, "word-stats")
    stats.withColumn("n_capitals", F.coalesce("n_capitals", F.lit(0))).write.parquet(path)
    stats = spark.read.schema(stats.schema).parquet(path)
    cutoffs = (
        fit_cutoffs(stats, labels)
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    )
    # Stored, so that Spark knows its size and needn't shuffle the documents by language.
    path = new_work_dir(spark, "rule-cutoffs")
    cutoffs.write.parquet(path)
    cutoffs = spark.read.schema(cutoffs.schema).parquet(path)
    broken = F.array_compact(
        F.array(*[F.when(v > F.element_at("cutoffs", m), F.lit(m)) for m, v in _values().items()])
    )
    return (
        stats.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("broken", F.coalesce(broken, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .select(
            *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            *["base_failed", "kept", "broken"],
            *["row"] * with_rows,
        )
    )


def drop_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and every cutoff from ``labels``."""
    return apply_rules(docs, labels, with_rows=True).where("kept").select("row.*")


def apply_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by the stored labels."""
    return apply_rules(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
