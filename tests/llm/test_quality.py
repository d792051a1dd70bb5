"""Quality rules against plain counts and exact probabilities, and the learned classifier on held-out texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tenantlab.llm import quality_model, risk_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_up_documents(n):
    """Ordinary texts, and poor ones full of symbols or of one word."""
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "ba ce di fo gu la me ni".split() for b in "ra te si no mu".split()]
    for i in range(n):
        text = rng.choices(words, k=rng.randint(12, 60))
        kind = i % 8
        if kind == 0:
            text = [w + "$$" for w in text]
        elif kind == 1:
            text = [text[0]] * 30
        yield i, " ".join(text), "aa" if i % 3 else None, int(kind > 1)


def test_counts_and_base_rule(spark):
    texts = [None, "", " \n\t\x0b", "a b c d e f g h i", "a b c d e f g h i j", "x y z w v\n" * 4 + "é ü <b> | #"]
    texts += ["one two three four five six one two three four five", "a b c\n\n c \nc\nc", "w " * 20_000]
    rows = [(i, t, None, True) for i, t in enumerate(texts)] + [(5, texts[5], None, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = risk_rules.apply_rules(docs, none).collect()
    assert len(got) == len(rows)
    for r in got:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r.kept == (not r.base_failed)
    assert risk_rules.drop_failures(docs, none).columns == docs.columns
    assert risk_rules.apply_rules(docs.limit(0), none).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300), (1, 300), (5, 2000), (40, 5000), (400, 5000), (3, 3)]
    table = spark.createDataFrame(cases, "k long, n long")
    for r in table.withColumn("p", risk_rules.binomial_tail(F.col("k"), F.col("n"), 0.0125)).collect():
        if r.k >= r.n * 0.0125:
            assert r.p == 1
        else:
            exact = sum(math.comb(r.n, i) * 0.0125**i * 0.9875 ** (r.n - i) for i in range(r.k + 1))
            assert math.isclose(r.p, exact, rel_tol=1e-9)


def test_cutoffs_reject_poor_documents_and_few_good_ones(spark):
    rows = list(made_up_documents(8000))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in risk_rules.apply_rules(docs, labels).where("kept").collect()}
    assert not [i for i, _, _, good in rows if not good and i in kept]
    good = [i for i, _, _, good in rows if good]
    assert sum(i not in kept for i in good) < 0.05 * len(good)


def test_cutoffs_of_small_languages(spark):
    rows = list(made_up_documents(1200))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in risk_rules.apply_rules(docs, labels).where("kept").collect()}
    assert not [i for i, _, _, good in rows if not good and i in kept]


def test_classifier_on_held_out_documents(spark):
    rows = list(made_up_documents(1500)) + [(5000, None, None, 1), (5001, "", None, 1)]
    docs = spark.createDataFrame([(*r[:3], 0.0) for r in rows], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(1, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels, limit=600)
    good = {r[0]: r[3] for r in rows}
    scored = docs.select("doc_id", quality_model.quality_score(spark, model).alias("p"))
    held = [r for r in scored.where(quality_model.held_out(F.col("doc_id"))).collect()]
    assert len(held) > 200 and all(0 <= r.p <= 1 for r in held)
    assert sum((r.p >= 0.3) == bool(good[r.doc_id]) for r in held) > 0.98 * len(held)
    assert quality_model.drop_poor(docs, labels).columns == docs.columns
    untrained = quality_model.fit_quality_model(docs, labels.limit(0))
    assert untrained.score("") == 0.5
