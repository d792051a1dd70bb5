"""Near words and forms against a comparison of all pairs; all words are made up."""

import random

import pytest

from tenantlab.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    rows = {}
    for w, n in counts.items():
        found = [v for v in counts if near(w, v)]
        form = min(found, key=lambda v: (-counts[v], v), default=None)
        form = form if form and counts[form] >= 10 * n else None
        rows[w] = (form, n, len(found), counts.get(form))
    for w, (form, *rest) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        yield (w, form, root, *rest)


def edited(rng, word, letters):
    at = rng.randrange(len(word) + 1)
    return rng.choice([word[:at] + rng.choice(letters) + word[at + skip :] for skip in (0, 1)] + [word[:at] + word[at + 1 :]])


@pytest.mark.parametrize("limit", [4096, 3])
def test_variants_equal_those_of_all_pairs(spark, limit):
    rng, letters = random.Random(limit), "abcé"
    counts = {}
    for length in (7, 8, 9, 15):
        for _ in range(8):
            word = "".join(rng.choices(letters, k=length))
            for n in (2000, 150, 12, 3, 2, 2):
                counts.setdefault(word, n)
                word = edited(rng, word, letters)
                counts.setdefault("".join(rng.choices(letters, k=3)) + word[3:], 2)
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "abababab": 20, "babababa": 2, "seldomly": 1, "brief": 9}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")], "word string, k int, n string")
    occurrences = table.selectExpr("word", "n", "explode(sequence(1, k)) as k")
    kept = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    expected = list(plain_variants(kept))
    assert sum(r[1] is not None and r[1] != r[2] for r in expected) > 5
    order = lambda r: r[0]
    assert sorted(map(tuple, spelling.spelling_variants(occurrences, limit).collect()), key=order) == sorted(expected, key=order)


def test_runs_of_letters(spark):
    text = "Straßenbahn ÉCOLES2naïvety, short x" + "y" * 50_000 + "_Łukasiewicz"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = [r.word for r in spelling.letter_runs(docs).collect()]
    assert got == ["straßenbahn", "naïvety", "x" + "y" * 50_000, "ukasiewicz"]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
