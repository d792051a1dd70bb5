"""Near texts against the edit distance of all pairs; the texts are made up."""

from __future__ import annotations

import contextlib
import io
import itertools
import random

import pytest

from tenantlab.operators.near_text import near_pairs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


@pytest.mark.parametrize("short_chars", [40, 6])
def test_near_pairs_equal_those_of_all_pairs(spark, short_chars):
    rng = random.Random(short_chars)
    texts = {"", "a", "ab", "Ørsted", "orsted"}
    for _ in range(25):
        text = "".join(rng.choices("abc é", k=rng.choice([3, 5, 7, 9, 14, 40, 44])))
        texts.add(text)
        for _ in range(4):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "ab"]) + text[at + rng.randrange(2) :]
            texts.add(text)
    frame = spark.createDataFrame([(t,) for t in [*texts, None, "ab"]], "text string")
    pairs = ((*sorted(p), distance(*p)) for p in itertools.combinations(texts, 2))
    assert sorted(map(tuple, near_pairs(frame, short_chars).collect())) == sorted(p for p in pairs if p[2] <= 2)


def test_variants_are_never_broadcast(spark, tmp_path):
    """Variants outgrow the stored table by far, whose size the plan goes by."""
    spark.createDataFrame([("Made-up Ltd",), ("Made-up Inc",)], "text string").write.parquet(f"{tmp_path}/names")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        near_pairs(spark.read.parquet(f"{tmp_path}/names")).explain()
    assert "SortMergeJoin" in out.getvalue() and "BroadcastHashJoin" not in out.getvalue()
