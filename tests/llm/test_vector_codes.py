"""Vector codes against Lloyd's algorithm in plain loops."""

import hashlib
import math
import random

import pytest

from tenantlab.llm import vector_codes


def plain_codes(rows):
    """Codes, errors and codebooks of (vec_id, vector) rows, all comparisons written out."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // 8
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(8)]
    parts = [(i, cut(v)) for i, v in kept]
    books = [[v[p] for _, v in parts[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda k: (far(x, book[k]), k))
    for _ in range(6):
        for p in range(8):
            own = {}
            for _, v in parts:
                own.setdefault(nearest(v[p], books[p]), []).append(v[p])
            books[p] = [
                tuple(sum(x) // len(own[k]) for x in zip(*own[k])) if k in own else e for k, e in enumerate(books[p])
            ]
    codes = []
    for i, v in parts:
        entries = [nearest(v[p], books[p]) for p in range(8)]
        codes.append((i, bytes(entries).hex(), sum(far(v[p], books[p][e]) for p, e in enumerate(entries))))
    return codes, [x for book in books for e in book for x in e]


@pytest.mark.parametrize("width, spread, rows", [(16, 0.01, 700), (8, 0.3, 300), (24, 0.0, 90), (8, 0.1, 5)])
def test_codes_equal_those_of_plain_loops(spark, monkeypatch, width, spread, rows):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", 256)
    monkeypatch.setattr(vector_codes, "LEAF_VECTORS", 4)
    rng = random.Random(width + rows)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(20)]
    good = [(3 * i - 50, [x + rng.gauss(0, spread) for x in rng.choice(centres)]) for i in range(rows)]
    good.append(good[0])
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [None] * width, [0.5] * (width - 1) + [nan], [inf] * width, [0.5] * (width + 8)]
    table = [(i, v, "a" if i % 3 else None, 1) for i, v in good] + [(-1000 + i, v, "b", 1) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label string, code int").repartition(3)
    codes, books = vector_codes.encode_vectors(frame)
    expected, flat = plain_codes(good)
    assert books.ravel().tolist() == flat
    assert sorted(tuple(r) for r in codes.select("vec_id", "code", "error").collect()) == sorted(expected)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.encode_vectors(table)
    assert codes.count() == 0 and books.size == 0


def test_stored_embeddings_with_missing_values(spark, odd_root):
    stored = spark.read.parquet(f"{odd_root}/embeddings.parquet").collect()
    good = [r for r in stored if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, flat = plain_codes([(r.vec_id, r.embedding) for r in good])
    labels = {r.vec_id: r.label for r in good}
    by_label = {}
    for i, _, error in expected:
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(map(str, flat)).encode()).hexdigest()
    got = [tuple(r) for r in vector_codes.encode_vectors_job(spark, odd_root).collect()]
    assert sorted(got) == sorted((i, c, e, by_label[labels[i]], digest) for i, c, e in expected)
