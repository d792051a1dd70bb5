"""Groups of equal texts against a dictionary of whole texts."""

import hashlib

from tenantlab.llm import equal_texts


def test_groups_equal_those_of_whole_texts(spark):
    long = "A long text that goes on. " * 4000
    texts = ["", None, "Same start, other end 1", "Same start, other end 2", "x" * 16, "X" * 16, "x" * 17, "x" * 144]
    texts += ["x" * 144, "x" * 145, "É", "é", "ÉA", "Éa", "a\x00", "a", long, long + "!", long.upper(), " a", "A"]
    rows = [(i * 7 - 20, t, "theirs", i) for i, t in enumerate(texts * 2 + ["x" * 16] * 300)]
    rows += [(None, "a", "theirs", -1), (None, "only here", "theirs", -2), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, part int").repartition(5)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lower(t), []).append(i)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    got = equal_texts.equal_texts(docs)
    assert got.columns == ["doc_id", "part", "keep_id", "group_size", "kept"]
    got = got.collect()
    expected = [(i, p, largest(groups[lower(t)]), len(groups[lower(t)])) for i, t, _, p in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:4] for r in got), key=order) == sorted(expected, key=order)
    stay = [r.doc_id for r in got if r.kept]
    assert sorted(stay, key=str) == sorted((largest(ids) for ids in groups.values()), key=str)


def test_no_documents(spark):
    assert equal_texts.equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, mid_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{mid_root}/documents.parquet").collect()}
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t) for i, t in texts.items()}
    keep = {}
    for i in sorted(lower):
        keep[lower[i]] = i
    for r in equal_texts.equal_texts_job(spark, mid_root).collect():
        assert r.text_sha256 == hashlib.sha256(lower[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.kept) == (keep[lower[r.doc_id]], keep[lower[r.doc_id]] == r.doc_id)
