"""The whole pipeline on a small made-up corpus with missing, repeated and clashing ids."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_removes_its_own_kind_of_row(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "ba ce di fo gu".split() for b in "ra te si no".split() for c in "lim pon tas".split()]
    prose = lambda n=80: " ".join(rng.choices(words, k=n)) + "."
    question = "which of the seven old bridges over the long river was closed to all carts after the great spring flood"
    good = [(i, prose()) for i in range(300)]
    poor = [(1000 + i, " ".join(rng.choices(["buy$$", "now##", "win||"], k=60))) for i in range(150)]
    kept = [(5000, prose()), (5000, prose()), (None, prose()), (5001, prose())]
    gone = [(5002, kept[0][1]), (None, kept[3][1]), (5001, kept[3][1]), (None, f"{prose(20)} {question} {prose(20)}")]
    gone += [(None, "too short"), (5003, None), (5004, "")]
    rows = [(i, t, "en", "made up", 0, "clash") for i, t in good + poor + kept + gone]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, copies string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in poor]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    left = sorted(r.text for r in table.where("doc_id is null or doc_id >= 1000").collect())
    assert left == sorted(t for _, t in kept)
    assert table.where("doc_id < 1000").count() >= 280
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ends = packed.where("start + length = doc_tokens").groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in ends.where("doc_id is null or doc_id >= 1000").collect()} == {5000: 2, None: 1, 5001: 1}
