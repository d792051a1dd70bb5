"""Token streams: ids, packing and training order against the tokenizer itself."""

import zlib

import numpy as np
import pytest

from tenantlab.llm import packing, tokens, training_order

ODD = ["", None, "it's 'sfoo a''s  x 're  ", "\n\n a", "a \t b c  d'", "don't we'll I've ''ll 'll", " ", "  ", "'"]
ODD += ["x\0y<|endoftext|>z", "<|endoftext|><|endoftext|> 's <|endoftext|", "don't<|endoftext|>'s  ", "12ab!!  c\r\n\r\nd é日本語 ٣ ", "a b  c\x1c d", "word " * 3000, "abc de " * 160_000]


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokens.vocabulary_path())
    return [[*own.encode(t or "", add_special_tokens=False).ids, 0] for t in ODD]


def test_ids_equal_the_tokenizers_own(expected):
    assert [ids.tolist() for ids in tokens.document_ids(tokens.vocabulary_path(), ODD)] == expected


def test_packed_pieces_hold_every_id_once(spark, expected):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)] * 2, "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs, tokens.vocabulary_path(), 1024, 4, with_ids=True).collect()
    spans, fills = {}, {}
    for p in pieces:
        assert p.ids == expected[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        assert p.doc_tokens == len(expected[p.doc_id])
        spans[p.doc_id] = spans.get(p.doc_id, 0) + p.length
        fills.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert spans == {i: 2 * len(ids) for i, ids in enumerate(expected)}
    for parts in fills.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert packing.pack_documents(docs.limit(0), tokens.vocabulary_path()).count() == 0


def test_little_padding(spark, mid_root):
    pieces = packing.pack_documents_job(spark, mid_root)
    used, sequences = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert 0.95 < used / (1024 * sequences) <= 1


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 65_537])
def test_permutation_reaches_every_slot_once(n):
    slots = training_order.permute(np.arange(n), n, "key")
    assert sorted(slots.tolist()) == list(range(n))


def test_shards_read_back_in_slot_order(spark, tmp_path, expected):
    docs = [(i - 3, t) for i, t in enumerate(ODD[:-1])] + [(None, "no id"), (-(1 << 62), "small id")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    path = f"{tmp_path}/shards"
    docs = spark.read.parquet(f"{tmp_path}/docs")
    total = training_order.write_training_order(docs, path, tokens.vocabulary_path(), "k", 64, 10)
    rows = training_order.read_training_order(spark, path, 64).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    stored = [r for r in rows if r.doc_id is not None and r.doc_id > -9]
    for r in stored:
        assert r.ids == expected[r.doc_id + 3][r.start : r.start + r.length]
    assert sum(r.length for r in stored) == sum(map(len, expected[:-1]))
    assert sorted(str(r.doc_id) for r in rows if r not in stored) == [str(-(1 << 62)), "None"]
    shards = sorted(p for p in (tmp_path / "shards").iterdir() if p.name.startswith("part-"))
    size = training_order.stride(64)
    in_files = [int.from_bytes(s[i : i + 8], "little") for p in shards for s in [p.read_bytes()] for i in range(0, len(s), size)]
    assert in_files == list(range(total))
    assert [p.stat().st_size // size for p in shards][:-1] == [10] * (len(shards) - 1)
    none = spark.read.parquet(f"{tmp_path}/docs").where("doc_id = 1000")
    training_order.write_training_order(none, f"{tmp_path}/empty", tokens.vocabulary_path(), "k")
    assert training_order.read_training_order(spark, f"{tmp_path}/empty", 64).count() == 0
    assert training_order.write_training_order(docs.limit(0), f"{tmp_path}/none", tokens.vocabulary_path(), "k") == 0
