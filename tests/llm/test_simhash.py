"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

import pytest
import xxhash

from tenantlab.llm import simhash
from tenantlab.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, radius):
    """Smallest reachable key of each key of ``bits`` (key to fingerprint)."""
    root = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= radius and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_groups_of_texts_with_copies_nulls_and_repeated_rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 40, 200]))) for _ in range(60)]
    texts += [texts[i] for i in range(5)] + [t.upper() for t in texts[5:8]] + [t + " end" for t in texts[8:30]]
    texts += [None, "", " \n\t", "x " * 30_000]
    rows = [(i * 3 - 7, t, "extra") for i, t in enumerate(texts)] + [(-7, texts[0], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    groups = plain_groups(bits, 4)
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got) == sorted((i, f"{bits[i]:016x}", groups[i]) for i, _, _ in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_rows_not_ids_are_dropped(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one), (1, other), (2, one), (None, other), (None, "only here and nowhere else"), (None, "only here and nowhere else")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, copies string, digest int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text[:2]) for r in kept.collect()) == [("1", "a0"), ("1", "b0"), ("None", "on")]


@pytest.mark.parametrize("limit", [4096, 5])
def test_every_chain_within_the_radius_is_found_whatever_the_bucket_limit(spark, limit):
    rng = random.Random(limit)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = set(centres)
    for c in centres:
        for _ in range(25):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.choice([2, 4, 5])))
            values.add(c)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [signed(v) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table, 4, limit)).collect()}
    full = (1 << 64) - 1
    assert {v: roots.get(v, v) for v in values} == plain_groups({v: v & full for v in values}, 4)


def test_no_documents_and_no_links(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 1000 for i in range(1000, 1400)}
