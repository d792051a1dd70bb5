"""Scores of small texts against a plain recursion over all contexts."""

import math
from collections import Counter
from zlib import crc32

import pytest

from tenantlab.llm import context_trees as ct


def plain_scores(texts, training):
    """log10 probability of each text: nodes are (context, bits so far), one at a time."""

    def steps(text):
        data = b" ".join(ct.tokens(text)[:-1]) + b"\n"
        padded = b"\n" * ct.DEPTH + data
        for i, byte in enumerate(data, ct.DEPTH):
            bits = f"{byte:08b}"
            for k in range(8):
                yield [(padded[i - d : i], bits[:k]) for d in range(ct.DEPTH + 1)], int(bits[k])

    counts = Counter()
    for text in training:
        for path, bit in steps(text):
            counts.update((node, bit) for node in path)
    nodes = {node for node, _ in counts}
    children = {}
    for context, bits in nodes:
        if context:
            children.setdefault((context[1:], bits), []).append((context, bits))
    pair = lambda node: (counts[node, 0], counts[node, 1])

    def estimate(node):
        a, b = pair(node)
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weighted, own_weight = {}, {}
    for node in sorted(nodes, key=lambda n: -len(n[0])):
        own = estimate(node)
        if len(node[0]) == ct.DEPTH:
            weighted[node], own_weight[node] = own, 1.0
        else:
            below = sum(weighted[child] for child in children[node])
            weighted[node] = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
            own_weight[node] = math.exp(own - math.log(2) - weighted[node])

    def predict(path, bit):
        node = path[0]
        a, b = pair(node)
        own = ((b if bit else a) + 0.5) / (a + b + 1)
        if len(path) == 1 or path[1] not in nodes:
            return own
        return own_weight[node] * own + (1 - own_weight[node]) * predict(path[1:], bit)

    known = lambda path: path if path[0] in nodes else None
    return [sum(math.log10(predict(p, bit) if known(p) else 0.5) for p, bit in steps(t)) for t in texts]


@pytest.fixture(scope="module")
def texts():
    base = ["the cat sat on the mat", "The  cat\tate", "", None, "a rat sat on a cat " * 30, "zebra é 日本", "the cat sat"]
    return [(i, t) for i, t in enumerate(base * 3)] + [(4, base[4]), (None, "never seen words")]


def test_scores_and_counts(spark, texts):
    table = spark.createDataFrame([(*t, 1.0) for t in texts], "doc_id long, text string, score double")
    got = ct.score_texts(table).collect()
    learns = lambda i: i is not None and crc32(str(i).encode()) % 10 != 0
    training = [t for i, t in texts if learns(i)]
    counts = Counter(w for t in training for w in ct.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    wanted = []
    for (i, text), score in zip(texts, plain_scores([t for _, t in texts], training)):
        words = ct.tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        known = sum(counts[w] > 0 for w in words)
        wanted.append((str(i), not learns(i), len(words), known, total, round(base, 6), round(score, 6)))
    found = [
        (str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
        for r in got
    ]
    assert sorted(found) == sorted(wanted)
    assert ct.score_texts(table.limit(0)).count() == 0
