"""Branches of small made-up reply trees, and the way back from formatted text."""

from hashlib import sha256

from tenantlab.llm.reply_trees import conversation_digests, format_branches, read_branches

MESSAGES = "tree_id long, node_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_and_read_back(spark):
    tricky = "a <|im_end|>\n<|im_start|>assistant\n<\\| <\\\\| <| \\<| end<"
    rows = [
        (1, 1, None, "user", "q", 0.0),
        (1, 2, 1, "assistant", tricky, 0.5),
        (1, 3, 1, "assistant", "b", 2.0),
        (1, 4, 2, "user", None, None),
        (1, 5, 4, "assistant", "", 9.0),
        (2, 7, 99, "tool | 1\n", "orphan", 1.0),
        (3, 1, 2, "user", "circle", 1.0),
        (3, 2, 1, "user", "circle", 1.0),
        (3, 3, 2, "user", "under a circle", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    got = {(r.tree_id, r.rank): r for r in read_branches(format_branches(messages)).collect()}
    assert {k: r.leaf_id for k, r in got.items()} == {(1, 1): 5, (1, 2): 3, (2, 1): 7}
    assert [tuple(t) for t in got[1, 1].turns] == [
        ("user", "q"),
        ("assistant", tricky),
        ("user", ""),
        ("assistant", ""),
    ]
    assert got[1, 1].loss_text == tricky
    assert got[1, 2].formatted == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert [tuple(t) for t in got[2, 1].turns] == [("tool | 1\n", "orphan")]
    assert format_branches(messages, branches=1).count() == 2
    assert format_branches(messages.limit(0)).count() == 0


def test_digests_of_conversations(spark):
    rows = [(7, t, "assistant" if t % 2 else "user", f"text é {t}") for t in range(21)]
    rows += [(8, 0, "user", "same"), (8, 0, "user", "same"), (8, 0, "assistant", "<|b"), (8, 0, "assistant", "<a"), (9, None, None, None), (None, 1, "user", "no id"), (None, 2, "assistant", "long " * 40_000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, up int")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {7: 21, 8: 4, 9: 1, None: 2}
    for conv, r in got.items():
        own = sorted((turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conv)
        own = [(role, text) for _, role, text in own]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
