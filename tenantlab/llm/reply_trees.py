"""Conversations for chat training from trees of replies.

In a reply tree every message answers one other message, so each way from the
first message to a leaf is a conversation. Iterative self-joins find these ways:
each round doubles how far up a message can see and how much of every way is
known, so a way of n messages takes log2(n) rounds. Branches are ranked by the
mean score of their messages, and the chosen ones become text with a loss mask.

All work is in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` of a text, and one more where there are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take back ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turn_links(conversations: DataFrame) -> DataFrame:
    """Link the turns of conversations (conv_id, turn) as trees without branches.

    Returns tree_id, node_id (the turn) and parent_id, the turn before it.
    """
    turns = conversations.select(F.col("conv_id").alias("tree_id"), F.col("turn").alias("node_id")).distinct()
    return turns.withColumn("parent_id", F.lag("node_id").over(Window.partitionBy("tree_id").orderBy("node_id")))


def _stored(table: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    path = new_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path), path


def branch_members(messages: DataFrame) -> DataFrame:
    """The messages of every way from a root to a leaf.

    Returns tree_id, leaf_id, node_id and ``up``, the steps from the leaf. A
    message whose parent is missing is a root. Messages that answer each other
    in a circle have no root, so ways that end in one are left out.

    ``jump`` leads from each message to the one ``step`` above it and holds only
    messages that have one, so it shrinks as ``step`` doubles. Each round joins it
    to the members known so far, and to itself. While a message has an end above
    it, every round takes rows from ``jump``; once none go, only circles are left.
    """
    spark = messages.sparkSession
    nodes, _ = _stored(messages.select("tree_id", "node_id", "parent_id"), "reply-nodes")
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    jump, _ = _stored(
        nodes.join(parents, ["tree_id", "parent_id"], "semi").select(
            "tree_id", "node_id", F.col("parent_id").alias("above")
        ),
        "reply-jumps",
    )
    answered = jump.select("tree_id", F.col("above").alias("node_id"))
    leaves = nodes.join(answered, ["tree_id", "node_id"], "anti")
    members, path = _stored(
        leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("up")), "reply-branches"
    )
    found = [path]
    step, before, live = 1, None, jump.count()
    while live and live != before:
        higher = members.join(jump, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("up") + step).alias("up")
        )
        found.append(_stored(higher, "reply-branches")[1])
        members = spark.read.schema(members.schema).parquet(*found)
        above = jump.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"))
        jump, _ = _stored(
            jump.join(above, ["tree_id", "above"]).select("tree_id", "node_id", F.col("next").alias("above")),
            "reply-jumps",
        )
        step, before, live = 2 * step, live, jump.count()
    if live:
        members = members.join(jump.select("tree_id", F.col("node_id").alias("leaf_id")), ["tree_id", "leaf_id"], "anti")
    return members


def rank_branches(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank the branches of each tree by the mean score of their messages.

    ``scores`` has tree_id, node_id and score. Returns tree_id, leaf_id and rank.
    """
    mean = F.avg(F.coalesce("score", F.lit(0.0))).alias("score")
    scored = members.join(scores, ["tree_id", "node_id"]).groupBy("tree_id", "leaf_id").agg(mean)
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    return scored.select("tree_id", "leaf_id", rank.alias("rank"))


def format_branches(messages: DataFrame, branches: int | None = None, links: DataFrame | None = None) -> DataFrame:
    """Format the ``branches`` best branches (default: all) of every reply tree.

    ``messages`` has tree_id, node_id, parent_id, role, text and score. Where one
    message has several rows, these are turns in the order of role and text, and
    ``links`` gives tree_id, node_id and parent_id once for each message. Returns
    tree_id, leaf_id, rank, formatted and loss_spans: start (from 1) and length, in
    characters of ``formatted``, of every text that is trained on, which are those
    of the assistant.

    Null roles and texts are empty, null scores zero; equal scores rank by
    leaf_id; rows without a tree_id or node_id are ignored.

    Branches are found and ranked without the texts, which then join only the
    chosen ones.
    """
    known = "tree_id is not null and node_id is not null"
    messages = messages.where(known)
    members = branch_members(messages if links is None else links.where(known))
    ranks = rank_branches(members, messages.select("tree_id", "node_id", "score"))
    if branches is not None:
        ranks = ranks.where(F.col("rank") <= branches)
    said = messages.select(
        "tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turn = F.struct((-F.col("up")).alias("at"), "role", "text")
    turns = (
        members.join(ranks, ["tree_id", "leaf_id"])
        .join(said, ["tree_id", "node_id"])
        .groupBy("tree_id", "leaf_id", "rank")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    safe = lambda t: F.struct(F.url_encode(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    turns = turns.withColumn("turns", F.transform("turns", safe))
    head = lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"))
    whole = F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(TURN_END)))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")

    def mark(seen: Column, turn: Column) -> Column:
        start, size = seen["next"] + F.length(head(turn)), F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        trained = turn["role"] == TRAINED_ROLE
        return F.struct(
            (start + size + len(TURN_END)).alias("next"),
            F.when(trained, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    spans = F.aggregate("turns", F.struct(F.lit(1).alias("next"), no_spans.alias("spans")), mark, lambda s: s["spans"])
    return turns.select(
        "tree_id", "leaf_id", "rank", F.array_join(whole, "").alias("formatted"), spans.alias("loss_spans")
    )


def read_branches(formatted: DataFrame) -> DataFrame:
    """Add what a reader finds in formatted text: ``turns`` (role, text) and
    ``loss_text``, everything under the loss mask."""
    parts = F.split("formatted", TURN_END.replace("|", "\\|"))
    turn = lambda part: F.struct(
        F.url_decode(F.substring_index(F.substr(part, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text"),
    )
    trained = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    return formatted.withColumn("turns", F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)).withColumn(
        "loss_text", F.array_join(trained, "")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and report what reading them back gives.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a line
    break after each), loss_chars, loss_sha256 and formatted_chars.

    Rows without a conv_id are one conversation, and rows without a turn come
    first. Rows of equal turn follow by role and text. Null roles and texts are
    empty, repeated rows are turns of their own, and an empty table gives no rows.
    """
    # Text stands for the id and the lowest number for the turn, since joins find no null.
    named = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        "role",
        "text",
    )
    messages = named.select(
        F.col("conv_id").alias("tree_id"), F.col("turn").alias("node_id"), "role", "text", F.lit(0.0).alias("score")
    )
    found = read_branches(format_branches(messages, links=turn_links(named)))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        F.when(F.col("tree_id") != "", F.col("tree_id")).cast(conversations.schema["conv_id"].dataType).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
