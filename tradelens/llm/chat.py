"""Format reply trees as conversations: one training text for each chosen root-to-leaf path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash in each keeps them apart, and backslashes are doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "#(?=#)", r"#\\")
    return F.replace(text, F.lit("</turn>"), F.lit(r"<\/turn>"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf up to its root: ``leaf, node, up`` (0 for the leaf itself).

    ``messages`` has ``message_id`` and ``parent_id``; a message whose parent is
    null or absent is a root.  Each self-join doubles the length of the paths
    known so far, so a path of n messages takes about log2(n) joins.  Raises
    ValueError if replies form a circle.
    """
    ids = messages.select(F.col("message_id").alias("parent_id"))
    links = messages.join(ids, "parent_id", "left_semi").select("message_id", "parent_id")
    hops = stored(links.select(F.col("message_id").alias("node"), F.col("parent_id").alias("above")), "hops")
    leaves = messages.join(links.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), F.col("message_id").alias("node"), F.lit(0).alias("up"))
    step, total = 1, messages.count()
    while not hops.isEmpty():
        if step > total:
            raise ValueError("replies form a circle")
        further = paths.join(hops, "node").select("leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(further), "paths")
        next_hops = hops.select(F.col("node").alias("start"), F.col("above").alias("node")).join(hops, "node")
        hops = stored(next_hops.select(F.col("start").alias("node"), "above"), "hops")
        step *= 2
    return paths


def formatted_branches(messages: DataFrame, branches: int | None = 1, learned_role: str = "assistant") -> DataFrame:
    """The best branches of every reply tree as text: ``tree_id, leaf, branch, n_turns, formatted, loss_spans``.

    ``messages``: ``message_id`` (unique), ``parent_id, tree_id, role, text,
    score``.  A branch's score is the mean of its messages' (a null counts 0);
    ties go to the smaller leaf id.  ``branches`` is how many of each tree to
    format, None for all.  A turn is written ``### role: text</turn>`` and a line
    break; null roles and texts are empty.  ``loss_spans`` holds start and end,
    in characters, of each text of ``learned_role`` in ``formatted``.  An empty
    table gives an empty result; other columns are ignored.
    """
    messages = messages.select("message_id", "parent_id", "tree_id", "role", "text", "score")
    steps = root_to_leaf_paths(messages).join(
        messages.select(F.col("message_id").alias("node"), "tree_id", "role", "text", "score"), "node"
    )
    if branches is not None:
        scored = steps.groupBy("leaf").agg(
            F.max_by("node", "up").alias("root"), F.avg(F.coalesce("score", F.lit(0.0))).alias("branch_score")
        )
        order = Window.partitionBy("root").orderBy(F.desc("branch_score"), "leaf")
        chosen = scored.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
        steps = steps.join(chosen.select("leaf", "branch"), "leaf")
    else:
        steps = steps.withColumn("branch", F.lit(None).cast("int"))
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit(ROLE_END), F.lit(":\\ "))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = steps.select(
        "leaf",
        "branch",
        "tree_id",
        "up",
        (F.col("role") == learned_role).alias("learned"),
        F.concat(F.lit(TURN_START), role, F.lit(ROLE_END)).alias("head"),
        body.alias("body"),
    )
    before = Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(TURN_END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)).cast("int") + F.length("head")
    turns = turns.withColumn("start", start)
    turn = F.struct(
        (-F.col("up")).alias("at"),
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        F.when(F.col("learned"), F.struct("start", (F.col("start") + F.length("body")).alias("end"))).alias("span"),
    )
    gathered = turns.groupBy("leaf").agg(
        F.first("tree_id").alias("tree_id"), F.first("branch").alias("branch"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return gathered.select(
        "tree_id",
        "leaf",
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, TURN_END)
    bare = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.substr(p, F.lit(len(TURN_START) + 1)))
    return F.transform(
        bare,
        lambda p: F.struct(
            unescaped(F.substr(p, F.lit(1), F.instr(p, ROLE_END) - 1)).alias("role"),
            unescaped(F.substr(p, F.instr(p, ROLE_END) + len(ROLE_END))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    parts = F.transform(
        loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))
    )
    return F.array_join(parts, "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as reply trees: each turn answers the one before.

    Equal and null turn numbers are ordered by role and text; every row is a
    turn.
    """
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.monotonically_increasing_id())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id")
    return stored(rows, "messages").select(
        "message_id",
        F.lag("message_id").over(order).alias("parent_id"),
        F.col("conv_id").alias("tree_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (the text under the
    loss mask) and ``formatted_chars``.
    """
    messages = stored(conversation_messages(conversations), "replies")
    branches = formatted_branches(messages)
    read = branches.select(
        F.col("tree_id").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
