"""Format reply trees as conversations, one for each chosen root-to-leaf path.

A message names the one it replies to. Self-joins double the reach of these links each time, so a
path of n messages takes about log2(n) joins upwards and as many to list its messages. Paths are
ranked within their tree, and each chosen one becomes a text in which markers set off the turns.
Control strings inside messages are escaped with backslashes and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import store_step

START, END = "<|im_start|>", "<|im_end|>\n"
# A backslash, or the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_SPECIAL = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and first character of a control string."""
    return F.regexp_replace(text, _SPECIAL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``messages``: ``tree_id``, ``message_id`` (unique in its tree) and ``parent_id``; neither id is null, except
    the parent of a root.

    Returns ``tree_id``, ``leaf_id``, ``message_id`` and ``above``, the steps from the leaf up to the message.
    A message whose parent is missing is a root. Messages that reply to each other in a circle have no root
    and are left out, with all that hangs below them.
    """
    nodes = messages.select("tree_id", "message_id")
    present = nodes.withColumnRenamed("message_id", "parent_id")
    jump = store_step(messages.select("tree_id", "message_id", "parent_id").join(present, ["tree_id", "parent_id"]), "chat")
    parents = jump.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    jumps, left = [], jump.count()
    longest = left + 1
    while left and 2 ** len(jumps) <= longest:
        jumps.append(jump)
        above = jump.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("_up"))
        jump = store_step(
            jump.join(above, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("_up").alias("parent_id")), "chat"
        )
        left = jump.count()
    if left:
        leaves = leaves.join(jump, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    for level in range(len(jumps) - 1, -1, -1):
        here = F.struct("message_id", "above")
        there = F.struct(F.col("parent_id").alias("message_id"), (F.col("above") + 2**level).alias("above"))
        both = F.when(F.col("parent_id").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(jumps[level], ["tree_id", "message_id"], "left").select(
            "tree_id", "leaf_id", F.explode(both).alias("step")
        ).select("tree_id", "leaf_id", "step.*")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``messages`` as for ``reply_paths``, with ``role``, ``text`` and ``score``. Null roles and texts are empty.

    Keeps the ``branches`` paths of each tree with the highest mean score (ties: the smallest leaf). Returns
    ``tree_id``, ``leaf_id``, ``branch`` (1 is best) and ``segments``: the pieces of the formatted text in order, with
    ``loss`` set on what the assistant says. The text is the pieces put together.
    """
    turns = reply_paths(messages).join(messages.select("tree_id", "message_id", "role", "text", "score"), ["tree_id", "message_id"])
    order = Window.partitionBy("tree_id").orderBy(F.col("score").desc_nulls_last(), "leaf_id")
    said = F.struct((-F.col("above")).alias("order"), "role", "text")
    paths = turns.groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"), F.array_sort(F.collect_list(said)).alias("turns")
    )
    chosen = paths.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches)

    def pieces(turn: Column) -> Column:
        role = F.replace(escape(F.coalesce(turn["role"], F.lit(""))), F.lit("\n"), F.lit("\\\n"))
        body = escape(F.coalesce(turn["text"], F.lit("")))
        loss = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(body.alias("text"), loss.alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return chosen.select("tree_id", "leaf_id", "branch", F.flatten(F.transform("turns", pieces)).alias("segments"))


def parse_conversation(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text, as they were before formatting."""
    bodies = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    header = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(bodies, lambda t: F.struct(
        unescape(F.regexp_extract(t, header, 1)).alias("role"), unescape(F.regexp_extract(t, header, 2)).alias("text")
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) and describe each from the stored output.

    Each row replies to the one before it, by turn, those without one last; rows of the same turn follow each other by role and text.
    Rows without ``conv_id`` are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    messages = conversations.select(
        F.struct("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text",
        F.lit(0.0).alias("score"),
    ).withColumn("parent_id", F.col("message_id") - 1)
    stored = store_step(format_conversations(store_step(messages, "chat")), "chat")
    text = F.array_join("segments.text", "")
    loss = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    read = stored.select(
        "tree_id.conv_id", parse_conversation(text).alias("turns"), loss.alias("loss"), F.char_length(text).alias("n")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"),
    )
