"""Formatting reply trees as training conversations, in DataFrame operations only.

Messages that answer each other form trees. Every path from a first message to a last
answer is a conversation of its own; the best paths of each tree are written as one text
each, in segments that say which text a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slidewatch.session import materialize

TURN_OPEN, ROLE_CLOSE, TURN_CLOSE = "### ", ": ", "</turn>\n"
#: What a text may not hold, and what stands for it; the escape character itself comes first.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def escaped(text: Column, escapes=ESCAPES) -> Column:
    """The text without any control string; ``unescaped`` gives it back."""
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column, escapes=ESCAPES) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each reply tree, one row per message on a path.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id and score. Returns
    tree_id, leaf_id, message_id and depth (0 at the root). Of each tree's paths the
    ``branches`` with the highest mean score are kept, a null score counting as 0, the smaller
    leaf id first among equals. A message whose parent is null or missing is a root; messages
    that answer each other in a circle have none and are left out.

    Each round joins the messages' links with themselves and so doubles their reach: a tree
    of depth d takes about log2(d) rounds, however large it is.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    links = materialize(
        nodes.join(known, ["tree_id", "parent_id"], "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"), "score", F.lit(1).alias("steps")), "reply-links")
    jumps, open_links = [links], links.where("above is not null").count()
    while open_links:
        further = links.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                               F.col("score").alias("more"), F.col("steps").alias("more_steps"))
        extended = (links.where("above is not null").join(further, ["tree_id", "above"])
                    .select("tree_id", "message_id", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score"),
                            (F.col("steps") + F.col("more_steps")).alias("steps")))
        links = materialize(links.where("above is null").unionByName(extended), "reply-links")
        left = links.where("above is not null").count()
        if left == open_links:
            break
        jumps += [links] * (left > 0)
        open_links = left
    answered = nodes.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "message_id")
    leaves = (links.where("above is null").join(answered, ["tree_id", "message_id"], "left_anti")
              .withColumn("mean", F.col("score") / F.col("steps")).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= branches))
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", (F.col("steps") - 1).alias("depth"))
    for reach, jump in reversed(list(enumerate(jumps))):
        above = jump.where("above is not null").select("tree_id", "message_id", "above")
        paths = materialize(paths.unionByName(
            paths.join(above, ["tree_id", "message_id"])
            .select("tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("depth") - 2 ** reach).alias("depth"))), "reply-paths")
    return paths


def formatted(turns: DataFrame) -> DataFrame:
    """One row per path: its id columns, ``text``, and the ``segments`` (text, loss) that make it up.

    ``turns`` has tree_id, leaf_id, depth, role and text. Each turn is written as
    ``### role: text</turn>`` and a line end, control strings inside roles and texts being
    escaped; ``loss`` marks the assistant's own texts. Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("depth", escaped(role, ROLE_ESCAPES).alias("role"), escaped(text).alias("text"), (role == "assistant").alias("loss"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(segment(F.concat(F.lit(TURN_OPEN), t["role"], F.lit(ROLE_CLOSE)), F.lit(False)),
                       segment(t["text"], t["loss"]), segment(F.lit(TURN_CLOSE), F.lit(False)))

    whole = turns.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return (whole.select("tree_id", "leaf_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("text", F.array_join(F.col("segments.text"), "")))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    def turn(written: Column) -> Column:
        role = F.substring_index(written, ROLE_CLOSE, 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(TURN_OPEN) + 1)), ROLE_ESCAPES).alias("role"),
                        unescaped(F.substr(written, F.length(role) + len(ROLE_CLOSE) + 1)).alias("text"))

    written = F.split(text, TURN_CLOSE, -1)
    return F.transform(F.slice(written, 1, F.size(written) - 1), turn)


def as_messages(conversations: DataFrame) -> DataFrame:
    """A table of turns (conv_id, turn, role, text) as messages that each answer the one before.

    Rows of the same turn follow each other by role and text, null turns come first. Formatting leaves out rows
    without a conv_id, since nothing tells which conversation they belong to; no other row is dropped.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation of a table of turns as one text with its segments."""
    messages = materialize(as_messages(conversations), "messages")
    paths = reply_paths(messages)
    return formatted(paths.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]))


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Per conversation what its formatted text says when read back: turns, learnt text and sizes."""
    turns = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    done = format_conversations(conversations).select(
        F.col("tree_id").alias("conv_id"), turns.alias("turns"), learnt.alias("learnt"), F.length("text").cast("long").alias("formatted_chars"))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
