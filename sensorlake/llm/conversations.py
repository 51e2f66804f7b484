"""Chat formatting: reply trees to paths, and paths to marked-up text that can
be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

TURN_START, TURN_END = "### ", "</turn>\n"
"""Each turn reads ``### role: text</turn>`` and a line feed."""
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}
"""What stands for a marker's characters inside roles and texts, so that the
markers themselves occur nowhere else.  Texts keep their colons."""
LOSS_ROLE = "assistant"


def escape(text: Column, chars: str = "\\#<") -> Column:
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(ESCAPES[char]))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, rank, turn, role, text)``: the messages on each way from a
    root to a leaf, with the leaves of a tree ranked.

    ``messages(tree, message, parent, role, text, score)`` hold each message of
    a tree once; a null or unknown parent makes a root, and a null score counts
    as 0.  Messages on a circle of parents have no root and are left out, as are
    those without a ``message``.  A null ``tree`` is a tree like any other.  The
    branch with the highest mean score is first, then the longer one, then the
    one with the smaller leaf.

    Self-joins double the distance from each message to an ancestor, so 1,000
    turns take 10 of them.  Each distance is then added once to the places found
    so far, from the longest to the shortest, which reaches every ancestor of a leaf.
    """
    # in a struct, a null tree equals itself
    nodes = materialize(
        messages.where(F.col("message").isNotNull()).select(F.struct("tree").alias("tree"), "message", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")),
        "messages",
    )
    known = nodes.select("tree", F.col("message").alias("above"))
    jump = materialize(nodes.select("tree", "message", F.col("parent").alias("above")).join(known, ["tree", "above"], "left_semi"), "parents")
    leaves = nodes.select("tree", "message").join(jump.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while not jump.isEmpty():
        if 2 ** len(jumps) >= largest:  # only a circle is that long
            leaves = leaves.join(jump, ["tree", "message"], "left_anti")
            break
        jumps.append(jump)
        onward = jump.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        jump = materialize(jump.join(onward, ["tree", "above"]).select("tree", "message", F.col("next").alias("above")), "ancestors")

    path = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("back"))
    for level in reversed(range(len(jumps))):
        reached = F.array(F.struct("message", "back"), F.struct(F.col("above").alias("message"), (F.col("back") + 2**level).alias("back")))
        path = path.join(jumps[level], ["tree", "message"], "left").select("tree", "leaf", F.inline(F.filter(reached, lambda x: x["message"].isNotNull())))
    path = materialize(path, "paths")

    branches = path.join(nodes.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    ranked = path.join(branches.withColumn("rank", F.row_number().over(best)), ["tree", "leaf"])
    said = ranked.join(nodes.select("tree", "message", "role", "text"), ["tree", "message"])
    return said.select("tree.tree", "leaf", "rank", (F.col("turns") - 1 - F.col("back")).cast("int").alias("turn"), "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """``(tree, leaf, rank, formatted, loss_mask)``: each path as one marked-up
    conversation, and the stretches ``(start, length)`` of its characters that a
    model is trained to say, counted from 0.  Null roles and texts count as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = paths.select(
        F.struct("tree", "leaf", "rank").alias("path"), "turn", (role == LOSS_ROLE).alias("learnt"),
        F.concat(F.lit(TURN_START), escape(role, "\\#<:"), F.lit(": ")).alias("head"), escape(text).alias("body"),
    )
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    upto = F.sum(length).over(Window.partitionBy("path").orderBy("turn"))
    mask = F.struct((upto - F.char_length("body") - len(TURN_END)).alias("start"), F.char_length("body").cast("long").alias("length"))
    turns = turns.select("path", F.struct("turn", F.concat("head", "body", F.lit(TURN_END)).alias("said"), F.when(F.col("learnt"), mask).alias("mask")).alias("turn"))
    whole = turns.groupBy("path").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("path.*", F.array_join("turns.said", "").alias("formatted"), F.filter("turns.mask", lambda x: x.isNotNull()).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a marked-up conversation as an array of ``(role, text)``."""
    parts = F.split(formatted, TURN_END)
    said = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.substr(x, F.lit(len(TURN_START) + 1)))
    role = lambda x: F.substring_index(x, ": ", 1)
    return F.transform(
        said, lambda x: F.struct(unescape(role(x)).alias("role"), unescape(F.substr(x, F.char_length(role(x)) + 3)).alias("text"))
    )


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, in order."""
    whole = F.transform(F.array(formatted), lambda f: F.transform(loss_mask, lambda m: unescape(F.substr(f, (m["start"] + 1).cast("int"), m["length"].cast("int")))))
    return F.array_join(whole[0], "")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What is read back from each tree's best conversation, in counts and digests."""
    read = formatted.where("rank = 1").select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), F.char_length("formatted").cast("long").alias("formatted_chars"), loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """A table of plain conversations ``(conv_id, turn, role, text)`` as reply
    trees: each row answers the one before it.  Rows that share a turn follow
    one another by role and text, nulls first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))
