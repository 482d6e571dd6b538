"""Reply trees as chat training text: the best branches, one formatted conversation each.

Messages point at the message they reply to. Self-joins find for every message the one 1, 2,
4, ... replies above it, so a tree of any depth takes a logarithmic number of rounds; the same tables
then list all messages between each chosen leaf and its root.

A formatted turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Texts
can't imitate these or other templates' marks: a backslash parts the mark's first character from
its rest, and one more if the text has some there already, so ``unescaped`` gives back every text.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

BEGIN, END = "<|im_start|>", "<|im_end|>"
MARKS = (BEGIN, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]",
         "<<SYS>>", "<</SYS>>")


def _first_of_mark(parted: str) -> str:
    """Pattern of a mark's first character before ``parted``, backslashes, and the rest of the mark."""
    by_first = {}
    for mark in MARKS:
        by_first.setdefault(mark[0], []).append(re.escape(mark[1:]))
    return "|".join(rf"{re.escape(c)}(?={parted}(?:{'|'.join(rest)}))" for c, rest in by_first.items())


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"({_first_of_mark(r'\\*')})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_first_of_mark(r'\\+')})\\", "$1")


def _role_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    parts = F.split(unescaped(line), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: ``up``, the message 2**k replies above each ``message_id``, with ``steps`` and ``total``,
    the messages and their score from it, itself included, to below ``up``.

    Where the root is nearer, ``up`` is null and the sums include the root; such a message is in no later table.
    """
    own = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("steps"),
                          F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = messages.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    jumps = [stored(own.join(known, ["tree_id", "up"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"), "steps", "total"), "replies")]
    ended = jumps[0].where("up is null")
    largest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    while 2 ** len(jumps) < 2 * largest:
        going = jumps[-1].where("up is not null")
        onward = going.unionByName(ended).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next_up"),
            F.col("steps").alias("more_steps"), F.col("total").alias("more"))
        jumps.append(stored(going.join(onward, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next_up").alias("up"), (F.col("steps") + F.col("more_steps")).alias("steps"),
            (F.col("total") + F.col("more")).alias("total")), "replies"))
        ended = ended.unionByName(jumps[-1].where("up is null"))
    return jumps


def best_branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages on the ``best`` branches of each tree, or on all: ``tree_id``, ``leaf_id``, ``rank``,
    ``back`` (replies between the message and the leaf) and ``message_id``.

    Branches rank by the mean score of their messages, equal ones by the smaller leaf. ``messages`` has
    unique ``message_id`` per tree; a message whose parent is missing or null is a root. Messages that
    reply to each other in a circle have no root; neither they nor replies to them are on any branch.
    """
    jumps = _jumps(messages)
    ways = functools.reduce(DataFrame.unionByName, [jump.where("up is null") for jump in jumps])
    replied = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "message_id"))
    found = (ways.join(replied, ["tree_id", "message_id"], "left_anti")
             .select("tree_id", "message_id", (F.col("total") / F.col("steps")).alias("mean")).withColumn("rank", rank))
    if best is not None:
        found = found.where(F.col("rank") <= best)
    found = found.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", "message_id", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(jumps))):
        here = F.struct("message_id", "back")
        there = F.struct(F.col("up").alias("message_id"), (F.col("back") + 2 ** k).alias("back"))
        above = jumps[k].where("up is not null").select("tree_id", "message_id", "up")
        found = (found.join(above, ["tree_id", "message_id"], "left")
                 .select("tree_id", "leaf_id", "rank",
                         F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("at"))
                 .select("tree_id", "leaf_id", "rank", "at.*"))
    return found


def formatted(messages: DataFrame, best: int | None = 1, learn: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``leaf_id``, ``rank``, ``text`` and ``loss``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``, other
    columns are ignored. ``loss`` lists what a model should learn, the texts of role ``learn``, as
    ``start`` and ``end`` in code points of ``text``, end exclusive. A null role or text counts as empty, a
    null score as 0.
    """
    head = F.concat(F.lit(BEGIN), _role_line(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body, tail = escaped(F.coalesce("text", F.lit(""))), F.lit(END + "\n")
    texts = messages.select("tree_id", "message_id", F.col("role").eqNullSafe(learn).alias("learn"),
                            head.alias("head"), body.alias("body"))
    before = Window.partitionBy("tree_id", "leaf_id", "rank").orderBy(F.desc("back"))
    end = F.sum(F.length("head") + F.length("body") + len(END) + 1).over(before) - len(END) - 1
    turns = (best_branches(messages, best).join(texts, ["tree_id", "message_id"])
             .withColumn("end", end).withColumn("turn", F.concat("head", "body", tail)))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    lines = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), "turn")))
    return turns.groupBy("tree_id", "leaf_id", "rank").agg(
        F.array_join(F.transform(lines, lambda line: line["turn"]), "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, ``role`` and ``text``, as they were."""
    parts = F.filter(F.split(text, re.escape(BEGIN), -1), lambda _, place: place > 0)

    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(_role(line).alias("role"), unescaped(F.substring(
            part, F.length(line) + 2, F.length(part) - F.length(line) - len(END) - 2)).alias("text"))

    return F.transform(parts, turn)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")


def chains(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch: each row replies to that
    before it, by turn, then role and text, so repeated turns follow each other. Rows without ``conv_id`` are one conversation."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(
        F.struct("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))
