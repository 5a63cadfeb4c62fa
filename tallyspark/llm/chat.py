"""Chat formatting of reply trees.

Messages point to the message they reply to. Iterative self-joins with doubling steps find every
message's root, depth and summed score, so a thread of any length takes a logarithmic number of joins.
Leaves are ranked by the score of their branch, and only the chosen branches are unrolled into
root-to-leaf paths, again by doubling steps. Each path becomes one formatted conversation.

The template marks turns with control strings. A text may hold the same strings: after each ``<``
that is followed by backslashes and a ``|`` one more backslash is put in, and taken out when read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import require_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` (null: empty) with no control string left in it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def escape_role(role: Column) -> Column:
    """A role on one line, with no control string in it."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, unescaped."""
    return [(unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)) for role, text in _TURN.findall(formatted)]


def _ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``id, total, depth, root`` of each message, and for each k the table ``id, up`` of 2^k-th ancestors.

    Messages on a cycle of replies have no root and drop out of ``total``'s table.
    """
    known = messages.select(F.col("id").alias("known"))
    state = (messages.join(known, F.col("parent") == F.col("known"), "left")
             .select("id", F.col("known").alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("depth"))
             .checkpoint())
    steps, open_ = [], state.where("up IS NOT NULL").count()
    while open_:
        steps.append(state.select("id", "up").where("up IS NOT NULL"))
        above = state.select(F.col("id").alias("a_id"), F.col("up").alias("a_up"), F.col("total").alias("a_total"),
                             F.col("depth").alias("a_depth"))
        # Messages that have reached their root are done and join no more.
        moved = (state.join(above, F.col("up") == F.col("a_id"))
                 .select("id", F.col("a_up").alias("up"), (F.col("total") + F.col("a_total")).alias("total"),
                         (F.col("depth") + F.col("a_depth")).alias("depth")))
        state = state.where("up IS NULL").unionByName(moved).checkpoint()
        left = state.where("up IS NOT NULL").count()
        if left == open_:  # only cycles are left
            break
        open_ = left
    return state.where("up IS NULL").select("id", "total", "depth"), steps


def reply_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """``path, tree, rank, place, id`` of the ``best`` root-to-leaf paths of each tree (null: all).

    ``messages`` has unique non-null ids and the columns ``id, parent, tree, score``. A parent that is not in the table
    counts as none. Branches rank by the sum of their scores (null: 0), the longer first, then the smaller leaf id.
    ``path`` is the leaf's id and ``place`` counts from 1 at the root.
    """
    require_checkpoint_dir(messages.sparkSession)
    messages = messages.select("id", "parent", "tree", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).checkpoint()
    totals, steps = _ancestors(messages)
    parents = messages.select(F.col("parent").alias("p")).where("p IS NOT NULL").distinct()
    leaves = (messages.join(parents, F.col("id") == F.col("p"), "left_anti").select("id", "tree").join(totals, "id"))
    order = Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("depth"), "id")
    ranked = leaves.withColumn("rank", F.row_number().over(order))
    ranked = (ranked if best is None else ranked.where(F.col("rank") <= best)).checkpoint()
    paths = ranked.select(F.col("id").alias("path"), "tree", "rank", "id", F.col("depth").alias("place"))
    for k, step in reversed(list(enumerate(steps))):
        up = paths.join(step, "id").select("path", "tree", "rank", F.col("up").alias("id"), (F.col("place") - 2**k).alias("place"))
        paths = paths.unionByName(up).checkpoint()  # both sides read it again: the plan would double each time
    return paths


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Stored conversations (``conv_id, turn, role, text``) as paths: ``conv_id, place, role, text``.

    Each turn replies to the one before it, so a conversation is a tree with one branch. Turns are ordered by
    number (null first), role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("n", F.row_number().over(order))

    def key(n: Column) -> Column:
        return F.struct(F.col("conv_id"), n.alias("n"))

    known = numbered.select(key(F.col("n")).alias("id"), F.when(F.col("n") > 1, key(F.col("n") - 1)).alias("parent"),
                            F.col("conv_id").alias("tree"), F.lit(0.0).alias("score"), "role", "text").checkpoint()
    return reply_paths(known).join(known.select("id", "role", "text"), "id").select(F.col("tree").alias("conv_id"), "place", "role", "text")


def format_conversations(turns: DataFrame, keys: list[str], trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``keys``, the ``formatted`` text and the ``loss_spans`` of it to train on.

    ``turns`` has the key columns and ``place, role, text``. Null roles and texts count as empty. A span is
    (start, length) in code points and covers the text of a turn whose role is in ``trained``.
    """
    piece = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(f"{END}\n"))
    body = F.length(escape(F.col("text")))
    turn = F.struct("place", piece.alias("piece"), body.alias("body"),
                    F.coalesce(F.col("role").isin(*trained), F.lit(False)).alias("loss"))
    rows = turns.select(*keys, turn.alias("turn")).groupBy(*keys).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(acc: Column, t: Column) -> Column:
        at = acc["at"] + F.length(t["piece"])
        span = F.struct((at - len(END) - 1 - t["body"]).alias("start"), t["body"].alias("length"))
        return F.struct(at.alias("at"), F.when(t["loss"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    return rows.select(*keys, F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                       F.aggregate("turns", zero, add)["spans"].alias("loss_spans"))
