"""Format the best branches of reply trees as training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

TURN, END, LINE = "<|turn|>", "<|end|>\n", "<|line|>"

#: What makes a control string of a chat template after its first character, ``<`` or ``[``.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    r"""Put one more ``\`` after the first character of every control string, as in ``<\|end|>`` or ``[\INST]``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    r"""Undo ``escape``: take one ``\`` away again."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def reply_chains(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turn plain conversations into reply trees without branches.

    Each row answers the one before it by ``turn``; equal turns follow by role
    and text, null turns come first.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    number = F.row_number().over(order).cast("bigint")
    return messages.select(
        F.col(conversation).alias("tree"), number.alias("message"), (number - 1).alias("parent"), F.col(role).alias("role"),
        F.col(text).alias("text"), F.lit(0.0).alias("score"),
    )


def _jumps(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of ancestors, and for each message the length and summed score of its path from the root.

    Table k leads from a message to the one 2^k steps above, and only has the
    messages that far from their root. It is made by joining the one before
    with itself. Messages whose parents form a loop have no path.
    """
    own = nodes.select("tree", "message", "parent", "score", F.lit(1).cast("bigint").alias("steps")).alias("a")
    known = nodes.select("tree", F.col("message").alias("up")).alias("b")
    reached = own.join(known, F.expr("a.tree <=> b.tree and a.parent = b.up"), "left")
    reached = stored(reached.select("a.tree", "message", "b.up", "score", "steps"))
    rooted, size, levels = reached.where("up is null"), reached.count(), []
    while True:
        below = reached.where("up is not null")
        if below.isEmpty() or 1 << len(levels) > size:
            return levels, rooted
        levels.append(below)
        above = F.expr("a.tree <=> b.tree and a.up = b.message")
        reached = stored(below.alias("a").join(below.union(rooted).alias("b"), above).select(
            "a.tree", "a.message", "b.up", (F.col("a.score") + F.col("b.score")).alias("score"), (F.col("a.steps") + F.col("b.steps")).alias("steps")
        ))
        rooted = rooted.union(reached.where("up is null"))


def best_branches(nodes: DataFrame, branches: int) -> DataFrame:
    """Messages on the root-to-leaf paths with the highest mean score: ``tree``, ``leaf``, ``message``, ``place``."""
    levels, rooted = _jumps(nodes)
    answered = nodes.select("tree", F.col("parent").alias("message")).distinct().alias("b")
    ends = rooted.alias("a").join(answered, F.expr("a.tree <=> b.tree and a.message = b.message"), "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), "message")
    chosen = ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = stored(chosen.select("tree", F.col("message").alias("leaf"), "message", F.col("steps").alias("place")))
    for k in range(len(levels) - 1, -1, -1):
        above = path.alias("a").join(levels[k].alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"))
        path = path.union(stored(above.select("a.tree", "leaf", F.col("up").alias("message"), F.col("place") - (1 << k))))
    return path


def format_reply_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the ``branches`` best root-to-leaf paths of every reply tree as one conversation each.

    ``messages`` has the columns ``tree``, ``message``, ``parent``, ``role``,
    ``text`` and ``score``; others are ignored. A path ranks by its mean score,
    ties by the id of its last message. Returns ``tree``, ``leaf``, the string
    ``formatted`` and ``loss_spans``: start (from 0) and length in characters
    of every text of ``trained_role``, which are what a model learns from.

    Null roles and texts are empty and a null score is 0. A message whose
    parent is null or missing starts a tree. Of messages that share an id in a
    tree, the one with the highest score stays. Messages whose parents form a
    loop have no root and are left out. Messages with a null tree form a tree.

    Ancestors are found by self-joins that double their reach, so their number
    grows with the logarithm of the longest path.
    """
    content = F.struct(
        F.coalesce("score", F.lit(0.0)).alias("score"), "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    nodes = stored(messages.groupBy("tree", "message").agg(F.max(content).alias("c")).select("tree", "message", "c.*"))
    path = best_branches(nodes.drop("role", "text"), branches).alias("a")
    turns = path.join(nodes.alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"))
    head = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    turns = turns.select("a.tree", "leaf", "place", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.select("tree", "leaf", "place", "role", F.concat("head", "body", F.lit(END)).alias("turn"), F.length("head").alias("skip"), F.length("body").alias("length"))
    before = Window.partitionBy("tree", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("skip")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.col("length").cast("bigint").alias("length")))
    placed = turns.select("tree", "leaf", F.struct("place", "turn", span.alias("span")).alias("turn"))
    return placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, r"<\|end\|>\n")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(TURN) + 1)), F.lit(LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(F.filter(parts, lambda part: part != ""), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """Everything a model learns from in a formatted conversation, as it was before formatting."""
    pieces = F.transform(F.array(formatted), lambda whole: F.transform(spans, lambda s: unescape(F.substr(whole, s.start + 1, s.length))))
    return F.array_join(pieces[0], "")
