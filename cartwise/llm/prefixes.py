"""Trie of the beginnings that conversations share, found by blocks of turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

#: Turns in a block.
BLOCK = 8

#: Ids that are joined to one string before they are sent on, at most.
_IDS = 256


class PrefixTrie(NamedTuple):
    """Nodes of a trie, and the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _running(column: str, order: list[str], *keys: str) -> Column:
    return F.bit_xor(column).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _hashed_turns(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every turn as its place, two hashes of place and content, and the bytes of its text; place 0 is the root."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = messages.where("conversation is not null").select(
        "conversation", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.octet_length(text).cast("bigint").alias("bytes")
    )
    place = F.row_number().over(Window.partitionBy("conversation").orderBy("turn", "a", "b"))
    numbered = content.select("conversation", place.cast("bigint").alias("depth"), "a", "b", "bytes")
    # Not taken from the messages alone, so that conversations without a turn count too.
    ids = content.select("conversation").union(conversations.where("conversation is not null")).distinct()
    roots = ids.select("conversation", *(F.lit(0).cast("bigint").alias(name) for name in ("depth", "a", "b", "bytes")))
    turns = numbered.union(roots)
    return turns.select("conversation", "depth", F.xxhash64("depth", "a", "b").alias("h1"), F.xxhash64("b", "a", "depth").alias("h2"), "bytes")


def conversation_prefixes(messages: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """Find every beginning that conversations have, and who shares it.

    ``messages`` has the columns ``conversation`` (a whole number), ``turn``,
    ``role`` and ``text``; ``conversations`` lists ids in ``conversation``, so
    that those without messages count too. Each distinct sequence of first
    turns is a node, from the root without turns on. ``nodes`` has:

    - ``node``, its key, and ``parent``, that of the sequence without the last turn;
    - ``conversation``, the smallest id that begins so, and ``parent_conversation``;
    - ``depth``, ``n_conversations`` and ``n_children``;
    - ``n_leaves`` and ``saved_bytes``: nodes without children, and text that
      needn't be read again if shared beginnings are read once, both summed over
      the node and all below it.

    ``ends`` has ``conversation`` and the ``node`` of its whole sequence.

    Turns follow by ``turn``, null first, and those with equal ones in a fixed
    order. Null roles and texts count as empty, repeated rows as turns of their
    own. Messages without a conversation are left out; no conversations give no
    nodes. Sequences are compared by 128 bits of hashes.

    Conversations are first grouped by the hashes of whole blocks of turns.
    Copies fall together there, however many there are, and one of them stands
    for all from then on. Only where blocks with the same beginning differ are
    turns compared one by one. Sums over subtrees need no walk along the trie:
    each node counts for the smallest conversation that passes it, once at
    every place of that conversation.
    """
    turns = stored(_hashed_turns(messages, conversations).withColumn("block", F.floor(F.col("depth") / BLOCK)))
    blocks = turns.groupBy("conversation", "block").agg(
        F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.max("depth").alias("last")
    )
    following = F.lead("block").over(Window.partitionBy("conversation").orderBy("block"))
    blocks = stored(blocks.select(
        "conversation", "block", "last", _running("h1", ["block"], "conversation").alias("p1"), _running("h2", ["block"], "conversation").alias("p2"),
        "h1", "h2", following.isNull().alias("final"),
    ))

    # Equal sequences up to the end of a block are a class; its smallest conversation stands for it.
    before = [F.col("p1").bitwiseXOR(F.col("h1")).alias("b1"), F.col("p2").bitwiseXOR(F.col("h2")).alias("b2")]
    classes = blocks.select("*", *before).groupBy("block", "last", "p1", "p2", "b1", "b2").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("members"), F.count_if("final").alias("ending")
    )
    classes = stored(classes)
    alone = classes.groupBy("block", "b1", "b2").agg(F.min("conversation").alias("conversation"), F.count("*").alias("n")).where("n = 1")
    classes = classes.join(alone.select("conversation", "block", F.lit(True).alias("alone")), ["conversation", "block"], "left")
    steps = turns.join(classes, ["conversation", "block"]).select(
        "conversation", "block", "depth", "bytes", "members", "alone", "h1", "h2",
        F.when(F.col("depth") == F.col("last"), F.col("ending")).otherwise(0).alias("ending"),
        _running("h1", ["depth"], "conversation", "block").bitwiseXOR(F.col("b1")).alias("t1"),
        _running("h2", ["depth"], "conversation", "block").bitwiseXOR(F.col("b2")).alias("t2"),
    )
    node = F.struct("depth", "t1", "t2").alias("node")
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("t1").bitwiseXOR(F.col("h1")).alias("t1"), F.col("t2").bitwiseXOR(F.col("h2")).alias("t2"))
    steps = stored(steps.select("conversation", "block", "depth", "bytes", "members", "ending", "alone", node, parent.alias("parent")))

    columns = ["node", "parent", "conversation", "depth", "bytes", "members", "ending"]
    compared = steps.where("alone is null").groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conversation").alias("conversation"), F.sum("members").alias("members"), F.sum("ending").alias("ending")
    )
    nodes = stored(steps.where("alone").select(columns).union(compared.select(columns)))
    sums = _subtree_sums(nodes, steps, blocks)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    found = nodes.join(children, "node", "left").join(sums, "node").select(
        "node", F.when(F.col("depth") > 0, F.col("parent")).alias("parent"), "conversation", "depth", F.col("members").alias("n_conversations"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes",
    )
    # Very many children may share a parent; adaptive execution splits this join there.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"))
    ends = blocks.where("final").select("conversation", F.struct(F.col("last").alias("depth"), F.col("p1").alias("t1"), F.col("p2").alias("t2")).alias("node"))
    return PrefixTrie(found.join(parents, "parent", "left"), ends)


def _subtree_sums(nodes: DataFrame, steps: DataFrame, blocks: DataFrame) -> DataFrame:
    """Leaves and saved bytes of every node and all below it.

    A node counts for its smallest conversation. In a block, that is the sum
    over the classes that pass the node: what counts for them from there to the
    end of the block, and all that counts in later blocks of their members.
    """
    worth = nodes.select(
        "conversation", "depth", (F.col("ending") == F.col("members")).cast("bigint").alias("leaves"), ((F.col("members") - 1) * F.col("bytes")).alias("saved")
    )
    names = ["leaves", "saved"]
    counted = steps.select("conversation", "block", "depth", "node").join(worth, ["conversation", "depth"], "left").fillna(0, names)
    by_block = counted.groupBy("conversation", "block").agg(*(F.sum(name).alias(name) for name in names))
    later = Window.partitionBy("conversation").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    below = blocks.join(by_block, ["conversation", "block"], "left").select(
        "conversation", "block", "p1", "p2", *(F.coalesce(F.sum(name).over(later), F.lit(0)).alias(f"{name}_below") for name in names)
    )
    below = below.groupBy("block", "p1", "p2").agg(F.min("conversation").alias("conversation"), *(F.sum(f"{name}_below").alias(f"{name}_below") for name in names))
    onwards = Window.partitionBy("conversation", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = counted.join(below, ["conversation", "block"]).select(
        "node", *((F.sum(name).over(onwards) + F.col(f"{name}_below")).alias(name) for name in names)
    )
    return passed.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order with commas between, as ``node`` and ``digest``.

    Ids are joined in short stretches first. A task then reads the stretches of
    a node in order and holds one batch of them at a time, not the whole list.
    """
    stretch = F.floor(F.col("conversation") / _IDS).alias("stretch")
    joined = ends.groupBy("node", stretch).agg(F.array_join(F.array_sort(F.collect_list("conversation")), ",").alias("ids"))
    key = F.concat_ws(":", "node.depth", "node.t1", "node.t2").alias("key")
    ordered = joined.select(key, "stretch", "ids").repartition("key").sortWithinPartitions("key", "stretch")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch[0].to_pylist(), batch[2].to_pylist()):
                if key == current:
                    running.update(b",")
                else:
                    if current is not None:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                running.update(ids.encode())
            yield _rows(done)
        yield _rows([] if current is None else [(current, running.hexdigest())])

    digests = ordered.mapInArrow(digest, "key string, digest string")
    part = F.split("key", ":")
    return digests.select(F.struct(*(part[i].cast("bigint").alias(name) for i, name in enumerate(("depth", "t1", "t2")))).alias("node"), "digest")


def _rows(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in pairs], pa.string()) for i in range(2)], ["key", "digest"])
