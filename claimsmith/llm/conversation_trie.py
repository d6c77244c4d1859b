"""Prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root, so a
node stands for one distinct opening.  The tree is built and summed by halving,
like a van Emde Boas layout: turns are cut at half of the greatest depth, every
opening that reaches the cut gets a name, and the upper tree and the lower trees
below the cut, which need nothing from each other once the cut is named, are
halved again in the same joins.  Totals go the other way: the sums of the trees below a cut are grafted
onto the path above it, in pieces of one, two, four ... levels.

A tree of depth d takes about log2(d) joins each way, and no step gathers a
conversation, however long, or the members of a node in one row or one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.llm.storage import Scratch, stored

#: A word is a run of characters other than blanks and line ends.
WORD = r"[^\x20\x09-\x0D]+"
#: Turn numbers in one block of :func:`numbered_turns`; it decides only how the numbering is spread over tasks.
TURN_BLOCK = 1_000
#: Ids joined to one string before they are hashed; distinct whole numbers, so a chunk never holds more.
ID_CHUNK = 10_000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1: ``(conv_id, position, digest, words)``.

    Turns are ordered by ``turn``, null first; equal numbers by the digest of role and text.
    A null role or text counts as empty, and rows without a ``conv_id`` belong to no conversation.
    Long conversations are numbered in blocks of turn numbers, so that many tasks share them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(2**62))).alias("block"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("here")).select("conv_id", "block", F.sum("here").over(before).alias("before"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "digest")
    return turns.withColumn("place", F.row_number().over(order)).join(blocks.where("before > 0"), ["conv_id", "block"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("position"), "digest", "words")


def with_group_openings(turns: DataFrame, group: int = 20, longest: int = 4) -> DataFrame:
    """Give the conversations of each group of ids the same opening: ``(conv_id, position, digest, words, n_turns)``.

    Conversation c starts with the first h turns of conversation ``c - c % group`` and goes on
    after its own first h turns, where h is the CRC-32 of its id modulo ``longest``.  A
    conversation that is left without turns has one row with position 0.
    """
    turns = stored(turns)
    ids = turns.groupBy("conv_id").agg(F.max("position").alias("own")).withColumns({
        "head": F.col("conv_id") - F.col("conv_id") % group, "h": F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest})
    openings = turns.where((F.col("conv_id") % group == 0) & (F.col("position") < longest)).select(
        F.col("conv_id").alias("head"), "position", "digest", "words")
    offered = openings.groupBy("head").agg(F.max("position").alias("offered"))
    plan = ids.join(offered, "head", "left").withColumn("taken", F.least("h", F.coalesce("offered", F.lit(0)))).withColumn(
        "n_turns", F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0)))
    opening = plan.join(openings, "head").where("position <= taken").select("conv_id", "position", "digest", "words", "n_turns")
    own = turns.join(plan.select("conv_id", "h", "taken", "n_turns"), "conv_id").where("position > h").select(
        "conv_id", (F.col("position") - F.col("h") + F.col("taken")).alias("position"), "digest", "words", "n_turns")
    silent = plan.where("n_turns = 0").select("conv_id", F.lit(0).alias("position"), F.lit("").alias("digest"), F.lit(0).alias("words"), "n_turns")
    return opening.unionByName(own).unionByName(silent)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _name(*parts: str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the parts, which together name an opening."""
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *reversed(parts))


def _named_openings(turns: DataFrame, levels: int, scratch: Scratch) -> DataFrame:
    """Every opening of every conversation: ``(conv_id, depth, n_turns, name1, name2, words)``, depth 0 included.

    ``words`` are those of the opening's last turn.
    """
    known = [scratch.store("openings_root", turns.select("conv_id", F.lit(0).cast("long").alias("depth"), "n_turns", F.lit(0).cast("long").alias("name1"),
                                                          F.lit(0).cast("long").alias("name2"), F.lit(0).cast("long").alias("words")).distinct())]
    for half in (1 << k for k in reversed(range(levels))):
        top = (F.col("position") - 1) - (F.col("position") - 1) % (2 * half)
        upper = turns.where((F.col("position") > 0) & (F.col("position") <= top + half) & (F.col("n_turns") >= top + half))
        # A turn is hashed with its place, so the combined hash depends on the order and can be built in parts.
        pieces = upper.groupBy("conv_id", top.alias("depth")).agg(
            F.bit_xor("hash1").alias("hash1"), F.bit_xor("hash2").alias("hash2"), F.max(F.when(F.col("position") == top + half, F.col("words"))).alias("words"))
        name1, name2 = _name("name1", "name2", "hash1", "hash2")
        cut = pieces.join(_union(known).drop("words"), ["conv_id", "depth"]).select(
            "conv_id", (F.col("depth") + half).alias("depth"), "n_turns", name1.alias("name1"), name2.alias("name2"), "words")
        known.append(scratch.store(f"openings_{half}", cut))
    return _union(known)


def _subtree_sums(nodes: DataFrame, paths: DataFrame, levels: int, scratch: Scratch) -> DataFrame:
    """Graft the totals of lower trees onto the paths above them, from pieces of one level up to the whole tree."""
    sums = {"parent_conv_id": F.max, "n_convs": F.max, "n_children": F.max, "n_leaves": F.sum, "saved_tokens": F.sum}
    totals, done = nodes, None
    for half in (1 << k for k in range(levels)):
        top = F.col("depth") - F.col("depth") % (2 * half)
        below = totals.where(F.col("depth") % (2 * half) == half)
        grafts = below.groupBy("parent_conv_id", "depth").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).select(
            F.col("parent_conv_id").alias("member"), (F.col("depth") - half).alias("top"), "n_leaves", "saved_tokens")
        # The smallest member of the lowest node above the cut may end there.
        above = paths.where((F.col("depth") < top + half) & (F.col("n_turns") >= top + half - 1))
        raised = above.withColumn("top", top).join(grafts, ["member", "top"]).groupBy("conv_id", "depth").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        both = totals.unionByName(raised, allowMissingColumns=True)
        totals = scratch.store(f"totals_{half}", both.groupBy("conv_id", "depth").agg(*[f(c).alias(c) for c, f in sums.items()]))
        if done:
            scratch.drop(done)
        done = f"totals_{half}"
    return totals


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's ends: ``(conv_id, depth, ends_sha256)``.

    Ids are joined in chunks of bounded size by many tasks; the chunks of a node then pass
    through one running hash, which never holds more than a batch of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            finished = []
            for conv_id, depth, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node != (conv_id, depth):
                    if node:
                        finished.append((*node, running.hexdigest()))
                    node, running = (conv_id, depth), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield from _rows(finished)
        if node:
            yield from _rows([(*node, running.hexdigest())])

    def _rows(finished: list[tuple]) -> Iterator[pa.RecordBatch]:
        if finished:
            yield pa.record_batch(dict(zip(("conv_id", "depth", "ends_sha256"), map(pa.array, zip(*finished, strict=True)), strict=True)))

    chunk = F.floor(F.col("member") / ID_CHUNK)
    chunks = ends.groupBy("conv_id", "depth", chunk.alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    ordered = chunks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chunk").select("conv_id", "depth", "ids")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """Build the prefix tree of ``turns(conv_id, position, digest, words, n_turns)``.

    ``position`` counts from 1 without gaps to ``n_turns``; a conversation without turns has one
    row with position 0.  Equal digests are equal turns.  Returns one row per node, that is per
    distinct opening, with its smallest member as ``conv_id``, ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree and
    ``ends_sha256`` of the conversations that end there.  Without conversations there is no node.
    """
    scratch = Scratch(turns.sparkSession)
    hash1, hash2 = _name("position", "digest")
    turns = scratch.store("turns", turns.select("conv_id", F.col("position").cast("long").alias("position"), F.col("n_turns").cast("long").alias("n_turns"),
                                                hash1.alias("hash1"), hash2.alias("hash2"), F.col("words").cast("long").alias("words")))
    depth = turns.agg(F.max("n_turns")).first()[0] or 0
    openings = _named_openings(turns, depth.bit_length(), scratch)
    named = scratch.store("named", openings.groupBy("depth", "name1", "name2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")))
    keys = ["depth", "name1", "name2"]
    paths = scratch.store("paths", openings.select(F.col("conv_id").alias("member"), "n_turns", *keys).join(named.select("conv_id", *keys), keys).select("member", "n_turns", "depth", "conv_id"))
    scratch.drop("turns", "openings_root", *(f"openings_{1 << k}" for k in range(depth.bit_length())))
    parents = paths.select(F.col("member").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    placed = named.select("conv_id", "depth", "n_convs", "words").join(parents, ["conv_id", "depth"], "left")
    children = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = scratch.store("nodes", placed.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))
    totals = _subtree_sums(nodes, paths, depth.bit_length(), scratch)
    ends = _end_digests(paths.where("depth = n_turns"))
    return totals.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def conversation_openings(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, after those of each group of ids were given a common opening."""
    return prefix_tree(with_group_openings(numbered_turns(spark.read.parquet(f"{root}/conversations.parquet"))))
