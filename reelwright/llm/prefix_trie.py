"""The tree of beginnings that conversations share, built by halving their depth again and again.

After the recursion of van Emde Boas trees: conversations are cut at half the
greatest depth, and each different beginning up to the cut gets a name. The
part above and the parts below are then trees of half the depth, which are cut
in the same way, all at once. So a tree of depth n takes as many rounds as n
has binary digits. Totals of the lower trees are grafted onto the
upper ones in as many rounds again.

A depth d = m * 2**k with odd m is cut in round k; its beginning is that at
depth d - 2**k and the block of 2**k turns that follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.rows import with_position
from reelwright.session import materialize

NODE = ["depth", "name"]
TOTALS = ["n_leaves", "saved_words"]


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def cut_in(level: int) -> Column:
    """Whether a row's depth is cut in this round."""
    return F.col("depth") % (2 << level) == 1 << level


def turn_rows(turns: DataFrame) -> DataFrame:
    """One row per turn: its conversation, depth from 1, a digest of role and text, and the words of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = with_position(turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text),
                         "depth", ["conv_id"], F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"))
    # The role's length keeps its end apart from the beginning of the text.
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    return materialize(rows.select("conv_id", "depth", F.unhex(F.sha2(content, 256)).alias("digest"),
                                   F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))


def named_beginnings(rows: DataFrame, convs: DataFrame) -> list[DataFrame]:
    """Every beginning of every conversation with its name, the smallest conversation that has it.

    Returns the roots and then one table per round, the last round first:
    ``conv_id``, ``depth``, ``upper`` (the name of the beginning that it continues) and ``name``.
    """
    blocks = [rows.select("conv_id", F.col("depth").alias("at"), "digest")]
    longest = rows.agg(F.max("depth")).first()[0] or 0
    while 2 ** len(blocks) <= longest:
        # Two blocks that follow each other, in order, make one of twice the length.
        pair = F.struct("at", "digest")
        joined = blocks[-1].groupBy("conv_id", F.ceil(F.col("at") / 2).alias("at")).agg(
            F.count(F.lit(1)).alias("n"), F.min(pair).alias("a"), F.max(pair).alias("b"))
        blocks.append(materialize(joined.where("n = 2").select(
            "conv_id", "at", F.unhex(F.sha2(F.concat("a.digest", "b.digest"), 256)).alias("digest"))))
    root = convs.agg(F.min("conv_id").alias("name"))
    named = [materialize(convs.join(F.broadcast(root)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("upper"), "name"))]
    for level in reversed(range(len(blocks)) if longest else []):
        above = union(named).select("conv_id", F.col("depth").alias("start"), F.col("name").alias("upper"))
        cuts = blocks[level].where("at % 2 = 1").withColumn("start", (F.col("at") - 1) * (1 << level)) \
            .join(above, ["conv_id", "start"]) \
            .select("conv_id", (F.col("start") + (1 << level)).alias("depth"), "upper", "digest")
        # Stored, so that Spark can split the rows of a beginning that very many conversations share.
        names = materialize(cuts.groupBy("depth", "upper", "digest").agg(F.min("conv_id").alias("name")))
        named.append(materialize(cuts.join(names, ["depth", "upper", "digest"])
                                 .select("conv_id", "depth", "upper", "name")))
    return named


def grafted(nodes: DataFrame, beginnings: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their ``TOTALS`` summed over all that lies below them.

    First every node gathers what lies less than its own block below it, the
    smallest blocks first. Then, from the largest blocks on, it takes the
    whole totals of the nodes at the end of its block.
    """

    def summed(frames: list[DataFrame]) -> DataFrame:
        return union(frames).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in TOTALS))

    near, risen = [], []
    for level in range(levels):
        own = [nodes.where(cut_in(level)).select(*NODE, *TOTALS)]
        near.append(materialize(summed(own + [r.where(cut_in(level)) for r in risen])))
        upper = nodes.where(cut_in(level)).select(*NODE, "upper")
        risen.append(near[level].join(upper, NODE).select(
            (F.col("depth") - (1 << level)).alias("depth"), F.col("upper").alias("name"), *TOTALS))
    whole = [materialize(summed([nodes.where("depth = 0").select(*NODE, *TOTALS)] + [r.where("depth = 0") for r in risen]))]
    for level in reversed(range(levels)):
        # A node stands in the conversation that it is named after, and so does what it continues.
        ends = union(whole).withColumnsRenamed({"depth": "end", "name": "conv_id"})
        starts = beginnings.where(cut_in(level)).select(*NODE, "conv_id", (F.col("depth") + (1 << level)).alias("end"))
        whole.append(materialize(summed([near[level], starts.join(ends, ["conv_id", "end"]).select(*NODE, *TOTALS)])))
    return union(whole)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of the different beginnings of conversations, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` can name
    (``conv_id``) also those without turns. Two beginnings are one node if their
    turns have the same roles and texts. The first table has a row per node:
    ``depth`` and ``name`` (the smallest conversation with this beginning), which
    together tell it from others, ``parent`` (the name of the node above, null
    for the root), ``n_convs``, ``n_children``, and over the whole tree below and with
    it ``n_leaves`` and ``saved_words``: words that need no second reading if each
    beginning is read once. The second has ``conv_id``, ``depth`` and ``name``.

    Null roles and texts are empty, null turns come first, equal ones go by
    role and text. Turns without a conversation are left out. No
    conversations, no nodes.
    """
    rows = turn_rows(turns)
    convs = rows.select("conv_id").distinct()
    if conversations is not None:
        convs = convs.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    convs = materialize(convs)
    named = named_beginnings(rows, convs)
    beginnings = union(named)
    sizes = beginnings.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_convs"))
    firsts = beginnings.where("conv_id = name")
    above = beginnings.select(F.col("conv_id").alias("name"), (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    words = rows.select("depth", F.col("conv_id").alias("name"), "words")
    nodes = materialize(firsts.select(*NODE, "upper").join(sizes, NODE).join(above, NODE, "left").join(words, NODE, "left"))
    children = materialize(nodes.where("parent is not null").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = materialize(nodes.join(children, NODE, "left").select(
        *NODE, "upper", "parent", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_words")))
    totals = grafted(nodes, beginnings, len(named) - 1)
    lengths = convs.join(rows.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left") \
        .select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"))
    return (nodes.drop("upper", *TOTALS).join(totals, NODE),
            lengths.join(beginnings, ["conv_id", "depth"]).select("conv_id", *NODE))


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations that end at each node.

    They are read in order, one batch at a time, so a node can have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()),
                                               pa.array([state.hexdigest()])], [*NODE, "ends_sha256"])

        for batch in batches:
            for depth, name, conv in zip(*(batch[c].to_pylist() for c in (*NODE, "conv_id"))):
                if node != (depth, name):
                    if node:
                        yield row()
                    node, state = (depth, name), hashlib.sha256(str(conv).encode())
                else:
                    state.update(b",%d" % conv)
        if node:
            yield row()

    ordered = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.select(*NODE, "conv_id").mapInArrow(digest, "depth long, name long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the tree of shared beginnings, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(list_digests(ends), NODE, "left").select(
        F.col("name").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
