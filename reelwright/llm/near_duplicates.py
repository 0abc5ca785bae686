"""Groups of nearly equal documents, found as neighbours in sorted orders of MinHash minima.

Every document's set of word shingles gets a signature of minima under many
hash functions. Each of several trees puts some of those minima in an order of
its own and sorts all documents by them, so that documents with a long common
prefix stand side by side. Those that agree in the whole sequence are
candidates. Where a document is alone with its sequence, the tree is read less
deeply: its candidate is the neighbour with the longest common prefix.
Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.graph import components
from reelwright.llm.rows import with_row_key
from reelwright.llm.words import mix, sliced, word_hashes
from reelwright.operators.ordered import PART, PLACE, in_order
from reelwright.session import materialize

SHINGLE_WORDS = 5
FUNCTIONS = 128
TREES = 32
# Minima in the sequence of a tree, one byte of each, and how many of them
# a document must at least share with its closest neighbour.
DEPTH, LEAST_DEPTH = 8, 6
# Rows and shingles that one task compares at once, per side.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 500_000

RANDOM = np.random.default_rng(20)
MULTIPLIERS = RANDOM.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ORDERS = np.array([RANDOM.permutation(FUNCTIONS)[:DEPTH] for _ in range(TREES)])
WEIGHTS = RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle count as one."""
    words, starts = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += words[k:k + len(runs)] * WEIGHTS[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = (words[a:b] * WEIGHTS[:b - a]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sequences(signatures: np.ndarray) -> np.ndarray:
    """One number per signature and tree: a byte of each minimum in that tree's order, the first one highest."""
    symbols = (mix(signatures) >> np.uint64(56)).astype(np.uint8)
    return np.ascontiguousarray(symbols[:, ORDERS]).view(">i8")[:, :, 0].astype(np.int64)


def signatures_of(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every set, none of them empty, under each hash function."""
    out = np.empty((len(sets), FUNCTIONS), np.uint64)
    a = 0
    while a < len(sets):
        b, size = a, 0
        while b < len(sets) and (b == a or size + len(sets[b]) <= 1 << 15):
            size += len(sets[b])
            b += 1
        joined = np.concatenate(sets[a:b])
        starts = np.cumsum([0] + [len(s) for s in sets[a:b - 1]])
        for k in range(FUNCTIONS):
            out[a:b, k] = np.minimum.reduceat(joined * MULTIPLIERS[k], starts)
        a = b
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, set size, two checksums of the set, and the place of each document in every tree."""
    for batch in sliced(batches):
        sets = shingle_sets(batch["text"])
        filled = [s for s in sets if len(s)]
        near = np.zeros((len(sets), TREES), np.int64)
        if filled:
            where = np.flatnonzero([len(s) > 0 for s in sets])
            near[where] = sequences(signatures_of(filled))
        offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * TREES)
        sums = np.array([(s.sum(dtype=np.uint64), (s * s).sum(dtype=np.uint64)) for s in sets],
                        np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.ListArray.from_arrays(offsets, pa.array(near.ravel()))],
            ["key", "n_shingles", "sum1", "sum2", "near"])


def neighbour_edges(regions: DataFrame) -> DataFrame:
    """Edges from each document that is alone in its region to the neighbours with the longest common prefix.

    ``regions`` has one row for each ``tree`` and different sequence (``near``),
    with its ``first`` document and their number ``n``.
    """
    rows = in_order(regions, "tree", "near")
    row = F.struct("tree", "near", "first")
    within, stretches = Window.partitionBy(PART).orderBy(PLACE), Window.orderBy(PART)
    # One row per stretch of the order, with what stands just before and after it.
    ends = rows.groupBy(PART).agg(F.min_by(row, PLACE).alias("head"), F.max_by(row, PLACE).alias("tail")).select(
        PART, F.lag("tail").over(stretches).alias("tail"), F.lead("head").over(stretches).alias("head"))

    def shared(other: str) -> Column:
        """Number of minima that begin both sequences, which always differ somewhere."""
        digits = F.length(F.hex(F.col("near").bitwiseXOR(F.col(f"{other}.near"))))
        return F.when(F.col(f"{other}.tree") == F.col("tree"), DEPTH - F.ceil(digits / 2)).otherwise(0)

    beside = rows.withColumns({"before": F.lag(row).over(within), "after": F.lead(row).over(within)}).join(ends, PART) \
        .withColumns({"before": F.coalesce("before", "tail"), "after": F.coalesce("after", "head")}) \
        .where("n = 1").select("first", "before", "after", shared("before").alias("up"), shared("after").alias("down"))
    closest = F.greatest("up", "down", F.lit(LEAST_DEPTH))
    return beside.select(F.col("first").alias("a"), F.explode(F.array_compact(F.array(
        F.when(F.col("up") == closest, F.col("before.first")),
        F.when(F.col("down") == closest, F.col("after.first"))))).alias("b"))


def candidate_edges(sketches: DataFrame) -> DataFrame:
    """Edges that connect all candidates: those of one region with its first, and lonely ones with their neighbours."""
    rows = sketches.select(F.col("key"), F.posexplode("near").alias("tree", "near"))
    regions = materialize(rows.groupBy("tree", "near").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")))
    return rows.join(regions.where("n > 1"), ["tree", "near"]).select(F.col("key").alias("a"), F.col("first").alias("b")) \
        .unionByName(neighbour_edges(regions))


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("key", "component", "tasks")), sets],
                                         ["key", "component", "tasks", "shingles"])


def confirmer(percent: int):
    """The function that links the documents of one pair of blocks."""

    def confirm(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        left = table["own"].to_numpy() == table["x"].to_numpy()
        same = table["x"][0] == table["y"][0]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, group, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(group, kind="stable")
        holders, begin = owner[order], np.cumsum(count) - count
        at = np.cumsum(sizes) - sizes
        root = np.arange(len(sets))
        edges = []
        for d in np.flatnonzero(left).tolist():
            g = group[at[d]:at[d] + sizes[d]]
            g = g[count[g] > 1]
            many = count[g]
            into = np.repeat(begin[g] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            shared = np.bincount(holders[into], minlength=len(sets))
            linked = 100 * shared >= percent * (sizes[d] + sizes - shared)
            linked &= root != root[d]
            if not same:
                linked &= ~left
            # One edge to each group that is not yet connected with this document is enough.
            found, where = np.unique(root[linked], return_index=True)
            if len(found):
                edges += [(keys[d], keys[k]) for k in np.flatnonzero(linked)[where]]
                root[np.isin(root, found)] = root[d]
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()),
                         "b": pa.array([e[1] for e in edges], pa.int64())})

    return confirm


def blocks_needed() -> Column:
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))


def task(own: Column, other: Column) -> Column:
    """The comparison of a block with itself or another one, as its members see it."""
    return F.struct(own.alias("own"), F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))


def first_tasks(members: DataFrame) -> DataFrame:
    """Adds ``tasks``: every document is compared within one block of its component, or two if there are several.

    The two are dealt independently, so near copies meet through common
    members, however many blocks they fill.
    """
    deals = [F.xxhash64(F.lit(d), F.pmod(F.xxhash64("key", F.lit(d)), F.col("blocks"))) for d in range(2)]
    return members.select("key", "component", F.when(F.col("blocks") == 1, F.array(task(deals[0], deals[0])))
                          .otherwise(F.array(*[task(d, d) for d in deals])).alias("tasks"))


def open_tasks(members: DataFrame, families: DataFrame) -> DataFrame:
    """The comparisons still needed in components of several blocks, as ``tasks`` of their ``members``.

    ``families`` says what is connected by now (``node``, ``component``). A large
    family gets blocks of its own, which are not compared with each other, so
    the work grows with its size and not with the square.
    """
    rows = members.where("blocks > 1").join(
        families.select(F.col("node").alias("key"), F.col("component").alias("family")), "key", "left") \
        .withColumn("family", F.coalesce("family", "key"))
    rows = materialize(rows.join(rows.groupBy("component", "family").agg(blocks_needed().alias("parts")), ["component", "family"]))
    mixed = rows.where("parts = 1").groupBy("component").agg(blocks_needed().alias("mixed"))
    own_blocks = F.xxhash64("family", F.pmod(F.xxhash64("key"), F.col("parts")))
    rows = rows.join(mixed, "component", "left").select(
        "key", "component", F.when(F.col("parts") > 1, F.col("family")).alias("family"),
        F.when(F.col("parts") > 1, own_blocks).otherwise(F.pmod(F.xxhash64("key"), F.col("mixed"))).alias("block"))
    blocks = materialize(rows.select("component", "family", "block").distinct())
    others = blocks.select("component", F.col("family").alias("other_family"), F.col("block").alias("other"))
    tasks = blocks.join(others, "component").where("family is null or other_family is null or family <> other_family") \
        .groupBy("component", "block").agg(F.collect_list(task(F.col("block"), F.col("other"))).alias("tasks"))
    return rows.join(tasks, ["component", "block"]).select("key", "component", "tasks")


def compared(docs: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Edges that connect what links of enough similarity connect within each task."""
    sets = docs.join(tasks, "key").mapInArrow(
        full_sets, "key long, component long, tasks array<struct<own:long,x:long,y:long>>, shingles binary")
    return sets.select("key", "component", "shingles", F.inline("tasks")) \
        .groupBy("component", "x", "y").applyInArrow(confirmer(percent), "a long, b long")


def confirmed_edges(docs: DataFrame, candidates: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Edges that connect exactly those candidates that links of enough similarity connect.

    A candidate component is dealt into blocks of bounded size, so that none,
    however large, must fit into one task. Near copies are connected first;
    then only documents that are not yet connected are compared across blocks.
    """
    members = candidates.withColumnRenamed("node", "key").join(sizes, "key")
    blocks = members.groupBy("component").agg(blocks_needed().alias("blocks"))
    members = materialize(members.join(blocks, "component"))
    edges = materialize(compared(docs, materialize(first_tasks(members)), percent))
    if members.where("blocks > 1").isEmpty():
        return edges
    return edges.unionByName(compared(docs, materialize(open_tasks(members, components(edges))), percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: str | None = None,
                    percent: int = 80) -> DataFrame:
    """The group of nearly equal documents that each document belongs to.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and grouped when links connect
    them. Returns one row per row of ``docs``: its key (``key``, unique; made
    when not given), its id, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept``, true for one row of each group.

    Null and empty texts have no shingles and are linked with nothing. Equal
    texts are always in one group, also when they repeat an id; null ids count
    as larger than all others. Sets are compared by 64-bit hashes.
    """
    if key is None:
        docs, key = with_row_key(docs, id_col)
    rows = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    sketches = materialize(rows.mapInArrow(
        sketch, "key long, n_shingles long, sum1 long, sum2 long, near array<long>"))
    filled = sketches.where("n_shingles > 0")
    # Stored, so that Spark can split the rows of a text that very many documents share.
    equal = materialize(filled.groupBy("n_shingles", "sum1", "sum2").agg(F.min("key").alias("first")))
    # Equal sets are compared once, by their first document.
    firsts = filled.join(equal.select(F.col("first").alias("key")), "key", "left_semi")
    candidates = components(candidate_edges(firsts))
    links = components(confirmed_edges(rows, candidates, filled.select("key", "n_shingles"), percent))
    named = materialize(equal.join(links.withColumnRenamed("node", "first"), "first", "left")
                        .select("n_shingles", "sum1", "sum2", F.coalesce("component", "first").alias("group")))
    groups = filled.select("key", "n_shingles", "sum1", "sum2").join(named, ["n_shingles", "sum1", "sum2"]) \
        .select("key", "n_shingles", "group") \
        .unionByName(sketches.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("group")))
    ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
    return (groups.join(ids, "key")
            .join(ids.select(F.col("key").alias("group"), F.col("id").alias("component_id")), "group")
            .select(F.col("key").alias("row_key"), F.col("id").alias("doc_id"), "n_shingles", "component_id",
                    (F.col("key") == F.col("group")).alias("kept")))
