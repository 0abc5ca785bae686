"""Groups of documents whose SimHash fingerprints differ in few bits, found by distances to pivots.

Every fingerprint gets a row in a table of its Hamming distances to the same
reference fingerprints, the pivots. Two fingerprints that differ in ``BITS``
bits or fewer have distances to every pivot that differ by no more than that,
so one larger difference discards a pair; only the pairs left are compared
themselves. Pairs meet in regions: a fingerprint has six segments, and few
differing bits leave at least three of them equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.graph import components
from reelwright.llm.rows import with_row_key
from reelwright.session import materialize

SHINGLE_WORDS = 3
SEED = 42
# Fingerprints are linked up to this many differing bits.
BITS = 3
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, dtype=np.uint64)
SEGMENTS = [range(k * 64 // 6, (k + 1) * 64 // 6) for k in range(6)]
MASKS = [sum(1 << bit for segment in kept for bit in segment) for kept in combinations(SEGMENTS, 6 - BITS)]
# A region with more fingerprints is cut by their distances to the first few
# pivots, into cells this wide that overlap by BITS.
CROWDED, CUTS, CELL = 50_000, 4, 4
# Shingles whose bits are counted at once.
PIECE = 1 << 16


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def fingerprint(text: str | None) -> int:
    """Each bit is set if over half the text's shingles have it set in their hash; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, ends[min(SHINGLE_WORDS, len(words)) - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), PIECE):
        bits = np.unpackbits(hashes[a:a + PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([signed(fingerprint(text.as_py())) for text in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["key"], found], ["key", "print"])


def links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of places that connect all fingerprints which links connect.

    Whatever a fingerprint reaches is not looked for again, so a crowd of
    close ones takes about one look at each.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, reached, edges = np.arange(len(prints)), [], []
    while len(rest):
        if not reached:
            reached.append(rest[0])
            rest = rest[1:]
        one = reached.pop()
        near = np.abs(table[rest] - table[one]).max(axis=1) <= BITS
        near[near] = np.bitwise_count(prints[rest[near]] ^ prints[one]) <= BITS
        found = rest[near].tolist()
        edges += [(one, other) for other in found]
        reached += found
        rest = rest[~near]
    return edges


def link_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for region in batch["members"]:
            members = region.values
            keys = members.field("first").to_numpy()
            edges = np.array(links(members.field("print").to_numpy().view(np.uint64)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[edges[:, 0]]), pa.array(keys[edges[:, 1]])], ["a", "b"])


def crossed(cells: Column, more: Column) -> Column:
    """Every cell cut by every one of ``more``."""
    return F.flatten(F.transform(cells, lambda cell: F.transform(more, lambda c: cell * 64 + c)))


def cells(prints: Column) -> Column:
    """All cells that a fingerprint lies in or reaches; two linked ones always share a cell."""
    out = F.array(F.lit(0).cast("long"))
    for pivot in PIVOTS[:CUTS].tolist():
        distance = F.bit_count(prints.bitwiseXOR(F.lit(signed(pivot))))
        out = crossed(out, F.array_distinct(F.array(F.floor(distance / CELL), F.floor((distance + BITS) / CELL))))
    return out


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Edges ``a``, ``b`` between the numbers ``first`` that connect all linked fingerprints (``print``, distinct)."""
    masked = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(signed(mask))).alias("part"))
                       for k, mask in enumerate(MASKS)])
    rows = prints.select("print", "first", F.explode(masked).alias("m")).select("print", "first", "m.*")
    full = materialize(rows.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded)
                       .select("mask", "part", F.lit(True).alias("full")))
    cut = rows.join(full, ["mask", "part"], "left").withColumn("cell", F.explode(
        F.when(F.col("full"), cells(F.col("print"))).otherwise(F.array(F.lit(0).cast("long")))))
    regions = cut.groupBy("mask", "part", "cell").agg(F.collect_list(F.struct("print", "first")).alias("members"))
    return regions.where(F.size("members") > 1).select("members").mapInArrow(link_regions, "a long, b long")


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: str | None = None,
                         crowded: int = CROWDED) -> DataFrame:
    """The group of documents with close fingerprints that each document belongs to.

    Returns one row per row of ``docs``: its key (``row_key``), its id,
    ``fingerprint`` (a long with the 64 bits) and ``component_id``, the smallest
    id that links reach. Null and empty texts have the fingerprint 0 and are
    linked like any other. Equal fingerprints are compared once, whatever
    their number. Null ids count as larger than all others.
    """
    if key is None:
        docs, key = with_row_key(docs, id_col)
    rows = materialize(docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
                       .mapInArrow(fingerprints, "key long, print long"))
    prints = materialize(rows.groupBy("print").agg(F.min("key").alias("first")))
    groups = components(fingerprint_links(prints, crowded)).withColumnRenamed("node", "first")
    ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
    named = prints.join(groups, "first", "left").select("print", F.coalesce("component", "first").alias("group")) \
        .join(ids.select(F.col("key").alias("group"), F.col("id").alias("component_id")), "group")
    # Stored, so that Spark can split the rows of a fingerprint that very many documents share.
    named = materialize(named.select("print", "component_id"))
    return rows.join(named, "print").join(ids, "key").select(
        F.col("key").alias("row_key"), F.col("id").alias("doc_id"), F.col("print").alias("fingerprint"), "component_id")
