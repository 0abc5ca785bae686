"""Groups of equal documents, found by splitting on successive bytes.

A radix partitioning from the most significant byte on: documents are split
into groups by their first bytes, groups of several documents by the bytes
that follow, and so on, until a group holds one document or all its texts
have ended. Texts are compared themselves, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.rows import with_row_key
from reelwright.session import materialize

# Bytes of the first split, and how many times longer each next one is. Most
# documents are alone after the first; the growth keeps the rounds few for
# long texts.
FIRST_BYTES, GROWTH, MOST_BYTES = 48, 16, 1 << 20


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key: str | None = None) -> DataFrame:
    """The group of equal documents that each document belongs to.

    Texts are equal when they are identical once runs of white space are one
    space; null counts as empty, and all empty texts are equal. Returns one
    row per row of ``docs``: its key (``row_key``), its id, ``keep_id`` (the
    smallest id in the group), ``group_size``, ``kept`` (true for one row of
    each group, also where rows repeat an id) and ``text_sha256`` of the
    normalised text. Null ids count as larger than all others.
    """
    if key is None:
        docs, key = with_row_key(docs, id_col)
    text = normalised(F.col(text_col))
    rows = materialize(docs.select(
        F.col(key).alias("key"), F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"),
        F.substring(F.encode(text, "UTF-8"), 1, FIRST_BYTES).alias("part")))

    def split(groups: DataFrame, size: int, *by: str) -> tuple[DataFrame, DataFrame]:
        """Groups that have ended, as their members, and members of groups to split further.

        The groups are stored before the join: Spark can then split a join
        partition that one very large group fills.
        """
        found = groups.groupBy(*by, "part").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
        members = groups.join(materialize(found.where("n > 1")), [*by, "part"])
        ended = F.length("part") < size
        return members.where(ended).select("key", "first", "n"), members.where(~ended)

    done, open_ones = split(rows.select("key", "part"), FIRST_BYTES)
    # Only members of open groups need their texts from here on.
    texts = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).join(
        open_ones.select("key", F.col("first").alias("group")), "key")
    rest = materialize(texts.select("key", "group", F.encode(normalised(F.col("text")), "UTF-8").alias("rest")))
    finished, at, size = [done], FIRST_BYTES, FIRST_BYTES * GROWTH
    while not rest.isEmpty():
        parts = rest.select("key", "group", F.substring("rest", at + 1, size).alias("part"),
                            F.expr(f"substring(rest, {at + size + 1})").alias("rest"))
        done, open_ones = split(parts, size, "group")
        finished.append(done)
        rest = materialize(open_ones.select("key", F.col("first").alias("group"), "rest"))
        at, size = 0, min(size * GROWTH, MOST_BYTES)
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    ids = rows.select(F.col("key").alias("first"), F.col("id").alias("keep_id"))
    return (rows.drop("part").join(groups, "key", "left")
            .withColumn("first", F.coalesce("first", "key")).join(ids, "first")
            .select(F.col("key").alias("row_key"), F.col("id").alias("doc_id"), "keep_id",
                    F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("key") == F.col("first")).alias("kept"), "text_sha256"))
