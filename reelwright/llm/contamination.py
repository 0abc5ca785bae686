"""Passages of benchmark items inside documents, found by winnowing.

Both sides are fingerprinted: of every few neighbouring word sequences, only
the one with the smallest hash is kept. A span of ``WINDOW`` words that both
texts share always leaves a common fingerprint, so joining the fingerprints
loses no such span. Documents with a hit are then compared word window by
word window, which extends each hit to the whole shared passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.rows import let, with_row_key
from reelwright.session import materialize

WINDOW = 10
# Words per hashed sequence, and sequences per winnowing step: a shared span
# of SEQUENCE + STEP - 1 words holds a whole step, so its smallest hash.
SEQUENCE = 8
STEP = WINDOW - SEQUENCE + 1
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def runs(array: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over each run of ``length`` neighbouring elements; none if there are fewer.

    Runs of 1, 2, 4, ... elements are joined from halves, and the lengths that
    add up to ``length`` are put together, so each element costs few steps.
    """

    def beside(left: Column, right: Column, gap: int) -> Column:
        count = F.greatest(F.size(right) - gap, F.lit(0))
        return F.zip_with(F.slice(left, 1, count), F.slice(right, gap + 1, count), join)

    def longer(power: Column, size: int, part: Column | None, covered: int) -> Column:
        if length & size:
            part = power if part is None else beside(part, power, covered)
            covered += size
        if covered == length:
            return part
        return let(beside(power, power, size), lambda p: longer(p, 2 * size, part, covered))

    return longer(array, 1, None, 0)


def sequence_hashes(words: Column, length: int) -> Column:
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: runs(h, length, lambda a, b: F.xxhash64(a, b)))


def fingerprints(rows: DataFrame) -> DataFrame:
    """``rows`` without the column ``text``, once for each fingerprint of its words (``print``).

    Only A-Z are lower-cased, as in the comparison of windows: how ``lower``
    writes a capital sigma depends on what stands around the word.
    """
    rest = [c for c in rows.columns if c != "text"]
    lowest = let(words_of(F.translate("text", CAPITALS, CAPITALS.lower())), lambda words: let(
        sequence_hashes(words, SEQUENCE), lambda h: F.array_distinct(runs(h, STEP, lambda a, b: F.least(a, b)))))
    return rows.select(*rest, F.explode(lowest).alias("print"))


def windows(rows: DataFrame, words: Column, length: int) -> DataFrame:
    """One row for each run of ``length`` words: its start (``at``) and hash (``window``)."""
    hashes = let(words, lambda w: sequence_hashes(w, length))
    return rows.select("*", F.posexplode(hashes).alias("at", "window"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", key: str | None = None) -> DataFrame:
    """How many words of each document lie in passages that a benchmark item also has.

    Words are runs of letters and digits (any character beyond ASCII counts as
    a letter), with A-Z in lower case. A document word is hit when it is part
    of ``WINDOW`` consecutive words of an item, or of a whole item that has
    fewer words. Returns one row per row of ``docs``: its key (``row_key``),
    its id, ``n_words``, ``n_hit``, ``n_items`` (different items with a hit),
    ``items_sha256`` (of their ids, sorted as strings and joined by commas)
    and ``contaminated``. Null texts have no words, items without words or
    with a null id match nothing, and rows repeating an item count once.
    Windows are compared by 64-bit hashes.
    """
    if key is None:
        docs, key = with_row_key(docs, id_col)
    rows = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
        .where("item is not null").distinct()
    exact = words_of(F.translate("text", CAPITALS, CAPITALS.lower()))
    items = materialize(items.withColumn("words", exact).where(F.size("words") > 0))
    # Stored, so that Spark knows their size and sends them to all tasks only if they are small.
    prints = materialize(fingerprints(items.select("text")).distinct())
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]
    found = None
    for length in sorted(lengths):
        suspects = rows
        if length == WINDOW:
            hit = materialize(fingerprints(rows).join(prints, "print").select("key").distinct())
            suspects = rows.join(hit, "key")
        own = items if length == WINDOW else items.where(F.size("words") == length)
        passages = materialize(windows(own, F.col("words"), length).select("item", "window").distinct())
        starts = windows(suspects, exact, length).select("key", "at", "window")
        hits = starts.join(passages, "window").select("key", "item", "at", (F.col("at") + length).alias("end"))
        found = hits if found is None else found.unionByName(hits)
    counts = rows.select("key", F.size(words_of(F.lower("text"))).cast("long").alias("n_words"))
    if found is None:
        found = rows.select("key", F.lit("").alias("item"), F.lit(0).alias("at"), F.lit(0).alias("end")).limit(0)
    found = materialize(found)
    spans = found.groupBy("key", "at").agg(F.max("end").alias("end"))
    before = Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest(
        F.col("at"), F.coalesce(F.max("end").over(before), F.lit(0)))))
    totals = covered.groupBy("key").agg(F.sum("new").alias("n_hit"))
    named = found.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("doc_id"))
    none = F.array().cast("array<string>")
    return (counts.join(ids, "key").join(totals, "key", "left").join(named, "key", "left")
            .select(F.col("key").alias("row_key"), "doc_id", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
