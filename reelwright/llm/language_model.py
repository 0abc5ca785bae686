"""Probability of texts under a Katz backoff model of word pairs, words and spelling.

A word is judged by the word before it, if the two were seen together, or else
by itself, or else by its letters, from sequences of ``ORDER`` down to single
ones. Each level gives its counts, discounted by Good-Turing, to what it has
seen, and leaves the rest to the next shorter one, with weights that make all
chances add up to one.

Every word, and the beginning of a text, counts as a word before. There are nearly
as many different pairs as words in a text, so texts are handled in slices, whose
words are numbered once. A slice names each of its words and pairs once, in arrays
that are dealt by their hashes into groups. A group of pairs adds them up over all
slices, a group of words looks them up, and both answer each slice in the order of
its question. No table of pairs or words is sent to all tasks. Only what has a fixed
size is: the letter table with ``SYMBOLS`` to the power of ``ORDER`` entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.words import hashes_at, sliced, word_hashes, word_places
from reelwright.session import fresh_location
from reelwright.sources.sinks import remove_folder

# Letters are bytes. The most frequent get a symbol of their own, the others
# share the last one; symbol 0 stands before and after each word.
ORDER, SYMBOLS = 4, 48
# Counts up to this are discounted.
RARE = 5
# Pairs are counted in groups of about so many.
GROUP_PAIRS = 500_000
# Slices meet what they asked for in so many parts, one after another, so that the disks hold one part's shuffle.
PARTS = 3
# The end of a text is a word of its own that no text can hold.
END_WORD = b"\n"
END_HASH = int(hashes_at(np.frombuffer(END_WORD, np.uint8), np.array([0]), np.array([1])).view(np.int64)[0])


def discounts(sizes: dict[int, int]) -> list[float]:
    """Good-Turing factors for the counts 0 to ``RARE``; ``sizes`` says how many things have each count, up to one more.

    Where the sizes do not fall as the estimate needs, a count keeps its weight.
    """
    factors = [1.0] * (RARE + 1)
    last = (RARE + 1) * sizes.get(RARE + 1, 0) / sizes[1] if sizes.get(1) else 1.0
    for r in range(1, RARE + 1):
        if sizes.get(r) and sizes.get(r + 1) and last < 1:
            d = ((r + 1) * sizes[r + 1] / (r * sizes[r]) - last) / (1 - last)
            factors[r] = d if 0 < d < 1 else 1.0
    return factors


def kept(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    """What is left of each count after its discount."""
    return counts * np.array([*factors, 1.0])[np.minimum(counts, RARE + 1)]


def backed_off(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chances of each symbol (columns) after each history (rows), from counts and the chances of the shorter history."""
    factor = np.array(discounts(dict(enumerate(np.bincount(counts[counts <= RARE + 1], minlength=RARE + 2).tolist()))))
    total = counts.sum(1, keepdims=True)
    chance = (counts * factor[np.where(counts <= RARE, counts, 0)] / np.maximum(total, 1)).astype(np.float32)
    left = 1 - chance.sum(1, keepdims=True)
    unseen = np.where(counts == 0, lower, 0)
    rest = unseen.sum(1, keepdims=True)
    # A history whose counts were not discounted gives up the weight of one more count.
    tight = (left < 1e-6) & (rest > 0)
    chance *= np.where(tight, total / (total + 1), 1)
    left = np.where(tight, 1 / (total + 1), left)
    chance += unseen * np.where(rest > 0, left / np.maximum(rest, 1e-30), 0)
    return (chance / chance.sum(1, keepdims=True)).astype(np.float32)


def bytes_of_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words end to end, and where each starts (one more entry than words)."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def symbol_rows(words: pa.Array, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of every word and the end of each: its history and itself as one number, and its word."""
    data, offsets = bytes_of_words(words)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size + ORDER)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(size + ORDER) - size - ORDER, size + ORDER)
    letter = (at >= ORDER - 1) & (at < np.repeat(size, size + ORDER) + ORDER - 1)
    codes = np.zeros(len(owner), np.int64)
    codes[letter] = symbol[data]
    gram = np.zeros(len(owner) - ORDER + 1, np.int64)
    for k in range(ORDER):
        gram = gram * SYMBOLS + codes[k:k + len(gram)]
    real = at[ORDER - 1:] >= ORDER - 1
    return gram[real], owner[ORDER - 1:][real]


def word_counts(docs: DataFrame) -> DataFrame:
    """Every different word of ``docs``: ``word`` and ``count``, its tokens in the rows that are learnt from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, starts, ends, at = word_places(batch["text"])
            learnt = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), np.diff(at))
            _, first, group = np.unique(hashes_at(data, starts, ends), return_index=True, return_inverse=True)
            lowered = (data + 32 * ((data >= 65) & (data <= 90))).astype(np.uint8).tobytes()
            words = [lowered[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            n = np.bincount(group, learnt, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*words, END_WORD], pa.binary()),
                 pa.array(np.r_[n, int(batch["learn"].to_numpy(zero_copy_only=False).sum())])], ["word", "count"])

    found = docs.select("learn", "text").mapInArrow(count, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers in as many bytes as the largest needs, that many being the first byte.

    The lowest bytes of all come first, then the next: they compress better like that.
    """
    width = max(1, (int(numbers.view(np.uint64).max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: pa.BinaryScalar) -> np.ndarray:
    found = np.frombuffer(data.as_buffer(), np.uint8)
    width = int(found[0])
    numbers = np.zeros(((len(found) - 1) // width, 8), np.uint8)
    numbers[:, :width] = found[1:].reshape(width, -1).T
    return numbers.view(np.int64).ravel()


def pieces(numbers: np.ndarray, sizes: list[int]) -> pa.Array:
    """``numbers`` cut into packed pieces of these sizes."""
    ends = np.cumsum(sizes, dtype=np.int64).tolist()
    return pa.array([packed(numbers[end - size:end]) for end, size in zip(ends, sizes)], pa.binary())


def dealt(name: int, groups: int, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """The sorted ``hashes`` of a slice, and ``columns`` that go with them, in one row for each group of hashes."""
    group, sizes = np.unique((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), return_counts=True)
    columns = {"hashes": hashes, **columns}
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(group), name)), pa.array(group.view(np.int64)),
                                       *(pieces(c, sizes.tolist()) for c in columns.values())], ["slice", "group", *columns])


def text_slices(docs: DataFrame) -> DataFrame:
    """The texts in slices, one row for each, named by its first key; the other columns are packed numbers.

    ``tokens`` are all tokens in order, ``size`` many, as places in ``words``,
    the hashes of the different ones. The texts have their ``keys``, ``learn``,
    and ``starts``, the places of their first tokens.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found, at = word_hashes(batch["text"])
            words, tokens = np.unique(np.insert(found, at[1:], np.array([END_HASH]).view(np.uint64)), return_inverse=True)
            columns = {"keys": batch["key"].to_numpy(), "learn": batch["learn"].to_numpy(zero_copy_only=False).astype(np.int64),
                       "starts": (at + np.arange(len(at)))[:-1], "words": words, "tokens": tokens}
            yield pa.RecordBatch.from_arrays([batch["key"][:1], pa.array([len(tokens)]), *(pa.array([packed(c)]) for c in columns.values())],
                                             ["slice", "size", *columns])

    return docs.select("key", "learn", "text").mapInArrow(
        number, "slice long, size long, keys binary, learn binary, starts binary, words binary, tokens binary")


def slice_pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a slice's different pairs in order, and for each token which of them it ends.

    The end of a text is also what comes before the next one's first word, and
    the last before the first.
    """
    hashes = words.view(np.uint64)[tokens]
    before = np.roll(hashes, 1)
    return np.unique((before << np.uint64(1) | before >> np.uint64(63)) ^ hashes, return_inverse=True)


def pair_counts(slices: DataFrame, groups: int) -> DataFrame:
    """For each ``slice`` and ``group`` of pairs, how often its pairs occur in all rows that are learnt from.

    The packed ``pairs`` follow the order of the hashes. Each is twice the
    count, and one more in a single one of the slices that have the pair, so
    that sums over different pairs can be taken where their words are known.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *columns in zip(*(batch[c] for c in ("slice", "learn", "starts", "words", "tokens"))):
                learn, starts, words, tokens = map(unpacked, columns)
                pairs, at = slice_pairs(words, tokens)
                n = np.bincount(at, np.repeat(learn, np.diff(starts, append=len(tokens))))
                yield dealt(name.as_py(), groups, pairs, n=n.astype(np.int64))

    def count(asked: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in asked["hashes"]]
        different, at = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpacked(n) for n in asked["n"]])).astype(np.int64)
        one = np.empty(len(different), np.int64)
        one[at] = np.arange(len(at))
        answer = 2 * counts[at]
        answer[one] += 1
        return pa.table({"slice": asked["slice"], "group": asked["group"], "pairs": pieces(answer, [len(p) for p in parts])})

    asked = slices.select("slice", "learn", "starts", "words", "tokens").mapInArrow(
        ask, "slice long, group long, hashes binary, n binary")
    return asked.groupBy("group").applyInArrow(count, "slice long, group long, pairs binary")


def word_values(slices: DataFrame, words: DataFrame, groups: int) -> DataFrame:
    """For each ``slice`` and ``group`` of words, the columns of ``words``, packed in the order of the hashes."""
    columns = [c for c in words.columns if c != "hash"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, hashes in zip(batch["slice"], batch["words"]):
                yield dealt(name.as_py(), groups, unpacked(hashes))

    def answer(asked: pa.Table, found: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in asked["hashes"]]
        hashes = found["hash"].to_numpy()
        order = np.argsort(hashes)
        at = order[np.searchsorted(hashes, np.concatenate([*parts, hashes[:0]]), sorter=order)]
        return pa.table({"slice": asked["slice"], "group": asked["group"],
                         **{c: pieces(found[c].to_numpy()[at], [len(p) for p in parts]) for c in columns}})

    asked = slices.select("slice", "words").mapInArrow(ask, "slice long, group long, hashes binary")
    group = F.shiftright(F.shiftrightunsigned("hash", 32) * F.lit(groups), 32).alias("of")
    return asked.groupBy("group").cogroup(words.select(group, "*").groupBy("of")).applyInArrow(
        answer, ", ".join(["slice long, group long", *(f"{c} binary" for c in columns)]))


def rare_pairs(pairs: DataFrame) -> DataFrame:
    """The column ``count`` of all different pairs that are rare enough to matter for discounts, added up to ``n``."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(RARE + 2, np.int64)
            for pairs in map(unpacked, batch["pairs"]):
                own = pairs[pairs & 1 == 1] >> 1
                n += np.bincount(own[own <= RARE + 1], minlength=RARE + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["count", "n"])

    return pairs.select("pairs").mapInArrow(rare, "count long, n long").where("count > 0").groupBy("count").agg(F.sum("n").alias("n"))


def letter_model(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of every byte, and the logarithm of each letter's chance after its history, from the known words."""
    known = words.where("count > 0").select("word")

    def bytes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch["word"].to_pylist()), np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(np.bincount(data, minlength=256))], ["k", "n"])

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, n = np.unique(symbol_rows(batch["word"], symbol)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["k", "n"])

    def summed(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = rows.groupBy("k").agg(F.sum("n").alias("n")).toArrow()
        return table["k"].to_numpy(), table["n"].to_numpy()

    symbol = np.full(256, SYMBOLS - 1)
    byte, n = summed(known.mapInArrow(bytes_of, "k long, n long"))
    frequent = byte[np.lexsort((byte, -n))][:SYMBOLS - 2]
    symbol[frequent] = np.arange(1, len(frequent) + 1)
    counts = np.zeros(SYMBOLS ** ORDER, np.int32)
    gram, n = summed(known.mapInArrow(grams_of, "k long, n long"))
    counts[gram] = np.minimum(n, np.iinfo(np.int32).max)
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for k in range(1, ORDER + 1):
        own = counts.reshape(-1, SYMBOLS ** k).sum(0).reshape(-1, SYMBOLS)
        chance = backed_off(own, np.tile(chance, (len(own) // len(chance), 1)))
    shared = max(1, 256 - len(frequent))
    table = np.log10(chance)
    table[:, -1] -= math.log10(shared)
    return symbol, table.ravel()


def spelled(words: DataFrame, symbol: np.ndarray, table: np.ndarray) -> DataFrame:
    """``hash`` and ``count`` of the words, and ``spelling``, the logarithm of their chance by their letters alone."""
    model = words.sparkSession.sparkContext.broadcast((symbol, table))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, table = model.value
        for batch in batches:
            gram, owner = symbol_rows(batch["word"], symbol)
            chance = np.bincount(owner, table[gram], len(batch)).astype(np.float32)
            data, offsets = bytes_of_words(batch["word"])
            hashes = hashes_at(data, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch["count"], pa.array(chance)], ["hash", "count", "spelling"])

    return words.select("word", "count").mapInArrow(spell, "hash long, count long, spelling float")


def in_slices(slices: DataFrame, pairs: DataFrame, words: DataFrame, groups: int,
              work: Callable[[dict[str, np.ndarray]], pa.Table], schema: str) -> list[DataFrame]:
    """``work`` done on each slice: its own columns, its ``pairs`` and its rows of ``words``; one table for each part."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        return work({c: np.concatenate([unpacked(x) for x in rows[c].drop_null()])
                     for c in rows.column_names if c not in ("slice", "group")})

    def part(k: int) -> DataFrame:
        own, known = (t.where(F.pmod(F.hash("slice"), F.lit(PARTS)) == k) for t in (slices, pairs))
        return own.unionByName(known, allowMissingColumns=True).unionByName(
            word_values(own, words, groups), allowMissingColumns=True).groupBy("slice").applyInArrow(run, schema)

    return [part(k) for k in range(PARTS)]


def history_sums(slices: DataFrame, pairs: DataFrame, words: DataFrame, groups: int,
                 chance: Callable[[np.ndarray], np.ndarray], factors: list[float]) -> list[DataFrame]:
    """Sums over the different pairs that begin with a word (``hash``), to be added up over all rows.

    ``total`` sums up their counts, ``kept`` what the discounts ``factors`` leave
    of them, and ``covered`` the chances of their second words alone, which
    ``chance`` tells from the words' counts.
    """

    def add_up(own: dict[str, np.ndarray]) -> pa.Table:
        different, at = slice_pairs(own["words"], own["tokens"])
        one = np.empty(len(different), np.int64)
        one[at] = np.arange(len(at))
        counted = (own["pairs"] & 1 == 1) & (own["pairs"] > 1)
        one, n = one[counted], own["pairs"][counted] >> 1
        before, after = np.roll(own["tokens"], 1)[one], own["tokens"][one]
        total, left, covered = (np.bincount(before, x, len(own["words"])).astype(float)
                                for x in (n, kept(n, factors), chance(own["count"])[after]))
        seen = np.flatnonzero(total)
        return pa.table({"hash": own["words"][seen], "total": total[seen], "kept": left[seen], "covered": covered[seen]})

    return in_slices(slices.select("slice", "words", "tokens"), pairs, words.select("hash", "count"), groups, add_up,
                     "hash long, total double, kept double, covered double")


def histories(sums: DataFrame, unseen: float) -> DataFrame:
    """What each word (``hash``) that was seen before another is worth there, as logarithms.

    ``weight`` is what the counts of its pairs are divided by, and ``rest`` the
    factor for words that were never seen after it. ``unseen`` is the chance of
    all words that were never seen.
    """
    sums = sums.groupBy("hash").agg(*(F.sum(c).alias(c) for c in ("total", "kept", "covered")))
    # A history whose counts were not discounted gives up the weight of one more count.
    left = F.when(F.col("total") - F.col("kept") > 1e-6, F.col("total") - F.col("kept")).otherwise(1.0)
    weight = F.col("kept") + left
    return sums.select("hash", F.log10(weight).alias("weight"), F.log10(
        left / weight / F.greatest(1 - F.col("covered"), F.lit(unseen))).alias("rest"))


def stored(path: str, *parts: DataFrame) -> DataFrame:
    """``parts`` written one after another to a new folder, and read back as one table.

    Nothing reads a shuffle again once its part is written, so Spark removes it then.
    Python gets a few slices at a time, since each is a row of some megabytes.
    """
    spark = parts[0].sparkSession
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(parts[0].schema).parquet(path)


def score_texts(docs: DataFrame, key: str, learn: Column, text_col: str = "text") -> DataFrame:
    """The probability of every whole text, as a logarithm to base 10.

    ``key`` names a column of whole numbers that is unique in ``docs``, and
    ``learn`` says which rows the model learns from. Tokens are the words, with
    A-Z in lower case, and then one end. Returns ``key``, ``n_tokens``,
    ``n_known`` (tokens that the learnt rows have), ``train_tokens``,
    ``base_score`` (with half a count added to every word, the simplest model),
    ``score``, and ``spelled_score``. The first two take all unknown words as
    one and the same; the last also asks which unknown word it is, by its
    letters. Both know the word before. Null and empty texts are one end. If nothing is learnt, all words
    are unknown and all bytes equally likely.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    spark = docs.sparkSession
    # Each table is removed when nothing reads it any more.
    spelt_at, words_at, slices_at, pairs_at, sums_at, all_at, scores_at = (fresh_location(spark, "words") for _ in range(7))
    words = stored(spelt_at, word_counts(rows))
    words = stored(words_at, spelled(words, *letter_model(words)))
    remove_folder(spark, spelt_at)
    total, types, mass = words.where("count > 0").agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.pow(F.lit(10.0), "spelling")), F.lit(0.0))).first()
    sizes = {r["count"]: r["n"] for r in words.where(F.col("count").between(1, RARE + 1)).groupBy("count").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    factors = discounts(sizes)
    left = sum((1 - factors[r]) * r * sizes.get(r, 0) for r in range(1, RARE + 1))
    # Without discounts, unseen words get the weight of one more count.
    weight = total + (left == 0)
    unseen = (left or 1) / weight

    def chance(count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, kept(count, factors) / weight, unseen)

    slices = stored(slices_at, text_slices(rows))
    groups = 1 + slices.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // GROUP_PAIRS
    pairs = stored(pairs_at, pair_counts(slices, groups))
    pair_factors = discounts({r["count"]: r["n"] for r in rare_pairs(pairs).collect()})
    sums = stored(sums_at, *history_sums(slices, pairs, words, groups, chance, pair_factors))
    spelling = F.when(F.col("count") > 0, 0.0).otherwise(F.col("spelling") - math.log10(max(1e-12, 1 - mass)))
    words = stored(all_at, words.withColumn("spelling", spelling).join(histories(sums, unseen), "hash", "left")
                   .fillna(0.0, ["weight", "rest"]))
    remove_folder(spark, words_at)
    remove_folder(spark, sums_at)

    def score(own: dict[str, np.ndarray]) -> pa.Table:
        tokens, count, pairs = own["tokens"], own["count"], own["pairs"] >> 1
        weight, rest, letters = (own[c].view(float) for c in ("weight", "rest", "spelling"))
        before, at = np.roll(tokens, 1), slice_pairs(own["words"], tokens)[1]
        together = np.log10(np.where(pairs > 0, kept(pairs, pair_factors), 1.0))
        value = np.where((pairs > 0)[at], together[at] - weight[before], np.log10(chance(count))[tokens] + rest[before])
        base = np.log10((count + 0.5) / (total + 0.5 * (types + 1)))
        n, known, base, value, letters = (np.add.reduceat(x, own["starts"]) for x in (
            np.ones(len(tokens), np.int64), (count > 0).astype(np.int64)[tokens], base[tokens], value, letters[tokens]))
        return pa.table({"key": own["keys"], "n_tokens": n, "n_known": known, "train_tokens": np.full(len(n), total),
                         "base_score": base, "score": value, "spelled_score": value + letters})

    scores = stored(scores_at, *in_slices(
        slices.select("slice", "keys", "starts", "words", "tokens"), pairs, words, groups, score,
        "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double, spelled_score double"))
    for path in (slices_at, pairs_at, all_at):
        remove_folder(spark, path)
    return scores
