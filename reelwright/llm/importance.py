"""Draw documents that look like a target, by the weight of their hashed words.

Runs of words are hashed to buckets. A bucket is worth the more, the more
often it occurs in the target than in the documents; a document's weight is
the mean over its runs, and a random share added to it makes the draw a
sample instead of a list of the best.

Words are found by an Aho-Corasick automaton that holds the words a task has
met, each between two spaces, with its checksum and length. Those of adjacent
words give the checksum of a run without its text being read again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.rows import with_position, with_row_key
from reelwright.llm.words import sliced, text_bytes
from reelwright.session import materialize

# What parts words: all ASCII but digits and letters. A-Z become lower case.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:48] = LETTERS[58:97] = LETTERS[123:128] = 32
LETTERS[65:91] = np.arange(97, 123)
# Words in a task's automaton; others are hashed where they stand.
MOST_WORDS = 100_000


class Dictionary:
    """Words with their checksums and lengths, in an automaton that grows with what it reads."""

    def __init__(self) -> None:
        self.words = ahocorasick.Automaton()
        self.matches: np.ndarray

    def payloads(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The CRC-32 of every word; ``data`` has a space before and after each."""
        crcs, known = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
        if self.words.kind == ahocorasick.AHOCORASICK:
            found = np.fromiter(chain.from_iterable(self.words.iter(data.tobytes().decode("latin-1"))), np.int64)
            place = np.searchsorted(ends, found[::2])
            crcs[place], known[place] = found[1::2], True
        missed = np.flatnonzero(~known)
        raw = data.tobytes()
        fresh = {}
        for k, a, b in zip(missed.tolist(), starts[missed].tolist(), ends[missed].tolist()):
            word = raw[a:b]
            if word not in fresh:
                fresh[word] = zlib.crc32(word)
            crcs[k] = fresh[word]
        # Worth building anew only while many words are missed.
        if len(self.words) < MOST_WORDS and 20 * len(missed) > len(starts):
            for word, crc in fresh.items():
                self.words.add_word(f" {word.decode('latin-1')} ", crc)
            self.words.make_automaton()
        return crcs


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the checksums add to that of a longer text in which so many bytes follow."""
    step = 0
    while (lengths >> step).any():
        zeros = bytes(1 << step)
        now = (lengths >> step) & 1 == 1
        out = np.zeros(now.sum(), np.int64)
        for bit in range(32):
            out ^= np.where(crcs[now] >> bit & 1, zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros), 0)
        crcs = crcs.copy()
        crcs[now] = out
        step += 1
    return crcs


def features(texts: pa.Array, dictionary: Dictionary, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksums of all runs of up to ``longest`` words, the text of each, and the number of words per text."""
    data, offsets = text_bytes(texts)
    data = LETTERS[np.insert(data, offsets, 32)]
    edges = np.flatnonzero(np.diff(data != 32)) + 1
    starts, ends = edges[::2], edges[1::2]
    words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    owner = np.repeat(np.arange(len(texts)), words)
    crcs, lengths = dictionary.payloads(data, starts, ends), ends - starts
    runs, owners, run = [crcs], [owner], crcs
    for n in range(1, longest):
        run = moved(run[:-1], lengths[n:] + 1) ^ moved(np.full_like(run[1:], zlib.crc32(b" ")), lengths[n:]) ^ crcs[n:]
        whole = owner[n:] == owner[:len(owner) - n]
        runs.append(run[whole])
        owners.append(owner[n:][whole])
    return np.concatenate(runs), np.concatenate(owners), words


def hashed_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``key``, ``n_words`` and the buckets of all runs of words, two bytes each, of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = Dictionary()
        for batch in sliced(batches):
            crcs, owners, words = features(batch["text"], dictionary, longest)
            found = (crcs % buckets).astype("<u2")[np.argsort(owners, kind="stable")]
            ends = np.cumsum(np.bincount(owners, minlength=len(words)) * 2)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(found)])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(words, pa.int64()), lists],
                                             ["key", "n_words", "features"])

    return docs.mapInArrow(scan, "key long, n_words long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch["features"]:
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    table = hashed.select("features").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one occurrence of each bucket is worth, in thousandths of a natural logarithm."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 10,
             longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more, likelier the more they resemble ``target``.

    ``target`` has a column named as ``text_col``. Returns one row per row of
    ``docs``: its key (``row_key``), its id, ``n_features`` (runs of one to
    ``longest`` words), ``weight``, ``score`` (the weight and the random share that
    the id and ``seed`` give) and ``rank``, from 1 by falling score and, on a tie,
    by id; null for documents not drawn. Texts without words have weight 0.
    Null ids draw as if empty and come last on a tie. ``buckets`` can be 65536
    at most.
    """
    docs, key = with_row_key(docs, id_col)
    hashed = materialize(hashed_features(docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")),
                                         longest, buckets))
    aims = hashed_features(target.select(F.lit(0).cast("long").alias("key"), F.col(text_col).alias("text")),
                           longest, buckets)
    worth = gains(bucket_counts(hashed, buckets), bucket_counts(aims, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u2") for value in batch["features"]]
            sizes = [len(f) for f in found]
            weights = [int(worth[f].sum()) // n if n else 0 for f, n in zip(found, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["n_words"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                ["key", "n_words", "n_features", "weight"])

    weighed = hashed.mapInArrow(weigh, "key long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
    scored = materialize(weighed.join(ids, "key").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))
    ranked = with_position(scored.where(F.col("n_words") >= least_words).select("key", "score"), "rank", [],
                           F.desc("score"), F.col("key"))
    drawn = ranked.where(F.col("rank") <= scored.where(F.col("n_words") >= least_words).count() * percent // 100)
    return scored.join(drawn.select("key", "rank"), "key", "left").select(
        F.col("key").alias("row_key"), F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
