"""Language of texts by cross-parsing against labelled text.

For every language, a suffix automaton of sample text finds the longest parts
of a new text that occur in the sample. Cutting the text greedily into such
parts takes few phrases if the text is of that language, and many otherwise;
the language with the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelwright.llm.rows import unused_name
from reelwright.llm.words import sliced

UNKNOWN = "und"
# Bound of the sample that is learnt per language: so many whole documents, the
# last of them that which reaches so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 40, 20_000
# Texts are parsed in parts of so many characters, all parts side by side.
PART = 512
# Characters that are held at once.
SLICE = 1 << 19


def normal_letters(text: str) -> str:
    """Lower-case letters, with all between them as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every part of ``text``; 0 is the start."""
    steps: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


class Parser:
    """Counts the phrases that texts take in each language, many texts at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [normal_letters(text) for _, text in samples]
        letters = sorted(set("".join(texts)) - {" "})
        codes = {" ": 0} | {c: k + 2 for k, c in enumerate(letters)}
        # Character codes: 0 for what is no letter, 1 for letters that no sample has.
        self.codes = np.array([chr(k).isalpha() for k in range(0x110000)], np.uint16)
        for c, k in codes.items():
            for form in {c, c.upper()}:
                if len(form) == 1:
                    self.codes[ord(form)] = k
        # One table for all languages: states are the places of their rows.
        width, tables, base, self.starts = len(letters) + 2, [np.zeros(0, np.int32)], 0, []
        for text in texts:
            steps = suffix_automaton(text)
            self.starts.append(base * width)
            table = np.zeros((len(steps), width), np.int32)
            for row, to in zip(table, steps):
                for c, target in to.items():
                    row[codes[c]] = (base + target) * width
            tables.append(table.ravel())
            base += len(steps)
        self.table = np.concatenate(tables)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per language and text, and the letters of each text."""
        found = np.zeros((len(self.languages), len(texts)), np.int64)
        letters = np.zeros(len(texts), np.int64)
        slices = ((k, t[a:a + SLICE]) for k, t in enumerate(texts) for a in range(0, len(t), SLICE))
        held: list[tuple[int, str]] = []
        size = 0
        for k, part in slices:
            held.append((k, part))
            size += len(part)
            if size >= SLICE:
                self._add(held, found, letters)
                held, size = [], 0
        if held:
            self._add(held, found, letters)
        return found, letters

    def _add(self, held: list[tuple[int, str]], found: np.ndarray, letters: np.ndarray) -> None:
        codes = self.codes[np.frombuffer("".join(t for _, t in held).encode("utf-32-le", "replace"), np.uint32)]
        text = np.repeat([k for k, _ in held], [len(t) for _, t in held])
        keep = codes > 0
        letters += np.bincount(text[keep], minlength=len(letters))
        keep[1:] |= codes[:-1] > 0
        codes, text = codes[keep], text[keep]
        if not len(codes) or not self.languages:
            return
        # Parts of one text each, the longest first, as columns.
        size = np.bincount(text, minlength=len(letters))
        begin = np.cumsum(size) - size
        count = -(-size // PART)
        owner = np.repeat(np.arange(len(size)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        start = begin[owner] + nth * PART
        length = np.minimum(PART, size[owner] - nth * PART)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        padded = np.r_[codes, np.zeros(PART, codes.dtype)]
        columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, PART)[start].T)
        active = np.searchsorted(-length, -np.arange(PART), "left")
        for k, root in enumerate(self.starts):
            state = np.full(len(owner), root, np.int32)
            phrases = np.ones(len(owner), np.int32)
            for at in range(int(length[0])):
                n = active[at]
                c = columns[at, :n]
                to = self.table.take(state[:n] + c)
                ended = to == 0
                phrases[:n] += ended
                # The letter that does not fit begins the next phrase; if no phrase has it, it is one.
                again = self.table.take(np.int32(root) + c[ended])
                to[ended] = np.where(again == 0, root, again)
                state[:n] = to
            found[k] += np.bincount(owner, phrases, minlength=len(size)).astype(np.int64)


@lru_cache(1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def language_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """Sample text of each language: whole labelled documents, chosen by a hash of their id.

    Those that are longer than a tenth of the sample come last, so they only
    teach languages with few others. Rows without a label or a letter teach nothing.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")) \
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("lot"),
                (10 * F.length(text_col) > SAMPLE_CHARS).alias("long"))
    first = Window.partitionBy("lang").orderBy("long", "lot", "text")
    before = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy("n")) - F.length("text")
    chosen = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCS) \
        .withColumn("before", before).where(F.col("before") < SAMPLE_CHARS)
    texts = chosen.groupBy("lang").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    return tuple(sorted((r["lang"], " ".join(r["texts"])) for r in texts.collect()))


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of each whole text: the columns ``keep``, ``lang_pred`` and ``score``.

    ``lang_pred`` is a language of ``samples``, or ``und`` where the text is
    null or has no letter, or nothing was learnt. ``score`` runs from 0 to 1:
    0 for ``und``, 0.5 where two languages fit alike, 1 where only one is
    known. On a tie the language that comes first by name wins.
    """
    schema = docs.select(*keep).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = parser(samples)
        for batch in sliced(batches):
            found, letters = own.phrases([t or "" for t in batch[len(keep)].to_pylist()])
            if len(samples):
                ranked = np.sort(found, axis=0)
                best = np.array(own.languages, object)[found.argmin(axis=0)]
                score = ranked[1] / np.maximum(1, ranked[0] + ranked[1]) if len(samples) > 1 else np.ones(len(letters))
            else:
                best, score = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
            best[letters == 0] = UNKNOWN
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(best, pa.string()), pa.array(np.where(best == UNKNOWN, 0.0, score))],
                [*keep, "lang_pred", "score"])

    texts = docs.select(*keep, F.col(text_col).alias(unused_name(docs, "text")))
    return texts.mapInArrow(identify, StructType([*schema.fields, StructField("lang_pred", StringType()),
                                                  StructField("score", DoubleType())]))
