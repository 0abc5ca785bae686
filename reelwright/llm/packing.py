"""Token sequences of one length, packed from whole documents with little padding.

Documents are tokenised and cut where they exceed a sequence. The pieces are
dealt at random into groups of bounded size, and each group is packed on its
own by first-fit decreasing: the longest piece goes first, each into the first
sequence with room, which a tournament tree over the free room finds.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.rows import with_row_key
from reelwright.llm.words import sliced

# Pieces that are packed together.
GROUP_PIECES = 8192
# How byte-level tokenizers split text before they join bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` file, in the library that encodes texts fastest."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Such files write a printable byte as its character and the others, in order, as those from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def encoding(tokenizer_file: str) -> tiktoken.Encoding:
    return byte_encoding(tokenizer_file)


class FirstFit:
    """Sequences with free room, as the leaves of a tree whose inner nodes hold the most room below them."""

    def __init__(self, leaves: int, room: int):
        self.size = 1 << max(0, leaves - 1).bit_length()
        self.tree = [room] * (2 * self.size)

    def place(self, length: int) -> int:
        """Takes ``length`` from the first sequence that has it free, and returns that sequence."""
        tree, node = self.tree, 1
        while node < self.size:
            node *= 2
            if tree[node] < length:
                node += 1
        tree[node] -= length
        found = node - self.size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return found


def place_pieces(lengths: list[int], room: int) -> list[tuple[int, int, int, int]]:
    """Where each piece goes: (piece, its part's start, length, sequence), sequence by sequence.

    After first-fit decreasing, the emptiest sequences are dissolved: their
    pieces are cut to fill what the other sequences have left.
    """
    fit = FirstFit(len(lengths), room)
    held: list[list[tuple[int, int, int]]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = fit.place(lengths[piece])
        if at == len(held):
            held.append([])
        held[at].append((piece, 0, lengths[piece]))
    free = [room - sum(p[2] for p in h) for h in held]
    order = sorted(range(len(held)), key=lambda i: (free[i], i))
    a = 0
    while a < len(order):
        last = order[-1]
        if free[order[a]] == 0 or a == len(order) - 1:
            a += 1
            continue
        piece, start, length = held[last].pop()
        taken = min(length, free[order[a]])
        held[order[a]].append((piece, start, taken))
        free[order[a]] -= taken
        if taken < length:
            held[last].append((piece, start + taken, length - taken))
        free[last] += taken
        if not held[last]:
            order.pop()
    return [(*part, k) for k, at in enumerate(order) for part in held[at]]


PIECES = "row_key long, doc_id {}, start long, length long, doc_tokens long, ids binary"


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   room: int = 2048, end_id: int = 1, key: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most ``room`` tokens.

    Every document is its tokens and then ``end_id``; null and empty texts are
    only that. The names of special tokens in a text give those tokens, as the
    file's own library does it. Returns one row per piece: the document's key (``row_key``) and
    id, ``start`` (its tokens before the piece), ``length``, ``doc_tokens``,
    ``ids`` (the piece's token ids as little-endian unsigned 32-bit numbers),
    ``sequence_id``, and ``offset`` in the sequence, without gaps from 0. Each
    token lies in exactly one piece. Rows that repeat an id are documents of
    their own.
    """
    if key is None:
        docs, key = with_row_key(docs, id_col)
    kind = dict(docs.dtypes)[id_col]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_file).encode
        for batch in sliced(batches):
            ids = [array("I", [*encode(t or "", allowed_special="all"), end_id]).tobytes() for t in batch["text"].to_pylist()]
            cuts = [(k, a) for k, t in enumerate(ids) for a in range(0, len(t), 4 * room)]
            row = pa.array([c[0] for c in cuts], pa.int64())
            parts = [ids[k][a:a + 4 * room] for k, a in cuts]
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(row), batch["doc_id"].take(row), pa.array([a // 4 for _, a in cuts], pa.int64()),
                 pa.array([len(p) // 4 for p in parts], pa.int64()),
                 pa.array([len(ids[k]) // 4 for k, _ in cuts], pa.int64()), pa.array(parts, pa.binary())],
                ["row_key", "doc_id", "start", "length", "doc_tokens", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for group in in_groups(batches, GROUP_PIECES):
            placed = place_pieces(group["length"].to_pylist(), room)
            piece, start, length, sequence = (np.array(x, np.int64) for x in zip(*placed))
            before = np.cumsum(length) - length
            first = np.r_[True, sequence[1:] != sequence[:-1]]
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            ids = group["ids"].to_pylist()
            cut = [ids[p][4 * a:4 * (a + n)] for p, a, n, _ in placed]
            rows = group.take(pa.array(piece))
            yield pa.RecordBatch.from_arrays(
                [*(rows[c].combine_chunks() for c in ("row_key", "doc_id")),
                 pa.array(rows["start"].to_numpy() + start), pa.array(length), rows["doc_tokens"].combine_chunks(),
                 pa.array(cut, pa.binary()), pa.array(sequence + next_id), pa.array(offset)],
                ["row_key", "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])
            next_id += int(sequence[-1]) + 1

    schema = PIECES.format(kind)
    pieces = docs.select(F.col(key).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(tokenise, schema)
    # The order within a partition is fixed, so that a task that runs again packs alike.
    lot = F.xxhash64("row_key", "start")
    return (pieces.repartition(lot).sortWithinPartitions(lot, "row_key", "start")
            .mapInArrow(pack, schema + ", sequence_id long, offset long"))


def in_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches, in tables of ``rows`` rows and a shorter last one."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        while n + len(batch) >= rows:
            held.append(batch[:rows - n])
            yield pa.Table.from_batches(held)
            batch, held, n = batch[rows - n:], [], 0
        if len(batch):
            held.append(batch)
            n += len(batch)
    if held:
        yield pa.Table.from_batches(held)
