"""Pack tokenized documents into training sequences of a fixed length, best fit decreasing.

Tasks tokenize their documents and cut only those longer than a sequence. The pieces (not the
texts) are dealt evenly over packing tasks by hash and sorted by length there; each task keeps the
room left in its open sequences in a segment tree and puts every piece into the tightest one that
holds it. A packing task handles ``PACK_TOKENS`` tokens, thousands of full sequences, so the few
half-empty ones at its end do not count.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from firmmatch.plans.materialize import materialize

SEQUENCE = 1024
END_ID = 2
PACK_TOKENS = 64 << 20

#: Where the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{100000}")

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", sequence_id long, offset long"


class OpenSequences:
    """Open sequences by room left, under a segment tree that finds the tightest fit."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(room + 1)]

    def push(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def pop_tightest(self, least: int) -> tuple[int, int] | None:
        """Take out the sequence with the smallest room of at least ``least``, in logarithmic time."""
        node = self.leaves + least
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()

    def _add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Ids of a byte-level BPE tokenizer file, as the tokenizers library gives them with its default settings.

    tiktoken gives the same ids several times faster, but fails on very long white space, whose texts
    go to the tokenizers library.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            from tokenizers import Tokenizer

            return Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, room: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer_path)
    for batch in batches:
        rows: list[tuple] = []
        texts = batch.column("text")
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            ids = np.array(encoder.ids(texts[i].as_py() or "") + [end_id], "<u4")
            first = len(ids) % room or room
            cuts = [0, *range(first, len(ids) + 1, room)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def _pack(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    base, made = TaskContext.get().partitionId() << 40, 0
    tree = OpenSequences(room)
    for batch in batches:
        sequences, offsets = [], []
        for length in batch.column("length").to_pylist():
            if (fit := tree.pop_tightest(length)) is None:
                fit = room, made
                made += 1
            left, sequence = fit
            sequences.append(base + sequence)
            offsets.append(room - left)
            if left > length:
                tree.push(left - length, sequence)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
            [*batch.schema.names, "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its text's token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    A document longer than ``room`` is cut into pieces of ``room`` tokens, the first of which may be
    shorter. Repeated rows and rows without a ``doc_id`` are packed one by one. No documents give no
    rows. ``tokenizer_path``, a byte-level BPE file of the tokenizers library, must be readable on every executor.
    """
    pieces = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _tokenize(batches, tokenizer_path, end_id, room), _PIECES
        ),
        "pieces",
    )
    total = pieces.agg(F.sum("length")).first()[0] or 0
    return (
        pieces.repartition(max(1, math.ceil(total / PACK_TOKENS)), F.xxhash64("doc_id", "piece", "ids_crc32"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(lambda batches: _pack(batches, room), _PACKED)
    )
