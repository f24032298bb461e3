"""Benchmark decontamination: find windows of benchmark words in training documents.

The windows of all benchmark items form a hash set that every task holds while it scans its
documents once. A hit by hash is verified against the window's words. The set's size is bounded:
items beyond ``MAX_WINDOWS`` windows are looked up in further blocks, each adding its hits to those
that the earlier blocks found, so any number of items gives whole results. A block's hits are written
before the next block is read, so that one set at a time is in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmmatch.llm.text import PLAIN_WORDS, slices, window_hashes, word_hashes
from firmmatch.plans.materialize import materialize

WINDOW = 10
MAX_WINDOWS = 2_000_000
_FILTER_BITS = 22


class WindowSet:
    """Windows of benchmark items by length, hash and words."""

    def __init__(self, size: int):
        self.size = size
        self.items: dict[int, dict[bytes, list[str]]] = {}

    def add(self, item: str, text: str) -> None:
        data = np.frombuffer(text.encode(), np.uint8)
        words = word_hashes(data, np.array([0, len(data)]), PLAIN_WORDS)
        length = min(self.size, len(words.hashes))
        if length:
            windows = self.items.setdefault(length, {})
            for i in range(len(words.hashes) - length + 1):
                windows.setdefault(_key(words, i, length), []).append(item)

    def hashes(self) -> dict[int, np.ndarray]:
        out = {}
        for length, windows in self.items.items():
            joined = np.frombuffer(b" ".join(windows), np.uint8)
            words = word_hashes(joined, np.array([0, len(joined)]), PLAIN_WORDS)
            out[length] = np.unique(window_hashes(words.hashes, length)[::length])
        return out


def _key(words, i: int, length: int) -> bytes:
    """The lower-cased words of a window, joined by single spaces."""
    return b" ".join(words.data[words.starts[j] : words.ends[j]].tobytes() for j in range(i, i + length)).lower()


def _scan(batches: Iterator[pa.RecordBatch], windows: WindowSet) -> Iterator[pa.RecordBatch]:
    hashes = windows.hashes()
    masks = {}
    for length, known in hashes.items():
        masks[length] = np.zeros(1 << _FILTER_BITS, bool)
        masks[length][known & np.uint64((1 << _FILTER_BITS) - 1)] = True
    for batch in batches:
        n_words, hits, items = [], [], []
        for row, offsets, data in slices(batch.column("text")):
            words = word_hashes(data, offsets, PLAIN_WORDS)
            found: dict[int, tuple[set[int], set[str]]] = {}
            for length, known in hashes.items():
                all_windows = window_hashes(words.hashes, length)
                maybe = np.flatnonzero(masks[length][all_windows & np.uint64((1 << _FILTER_BITS) - 1)])
                maybe = maybe[np.isin(all_windows[maybe], known)]
                texts = np.searchsorted(words.first, maybe, "right") - 1
                for i, text in zip(maybe.tolist(), texts.tolist()):
                    if i + length <= words.first[text + 1] and (ids := windows.items[length].get(_key(words, i, length))):
                        at, names = found.setdefault(text, (set(), set()))
                        at.update(range(i - words.first[text], i - words.first[text] + length))
                        names.update(ids)
            n_words += np.diff(words.first).tolist()
            for text in range(len(offsets) - 1):
                old_hits, old_items = batch.column("hits")[row + text].as_py(), batch.column("items")[row + text].as_py()
                at, names = found.get(text, ((), ()))
                hits.append(sorted({*old_hits, *at}) if at else old_hits)
                items.append(sorted({*old_items, *names}) if names else old_items)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())), batch.column("text")],
            ["row", "n_words", "hits", "items", "text"],
        )


def _blocks(benchmark: DataFrame, size: int, limit: int) -> Iterator[tuple[WindowSet, bool]]:
    """Window sets of at most ``limit`` windows (or one item), and whether another one follows.

    Items stream through the driver, which keeps no set that it has handed out.
    """
    block, count = WindowSet(size), 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if count >= limit:
            full, block, count = [block], WindowSet(size), 0
            yield full.pop(), True
        block.add(item or "", text)
        count += len(text) // 2 + 1
    yield block, False


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], size: int = WINDOW, max_windows: int = MAX_WINDOWS
) -> DataFrame:
    """Return ``keep`` columns of every document with ``n_words``, ``hits`` and ``items``.

    A window is ``size`` consecutive words of an item; an item with fewer words is one window, an
    item without words has none. ``hits`` are the positions of the document's words inside any
    occurrence of a window, ``items`` the ids of the items found, as strings. A null or empty text
    has no words and no hits. Repeated rows are judged one by one. Items without an id mark words
    and appear in ``items`` as an empty string. Other columns of either table are not touched.
    """
    row = F.struct(*[F.col(c) for c in keep]) if keep else F.struct(F.lit(0).alias("none"))
    found = docs.select(
        row.alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"), F.col("text"),
    )
    schema = found.schema
    for windows, more in _blocks(benchmark, size, max_windows):
        found = found.mapInArrow(lambda batches, windows=windows: _scan(batches, windows), schema)
        del windows
        if more:
            found = materialize(found, "benchmark-hits")
    return found.select(*[F.col("row")[c].alias(c) for c in keep], "n_words", "hits", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows, and of which items.

    Items without an id are not counted. See ``find_benchmark_words`` for the other odd cases.
    """
    items = F.array_sort(F.array_remove("items", ""))
    return find_benchmark_words(docs, benchmark, ["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, all columns kept; null and empty texts stay."""
    return find_benchmark_words(docs, benchmark, docs.columns).where(F.size("hits") == 0).select(*docs.columns)
