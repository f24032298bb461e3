"""Find stretches of words that repeat with a fixed period, and collapse them to one repetition.

Every periodic run starts a repetition with a Lyndon word: a word smaller than all its proper
suffixes, in one of the two opposite orders of the alphabet. The longest Lyndon word at each place
comes from the first phase of Baier's suffix sorting: suffixes lie in groups, and while groups are
visited from the largest down, each suffix hands its prefix on to the nearest suffix before it in a
smaller group. Every such word is then extended to both sides by longest common extensions, and the
extended stretches are exactly the runs.

Most texts hold no long run, so first every text is narrowed to places where a window of words
occurs twice. Each run consists of such windows, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmmatch.llm.text import AS_WRITTEN, SPACED_WORDS, mix, slices, window_hashes, word_hashes

MIN_LENGTH = 24
MIN_REPEATS = 3

_RUN = "struct<start:long,length:long,period:long>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of a sequence of numbers.

    ``order`` holds the suffixes by group. All suffixes of a group share their Lyndon prefix so far;
    a suffix before k members of the visited group takes over their prefix k times and moves up,
    behind those of its group that took over fewer.
    """
    order = np.argsort(ranks, kind="stable")
    starts = np.concatenate(([True], np.diff(ranks[order]) != 0))
    first = np.maximum.accumulate(np.where(starts, np.arange(len(ranks)), 0))
    group, place = np.empty_like(order), np.empty_like(order)
    group[order], place[order] = first, np.arange(len(ranks))
    size = np.bincount(first, minlength=len(ranks)).tolist()
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    length, before = [1] * len(ranks), [-1] * len(ranks)
    end = len(ranks)
    while end:
        start = group[order[end - 1]]
        copies: dict[int, int] = {}
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        added = length[order[start]]
        for count in sorted(set(copies.values()), reverse=True):
            moved: dict[int, int] = {}
            for j, n in copies.items():
                if n == count:
                    length[j] += count * added
                    old = group[j]
                    moved[old] = moved.get(old, 0) + 1
                    to, at = old + size[old] - moved[old], place[j]
                    order[at], order[to] = order[to], j
                    place[order[at]], place[j] = at, to
            for old, n in moved.items():
                if n < size[old]:
                    size[old] -= n
                    new = old + size[old]
                    size[new] = n
                    for j in order[new : new + n]:
                        group[j] = new
        end = start
    return np.array(length)


class CommonExtensions:
    """How far two places of a sequence agree, forwards and backwards, for many pairs at once.

    Level k numbers all windows of 2^k elements, so an extension takes one comparison per level.
    """

    def __init__(self, ranks: np.ndarray):
        self.n = len(ranks)
        self.levels = [ranks.astype(np.int32)]
        width, distinct = 1, int(ranks.max(initial=0)) + 1
        while 2 * width <= self.n and distinct < self.n - width + 1:
            last = self.levels[-1].astype(np.int64)
            values, numbers = np.unique(last[:-width] * distinct + last[width:], return_inverse=True)
            self.levels.append(numbers.astype(np.int32))
            width, distinct = 2 * width, len(values)

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and ``b`` (a < b)."""
        b = b.copy()
        shift = b - a
        begin = b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            at = np.minimum(b, len(level) - 1)
            other = np.maximum(at - shift, 0)
            b += ((b < len(level)) & (level[at] == level[other])).astype(b.dtype) << k
        return b - begin

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the prefixes that end before ``a`` and ``b`` (a < b)."""
        a = a.copy()
        shift, begin = b - a, a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            at = np.maximum(a - (1 << k), 0)
            other = np.minimum(at + shift, len(level) - 1)
            a -= ((a >= 1 << k) & (level[at] == level[other])).astype(a.dtype) << k
        return begin - a


def periodic_runs(ranks: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs, by start, then period.

    A run has at least ``min_length`` elements and ``min_repeats`` (2 or more) periods, and no
    neighbouring element continues it.
    """
    places, common = np.arange(len(ranks)), CommonExtensions(ranks)
    found = []
    for values in (ranks, ranks.max(initial=0) - ranks):
        period = lyndon_lengths(values)
        inside = places + period < len(ranks)
        at, p = places[inside], period[inside]
        left = common.backward(at, at + p)
        length = left + p + common.forward(at, at + p)
        long = length >= np.maximum(min_length, min_repeats * p)
        found.append(np.stack([at - left, length, p], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating_stretches(hashes: np.ndarray, first: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Stretches (text, from, to) of words in windows that occur twice in their text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = window_hashes(hashes, window)
    starts = np.flatnonzero(text[: len(windows)] == text[window - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[starts] + mix(text[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts[repeated], 1)
    np.add.at(edges, starts[repeated] + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    opens = covered.copy()
    opens[1:] &= ~covered[:-1] | (text[1:] != text[:-1])
    closes = covered.copy()
    closes[:-1] &= ~covered[1:] | (text[1:] != text[:-1])
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return list(zip(text[begin].tolist(), begin.tolist(), end.tolist()))


def _collapse(text: str | None, runs: list[np.ndarray]) -> str:
    """The words outside all runs' later repetitions, joined by one space."""
    words = (text or "").encode().split()
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in np.concatenate(runs).tolist():
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _scan(batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    window = min_length - min_length // min_repeats
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        column = batch.column("text")
        for row, offsets, data in slices(column):
            words = word_hashes(data, offsets, SPACED_WORDS, AS_WRITTEN)
            runs: dict[int, list[np.ndarray]] = {}
            for text, begin, end in _repeating_stretches(words.hashes, words.first, window):
                if end - begin >= min_length:
                    ranks = np.unique(words.hashes[begin:end], return_inverse=True)[1]
                    if len(found := periodic_runs(ranks, min_length, min_repeats)):
                        runs.setdefault(text, []).append(found + [begin - words.first[text], 0, 0])
            part = batch.slice(row, len(offsets) - 1)
            texts = [_collapse(t, runs.get(i, [])) for i, t in enumerate(part.column("text").to_pylist())]
            rows = [[dict(zip(("start", "length", "period"), r)) for found in runs.get(i, []) for r in found.tolist()] for i in range(len(part))]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(rows, kind), pa.array(texts, pa.string())], ["row", "runs", "collapsed"])


def find_runs(docs: DataFrame, keep: list[str], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``keep`` columns of every document, its periodic runs and its text without their repetitions.

    ``runs`` are structs (start, length, period) in words, by start, then period. A run is a stretch of
    words in which words one period apart are equal, with at least ``min_length`` words and
    ``min_repeats`` smallest periods, that no neighbouring word continues. ``collapsed`` holds the
    words that lie in no run or only in the first period of runs, joined by one space.

    Words stand between white space and are compared as written. Null and empty texts have no runs and
    collapse to the empty text; repeated rows and rows without an id are scanned one by one. A task
    holds one text at a time, however long.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, runs array<{_RUN}>, collapsed string"
    found = rows.mapInArrow(lambda batches: _scan(batches, min_length, min_repeats), schema)
    return found.select(*[F.col("row")[c].alias(c) for c in keep], "runs", "collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most repetitions, and digests of all runs and of
    the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length"),
    )))
    return find_runs(docs, ["doc_id"]).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.s")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.p")).alias("period"),
        F.expr("1000 * most.length div -most.p").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
