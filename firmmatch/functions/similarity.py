"""Jaro-Winkler similarity over UTF-8 bytes, vectorized over Arrow batches.

Spark has no built-in Jaro-Winkler, so scoring is the one step that runs in Python. It runs as
an Arrow UDF: each batch's string buffers are read as numpy byte arrays without building Python
objects, each distinct string becomes bit masks of the places of its bytes, and the greedy matching
runs on these masks for thousands of pairs at once. The definition (Winkler, 1990):

* NULL on either side gives NULL; an empty string gives 0.0, also when both are empty.
* window ``w = max(max(len a, len b) // 2 - 1, 0)``; left to right, each byte of ``a`` takes the
  first unused equal byte of ``b`` at distance at most ``w``; ``m`` matches, ``m = 0`` gives 0.
* ``t`` = positions where the matched bytes of ``a`` and ``b``, each in order, differ, // 2.
* ``j = (m / len a + m / len b + (m - t) / m) / 3``.
* if ``j > 0.7``: ``j + p * 0.1 * (1 - j)``, ``p`` the common prefix length, at most 4; the last
  step is a fused multiply-add, evaluated once per distinct value.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pairs compared at once, and the most bytes of left strings (or of used places) that they hold together.
_PAIRS = 4096
_CELLS = 4_000_000


class _Strings:
    """The distinct strings of an Arrow array as UTF-8 bytes, and the ``numbers`` of its rows' strings (-1: null)."""

    def __init__(self, column: pa.Array):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        coded = pc.dictionary_encode(column.cast(pa.large_string()))
        self.numbers = np.asarray(coded.indices.fill_null(-1)).astype(np.int64)
        strings = coded.dictionary
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
        self.starts, self.lengths = offsets[:-1], np.diff(offsets)
        self.data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)

    def padded(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of some strings, one string a column, as byte + 1; 0 fills up."""
        lengths = self.lengths[numbers]
        rows = np.arange(int(lengths.max()))[:, None]
        inside = rows < lengths
        out = np.zeros(inside.shape, np.int64)
        out[inside] = self.data[(self.starts[numbers] + rows)[inside]]
        out[inside] += 1
        return out


class _Places:
    """Where each byte stands in some strings: bit i of a byte's mask is set if place i holds it.

    ``masks`` has a row for each 64 places, and in it all strings' masks of one byte lie side by side:
    a byte + 1 has its first one at ``code``, and a string stands ``offset`` further on.
    """

    def __init__(self, strings: _Strings, numbers: np.ndarray):
        longest_first = np.argsort(-strings.lengths[numbers], kind="stable")
        starts, lengths = (part[numbers[longest_first]] for part in (strings.starts, strings.lengths))
        found = np.nonzero(np.bincount(strings.data, minlength=256))[0]
        self.code = np.zeros(257, np.int64)  # 0: the end, or a byte found in none
        self.code[found + 1] = np.arange(1, len(found) + 1) * len(numbers)
        order = np.arange(len(numbers))
        self.offset = np.empty_like(order)
        self.offset[longest_first] = order
        self.masks = np.zeros((-(-int(lengths[0]) // 64), len(numbers) * (len(found) + 1)), np.uint64)
        longer = len(numbers) - np.searchsorted(lengths[::-1], np.arange(int(lengths[0])), "right")
        for i, n in enumerate(longer.tolist()):
            self.masks[i // 64, order[:n] + self.code[1:][strings.data[starts[:n] + i]]] |= np.uint64(1 << i % 64)


def _lowest(bits: np.ndarray) -> np.ndarray:
    """Only the lowest bit of each column."""
    if len(bits) > 1:
        bits = bits * (np.cumsum(bits != 0, axis=0) == 1)
    return bits & np.negative(bits)


def _count(at: np.ndarray, places: _Places, la: np.ndarray, lb: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matches, transpositions and prefix length of pairs of strings with lengths ``la`` and ``lb``.

    ``at`` has a column for each pair: where the right string's masks of the left one's bytes stand.
    Each left byte takes the lowest free place of its mask inside the window; then the taken places, in
    order, are held against the masks of the matched bytes.
    """
    words = np.arange(len(places.masks))[:, None] * 64
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    ones = np.clip(window + 1 - words, 0, 64)
    span = np.where(ones > 0, ~np.uint64(0) >> (64 - np.maximum(ones, 1)).astype(np.uint64), np.uint64(0))
    free = np.full(span.shape, ~np.uint64(0))
    matched = np.zeros(at.shape, np.uint64)
    prefix, same, widest = np.zeros(len(la), np.int64), True, int(window.max())
    for i, columns in enumerate(at):
        mask = places.masks[:, columns]
        if i < 4:
            same = same & (mask[0] >> np.uint64(i) & np.uint64(1) == 1)
            prefix += same
        mask &= span
        mask &= free
        taken = _lowest(mask)
        free ^= taken
        np.negative((taken != 0).any(0).astype(np.uint64), out=matched[i])
        carry = span[:-1] >> np.uint64(63)
        span += span
        span[1:] |= carry
        if i < widest:
            span[0] += window > i
    used = ~free
    m = np.bitwise_count(used).sum(0, dtype=np.int64)
    in_order = np.zeros_like(used)
    for columns, match in zip(at, matched):
        place = _lowest(used)
        place &= match
        used ^= place
        in_order |= places.masks[:, columns] & place
    return m, (m - np.bitwise_count(in_order).sum(0, dtype=np.int64)) // 2, prefix


def _winkler(j: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Prefix boost for j > 0.7, as fma(p * 0.1, 1 - j, j) on each distinct (j, p)."""
    out = j.copy()
    for p in range(1, 5):
        sel = (j > 0.7) & (prefix == p)
        if not sel.any():
            continue
        values, inverse = np.unique(j[sel], return_inverse=True)
        weight = p * 0.1
        boosted = np.array([math.fma(weight, 1.0 - v, v) for v in values.tolist()])
        out[sel] = boosted[inverse]
    return out


def _score(left: _Strings, right: _Strings, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of the left strings numbered ``a`` with the right strings numbered ``b``.

    Right strings that need about as many 64-bit words are compared together.
    """
    la, lb = left.lengths[a], right.lengths[b]
    words = 1 << np.ceil(np.log2(np.maximum(lb, 64) / 64)).astype(np.int64)
    j = np.zeros(len(a), np.float64)
    prefix = np.zeros(len(a), np.int64)
    for size in np.unique(words[(la > 0) & (lb > 0)]).tolist():
        todo = np.nonzero((words == size) & (la > 0) & (lb > 0))[0]
        todo = todo[np.argsort(la[todo], kind="stable")]
        rights, place = np.unique(b[todo], return_inverse=True)
        places = _Places(right, rights)
        while len(todo):
            n = min(_PAIRS, len(todo))
            while n > 1 and n * max(int(la[todo[n - 1]]), 64 * size) > _CELLS:
                n //= 2
            (rows, todo), (y, place) = (todo[:n], todo[n:]), (place[:n], place[n:])
            lefts, x = np.unique(a[rows], return_inverse=True)
            at = places.code[left.padded(lefts)][:, x] + places.offset[y]
            m, t, prefix[rows] = _count(at, places, la[rows], lb[rows])
            hit, m, t = rows[m > 0], m[m > 0], t[m > 0]
            j[hit] = (m / la[hit] + m / lb[hit] + (m - t) / m) / 3.0
    return _winkler(j, prefix)


def jaro_winkler_arrow(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaro-Winkler similarity of two aligned Arrow string arrays, as a float64 array.

    Each distinct string of a batch is prepared once and each distinct (left, right) pair scored
    once: inside a block the same names and addresses meet again and again.
    """
    x, y = _Strings(left), _Strings(right)
    missing = (x.numbers < 0) | (y.numbers < 0)
    pairs = pc.dictionary_encode(pa.array(x.numbers * max(1, len(y.lengths)) + y.numbers, mask=missing))
    if not len(pairs.dictionary):
        return pa.nulls(len(missing), pa.float64())
    a, b = np.divmod(np.asarray(pairs.dictionary), len(y.lengths))
    return pa.array(_score(x, y, a, b)[np.asarray(pairs.indices.fill_null(0))], mask=missing)


def jaro_winkler_py(a: str | None, b: str | None) -> float | None:
    """Plain-Python reference of the same definition, for tests and one-off values."""
    if a is None or b is None:
        return None
    x, y = a.encode("utf-8"), b.encode("utf-8")
    if not x or not y:
        return 0.0
    w = max(max(len(x), len(y)) // 2 - 1, 0)
    used = [False] * len(y)
    ma = []
    for i, ch in enumerate(x):
        for k in range(max(0, i - w), min(len(y), i + w + 1)):
            if not used[k] and y[k] == ch:
                used[k] = True
                ma.append(ch)
                break
    m = len(ma)
    if m == 0:
        return 0.0
    mb = [y[k] for k in range(len(y)) if used[k]]
    t = sum(1 for u, v in zip(ma, mb) if u != v) // 2
    j = (m / len(x) + m / len(y) + (m - t) / m) / 3.0
    if j > 0.7:
        p = 0
        while p < min(4, len(x), len(y)) and x[p] == y[p]:
            p += 1
        return math.fma(p * 0.1, 1.0 - j, j)
    return j


def jaro_winkler_udf():
    """The Spark Arrow UDF: jaro_winkler(Column, Column) -> double."""
    import sys

    from pyspark import cloudpickle
    from pyspark.sql.functions import arrow_udf

    # Ship this module with the function, so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @arrow_udf("double")
    def jaro_winkler(left: pa.Array, right: pa.Array) -> pa.Array:
        return jaro_winkler_arrow(left, right)

    # Marked nondeterministic so a filter on a score is never rewritten to score a row twice.
    return jaro_winkler.asNondeterministic()
