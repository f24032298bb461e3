"""Words of many texts at once: hashes of words and of word windows, computed with numpy over the
UTF-8 bytes of an Arrow column instead of one Python string at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
AS_WRITTEN = _BYTES.astype(np.uint64)

#: Bytes inside a word. Every separator is an ASCII byte, so bytes of longer characters stay whole.
SPACED_WORDS = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
PLAIN_WORDS = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (
    ((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A) & (_BYTES < 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes (at least one row).

    Yields the first row's index, the rows' byte offsets (from 0) and their bytes. Null reads as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, letters: np.ndarray = LOWER) -> Words:
    """Hash every word (a maximal run of ``inside`` bytes within one text), A-Z read as a-z.

    ``letters`` maps each byte to the value it is hashed by; ``AS_WRITTEN`` tells A from a.
    """
    n = len(data)
    word = np.zeros(n + 1, bool)
    word[:n] = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = word[:n] & edge[:n]
    begins[1:] |= word[1:n] & ~word[: n - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(word[:n] & (~word[1:] | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((letters[data] + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive words, also those that run over a text's end."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    return mix(out)
