"""Link similar sets inside one bucket with a tree of bitmap signatures.

A leaf's signature has a bit for each hashed element of its set; an inner node combines its
children's bits by OR and keeps the range of their sizes. Two nodes are compared from the top down:
common bits, plus the elements that share a bit with another of their own set, bound the overlap of
any two sets below them, and pairs of nodes that cannot reach the threshold are left out together.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
_MIN_BITS, _MAX_BITS = 256, 1 << 15


def _signatures(sets: list[np.ndarray], bits: int) -> np.ndarray:
    out = np.zeros((len(sets), bits // 64), np.uint64)
    step = max(1, (16 << 20) // bits)
    for a in range(0, len(sets), step):
        part = sets[a : a + step]
        flags = np.zeros((len(part), bits), bool)
        rows = np.repeat(np.arange(len(part)), [len(s) for s in part])
        flags[rows, (np.concatenate(part) & np.uint64(bits - 1)).astype(np.int64)] = True
        out[a : a + step] = np.packbits(flags, axis=1).view(np.uint64)
    return out


def candidate_pairs(sets: list[np.ndarray], num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of positions whose Jaccard similarity may reach num / den, with their common bits.

    ``sets`` are ordered by size. No pair that reaches the threshold is missing.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = min(_MAX_BITS, max(_MIN_BITS, 1 << int(4 * sizes[-1] - 1).bit_length()))
    marks = _signatures(sets, bits)
    extra = sizes - np.bitwise_count(marks).sum(1, dtype=np.int64)
    levels = [(marks, sizes, sizes, extra)]
    while len(levels[-1][0]) > FAN_OUT:
        marks, low, high, extra = levels[-1]
        starts = np.arange(0, len(marks), FAN_OUT)
        levels.append((
            np.bitwise_or.reduceat(marks, starts), np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts), np.maximum.reduceat(extra, starts),
        ))
    x, y = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        marks, low, high, extra = levels[depth]
        fits = (den + num) * np.minimum(high[x], high[y]) >= num * (low[x] + low[y])
        x, y = x[fits], y[fits]
        common = np.zeros(len(x), np.int64)
        step = max(1, (32 << 20) // marks.shape[1] // 8)
        for a in range(0, len(x), step):
            common[a : a + step] = np.bitwise_count(marks[x[a : a + step]] & marks[y[a : a + step]]).sum(1, dtype=np.int64)
        fits = (den + num) * (common + np.minimum(extra[x], extra[y])) >= num * (low[x] + low[y])
        x, y, common = x[fits], y[fits], common[fits]
        if depth:
            below = len(levels[depth - 1][0])
            children = np.arange(FAN_OUT)
            x, y = np.broadcast_arrays((x[:, None] * FAN_OUT + children)[:, :, None], (y[:, None] * FAN_OUT + children)[:, None, :])
            x, y = x.ravel(), y.ravel()
            keep = (x <= y) & (y < below)
            x, y = x[keep], y[keep]
    other = x < y
    return x[other], y[other], common[other]


def link_sets(ids: list[int], groups: list[int], sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Verified links that connect all sets which are connected by a similarity of num / den.

    Sets with equal ``groups`` are known to be connected; only links between groups are looked for,
    and once two groups are joined no more pairs between them are verified.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    label = np.unique([groups[i] for i in order], return_inverse=True)[1]
    x, y, common = candidate_pairs(sets, num, den)
    apart = label[x] != label[y]
    x, y, common = x[apart], y[apart], common[apart]
    # Sets close to many others go first: one original joins its copies in a single pass.
    weight = np.bincount(x, common, len(sets)) + np.bincount(y, common, len(sets))
    ends = np.concatenate([x, y])
    sort = np.argsort(ends, kind="stable")
    others, first = np.concatenate([y, x])[sort], np.searchsorted(ends[sort], np.arange(len(sets) + 1))
    done, links = np.zeros(len(sets), bool), []
    for pivot in np.argsort(-weight, kind="stable"):
        near = others[first[pivot] : first[pivot + 1]]
        near = near[~done[near] & (label[near] != label[pivot])]
        done[pivot] = True
        if not len(near):
            continue
        mine, sizes = sets[pivot], np.array([len(sets[i]) for i in near])
        elements = np.concatenate([sets[i] for i in near])
        at = np.minimum(np.searchsorted(mine, elements), len(mine) - 1)
        overlap = np.add.reduceat((mine[at] == elements).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
        for i in near[(den + num) * overlap >= num * (sizes + len(mine))]:
            if label[i] != label[pivot]:
                label[label == label[i]] = label[pivot]
                links.append((ids[pivot], ids[i]))
    return links
