"""A prefix trie over conversations: which openings are shared, by how many, and what sharing saves.

Texts are hashed first; a conversation becomes the list of hashes of its prefixes. Tasks insert
conversations in batches into z-fast tries: compacted tries whose nodes (branching points and ends)
lie in a hash table under one prefix each, that at the two-fattest depth of the node's edge. A fat
binary search over the depths then finds where a conversation leaves the trie in logarithmically
many lookups. The edges of each batch's trie are expanded into one row per prefix with the counts of
the batch, and Spark adds up the rows of all batches. However common an opening is, each batch sends
it once.

Sums over subtrees are sums over conversations. Each node belongs to its smallest member, so a
second pass over the owners counts every node below a prefix exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmmatch.plans.materialize import materialize

NODE = ["node_a", "node_b"]
#: Ways in which the children of one node are split while they look up their parent.
PARENT_SALTS = 64
#: Conversation ids joined into one piece of text before a node's ids are digested in order.
ID_BLOCK = 4096

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_PATH = "conv_id long, path_a array<long>, path_b array<long>, bytes array<long>"
_COUNTED = "node_a long, node_b long, parent_a long, parent_b long, depth long, n_convs long, n_ends long, least long, bytes long"
_BELOW = "node_a long, node_b long, n_children long, n_leaves long, distinct_bytes long, parent_conv_id long"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Paths:
    """The prefix hashes of a batch of conversations, and bytes up to each prefix, as flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        first = batch.column("path_a")
        self.starts = first.offsets.to_numpy()[:-1].astype(np.int64) - first.offsets[0].as_py()
        self.depths = np.diff(first.offsets.to_numpy()).astype(np.int64) - 1
        self.a, self.b, self.bytes = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("path_a", "path_b", "bytes"))
        self.keys = np.stack([self.a, self.b], axis=1).tobytes()

    def key(self, row: int, depth: int) -> bytes:
        at = 16 * (int(self.starts[row]) + depth)
        return self.keys[at : at + 16]


class ZFastTrie:
    """A compacted trie over ``paths``. Node 0 is the root; a node's edge covers depths (low, depth]."""

    def __init__(self, paths: Paths):
        self.paths = paths
        self.low, self.depth, self.parent, self.row = [-1], [0], [-1], [0]
        self.handles: dict[bytes, int] = {}
        self.children: dict[bytes, int] = {}

    def _add(self, low: int, depth: int, parent: int, row: int) -> int:
        for values, value in ((self.low, low), (self.depth, depth), (self.parent, parent), (self.row, row)):
            values.append(value)
        return len(self.low) - 1

    def locate(self, row: int) -> tuple[int, int | None]:
        """The deepest node that is a prefix of the conversation, and the child on whose edge it leaves
        the trie (None where it ends at the node or leaves right behind it)."""
        key, m = self.paths.key, int(self.paths.depths[row])
        node, low, high = 0, 0, m
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(key(row, middle))
            if found is None:
                high = middle - 1
            elif self.depth[found] <= m and key(row, self.depth[found]) == key(self.row[found], self.depth[found]):
                node, low = found, self.depth[found]
            else:
                return self.parent[found], found
        return node, self.children.get(key(row, low + 1)) if low < m else None

    def insert(self, row: int) -> int:
        """Insert a conversation and return the node at which it ends."""
        key, m = self.paths.key, int(self.paths.depths[row])
        node, leaving = self.locate(row)
        if leaving is not None:
            low, depth, other = self.depth[node], self.depth[leaving], self.row[leaving]
            same, differs = low + 1, min(m, depth) + 1
            while differs - same > 1:
                middle = (same + differs) // 2
                if key(row, middle) == key(other, middle):
                    same = middle
                else:
                    differs = middle
            upper = self._add(low, same, node, other)
            handle = two_fattest(low, depth)
            if handle <= same:
                self.handles[key(other, handle)] = upper
                self.handles[key(other, two_fattest(same, depth))] = leaving
            else:
                self.handles[key(other, two_fattest(low, same))] = upper
            self.children[key(other, low + 1)] = upper
            self.children[key(other, same + 1)] = leaving
            self.low[leaving], self.parent[leaving] = same, upper
            node = upper
        low = self.depth[node]
        if low == m:
            return node
        leaf = self._add(low, m, node, row)
        self.handles[key(row, two_fattest(low, m))] = leaf
        self.children[key(row, low + 1)] = leaf
        return leaf

    def insert_all(self) -> np.ndarray:
        """Insert every conversation of the batch, equal ones once; returns the node where each ends."""
        ends: dict[bytes, int] = {}
        for row, depth in enumerate(self.paths.depths.tolist()):
            path = self.paths.key(row, depth)
            if path not in ends:
                ends[path] = self.insert(row)
        return np.array([ends[self.paths.key(row, depth)] for row, depth in enumerate(self.paths.depths.tolist())])

    def upwards(self) -> list[int]:
        """All nodes but the root, children before their parents."""
        return sorted(range(1, len(self.depth)), key=self.depth.__getitem__, reverse=True)

    def expand_edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One entry per prefix in the trie: its node, its depth and its place in the flat arrays."""
        low, depth = np.array(self.low), np.array(self.depth)
        node = np.repeat(np.arange(len(low)), depth - low)
        ends = np.cumsum(depth - low)
        at = np.arange(len(node)) - (ends - (depth - low))[node] + low[node] + 1
        return node, at, self.paths.starts[np.array(self.row)][node] + at


def _hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the turns (hash_a, hash_b, bytes) of each conversation into hashes and bytes of its prefixes."""
    for batch in batches:
        turns = batch.column("turns")
        offsets = turns.offsets.to_numpy().astype(np.int64)
        lengths = np.diff(offsets)
        flat = turns.flatten()
        place = np.arange(len(flat)) - np.repeat(offsets[:-1] - offsets[0], lengths)
        columns = [batch.column("conv_id")]
        starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        at = np.arange(len(flat)) + np.repeat(np.arange(len(lengths)), lengths) + 1
        for name, base in (("a", _BASES[0]), ("b", _BASES[1]), ("bytes", None)):
            values = flat.field(name).to_numpy(zero_copy_only=False)
            if base is not None:
                powers = np.full(int(lengths.max(initial=0)) + 1, base, np.uint64)
                powers[0] = 1
                values = (values.view(np.uint64) * np.cumprod(powers, dtype=np.uint64)[place]).view(np.int64)
            steps = np.zeros(starts[-1], np.int64)
            steps[at] = values
            sums = np.cumsum(steps)
            sums -= np.repeat(sums[starts[:-1]], lengths + 1)
            columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(sums)))
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path_a", "path_b", "bytes"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per prefix of each batch: its members, those that end there, the smallest, and their bytes from there on."""
    for batch in batches:
        if not len(batch):
            continue
        paths = Paths(batch)
        trie = ZFastTrie(paths)
        ends = trie.insert_all()
        size, ids = len(trie.low), batch.column("conv_id").to_numpy()
        n_ends = np.bincount(ends, minlength=size)
        total, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
        np.add.at(total, ends, paths.bytes[paths.starts + paths.depths])
        np.minimum.at(least, ends, ids)
        members = n_ends.copy()
        for node in trie.upwards():
            parent = trie.parent[node]
            members[parent] += members[node]
            total[parent] += total[node]
            least[parent] = min(least[parent], least[node])
        node, depth, at = trie.expand_edges()
        before = np.where(depth > 0, at - 1, at)
        columns = [
            paths.a[at], paths.b[at], paths.a[before], paths.b[before], depth, members[node],
            np.where(depth == np.array(trie.depth)[node], n_ends[node], 0), least[node], total[node] - members[node] * paths.bytes[before],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in _COUNTED.split(", ")])


def _count_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per prefix of each batch of owners: the children, leaves and distinct bytes that they own there and below.

    ``top`` is the depth from which on a conversation owns the nodes of its path.
    """
    for batch in batches:
        if not len(batch):
            continue
        paths = Paths(batch)
        trie = ZFastTrie(paths)
        ends = trie.insert_all()
        ids, tops, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "top", "leaf"))
        size, depths, lows = len(trie.low), np.array(trie.depth), np.array(trie.low)
        leaves, below, children = (np.zeros(size, np.int64) for _ in range(3))
        leaves[ends] += leaf
        top, owner = np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
        top[ends], owner[ends] = tops, np.arange(len(ids))
        start = paths.starts[np.array(trie.row)]
        for node in trie.upwards():
            parent = trie.parent[node]
            if top[node] < top[parent]:
                top[parent], owner[parent] = top[node], owner[node]
            leaves[parent] += leaves[node]
            if top[node] <= depths[node]:
                begin = max(lows[node], top[node] - 1)
                below[parent] += paths.bytes[start[node] + depths[node]] - paths.bytes[start[node] + begin]
            below[parent] += below[node]
            children[parent] += top[node] <= lows[node] + 1
        node, depth, at = trie.expand_edges()
        end, first = depths[node], np.maximum(np.maximum(depth, top[node]) - 1, 0)
        owned = top[node] <= depth
        on_edge = np.where(top[node] <= end, paths.bytes[start[node] + end] - paths.bytes[start[node] + np.minimum(first, end)], 0)
        parents = np.where(depth > tops[owner[node]], ids[owner[node]], batch.column("parent_conv_id").fill_null(0).to_numpy()[owner[node]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(paths.a[at]), pa.array(paths.b[at]), pa.array(np.where(depth < end, top[node] <= depth + 1, children[node]).astype(np.int64)),
                pa.array(leaves[node]), pa.array(below[node] + on_edge), pa.array(parents, pa.int64(), mask=~owned | (depth == 0)),
            ],
            [f.split()[0] for f in _BELOW.split(", ")],
        )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Hashes of every prefix of every conversation, the empty one first, and the bytes of its texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.mapInArrow(_hash_paths, _PATH)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the node where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may add ids without turns. A node is a
    distinct sequence of first turns (role and text), from the root without turns. Nodes have a hash
    (``node_a, node_b``) and ``conv_id`` (their smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_bytes``: the text bytes that the subtree's members need not repeat if each node is kept once.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of their content. Null roles and
    texts are empty, rows without a ``conv_id`` belong to no conversation, and no conversations give no
    nodes. A task holds three numbers for each turn of a conversation, never its texts.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    nodes = materialize(
        paths.mapInArrow(_count, _COUNTED).groupBy(*NODE).agg(
            *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "least")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "bytes")],
        ), "trie-nodes",
    )
    ending = F.col("n_ends") == F.col("n_convs")
    owners = nodes.groupBy("least").agg(F.min(F.struct("depth", "parent_a", "parent_b")).alias("first"), F.max(F.struct("depth", ending.cast("long").alias("leaf")))["leaf"].alias("leaf"))
    owners = owners.select(
        F.col("least").alias("conv_id"), F.col("first.depth").alias("top"), "leaf", F.col("first.parent_a").alias("node_a"), F.col("first.parent_b").alias("node_b"),
        F.pmod(F.xxhash64("least"), F.lit(PARENT_SALTS)).alias("salt"),
    )
    parents = owners.select(*NODE, "salt").distinct().join(nodes.select(*NODE, F.col("least").alias("parent_conv_id")), NODE)
    owners = owners.join(parents, [*NODE, "salt"]).select("conv_id", "top", "leaf", "parent_conv_id")
    below = paths.join(owners, "conv_id").mapInArrow(_count_below, _BELOW)
    known = nodes.select(*NODE, "least", "depth", "n_convs", "bytes")
    summed = known.unionByName(below, allowMissingColumns=True).groupBy(*NODE).agg(
        F.max("least").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), (F.sum("bytes") - F.sum("distinct_bytes")).alias("saved_bytes"),
    )
    ends = paths.select("conv_id", F.element_at("path_a", -1).alias("node_a"), F.element_at("path_b", -1).alias("node_b"))
    return summed, ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its id texts, which follow each other in order."""
    node, digest, done = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
        done = []
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], [*NODE, "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with a digest of the ids of the conversations that end there.

    The digest is the SHA-256 of those ids in ascending order, joined by commas. Ids are joined in
    blocks first, so the one task that digests a very common conversation reads few, short rows.
    """
    nodes, ends = build_trie(turns, conversations)
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    digests = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(_digest, "node_a long, node_b long, ends_sha256 string")
    return nodes.join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
