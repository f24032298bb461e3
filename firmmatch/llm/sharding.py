"""Assign documents to shards by descending a weighted hash tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the document's id and the
child's name, and the smallest draw wins. A child's draw changes only with its own weight, so a
change of weights moves documents only into or out of the subtrees whose weights changed. A new
shard opens a region of its own and so takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmmatch.plans.materialize import materialize

ROW_OVERHEAD = 16


@dataclass(frozen=True)
class ShardTree:
    """Shard weights by region and rack; shards are numbered in that order from 0."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a region of its own."""
        return ShardTree((*self.regions, ((weight,),)))

    def shard_of(self, key: Column) -> Column:
        """The shard (from 0) that ``key`` belongs to."""
        region = _lightest(key, [(f"{r}", sum(map(sum, racks))) for r, racks in enumerate(self.regions)])
        shard, first = F.lit(None).cast("int"), 0
        cases = []
        for r, racks in enumerate(self.regions):
            rack = _lightest(key, [(f"{r}/{k}", sum(shards)) for k, shards in enumerate(racks)])
            inner = None
            for k, shards in enumerate(racks):
                leaf = _lightest(key, [(f"{r}/{k}/{s}", w) for s, w in enumerate(shards)]) + F.lit(first)
                inner = F.when(rack == k, leaf) if inner is None else inner.when(rack == k, leaf)
                first += len(shards)
            cases.append((r, inner))
        for r, inner in cases:
            shard = F.when(region == r, inner).otherwise(shard)
        return shard


def _lightest(key: Column, children: list[tuple[str, float]]) -> Column:
    """Index of the child with the smallest weighted draw; the first of equal ones."""
    if len(children) == 1:
        return F.lit(0)

    def draw(name: str, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weight))

    draws = F.array(*[F.struct(draw(name, w).alias("draw"), F.lit(i).alias("child")) for i, (name, w) in enumerate(children)])
    return F.array_min(draws)["child"]


def shard_documents(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """One row per document: its shard, its slot there and its shard once the tree has grown by one.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead (a null text has none), ``text_crc32``
    the checksum of those bytes. Slots count from 0 without gaps in each shard. Equal ids share a
    shard; documents without an id share one too. No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        tree.shard_of(key).alias("shard"),
        tree.grown().shard_of(key).alias("grown_shard"),
    )
    return _number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _number_slots(placed: DataFrame) -> DataFrame:
    """Number each shard's rows from 0: rows are ranked within the task that read them, and start
    after the rows of the shard's earlier tasks, so no task has to sort a whole shard."""
    rows = materialize(placed.withColumn("task", F.spark_partition_id()), "placed")
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("shard", "task").orderBy("doc_id", "size", "text_crc32"))
    return (
        rows.withColumn("rank", rank).join(starts, ["shard", "task"])
        .withColumn("slot", (F.col("first") + F.col("rank") - 1).cast("long"))
    )
