"""Join documents by the Jaccard similarity of their word shingles, and group what is linked.

Documents with the same set of shingles form one class. Classes meet in buckets that share two
minimum hashes of their sets; inside a bucket a signature tree finds and verifies the links
(``signature_tree``). A first pass over a few buckets per class links most copies; a second pass
over many more looks only at buckets that still hold unlinked classes. Two classes right at the
threshold miss every bucket with a chance below one in a hundred million.

Large buckets are cut into parts, and two parts that meet form a block, so no task holds more than a
block's sets at once. In the first pass one part meets all others. In the second every part outside
the bucket's largest group does, so that no pair of groups is left out, however large the bucket is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from firmmatch.llm.keys import DOC_KEY, with_doc_key
from firmmatch.llm.signature_tree import link_sets
from firmmatch.llm.text import SPACED_WORDS, mix, slices, window_hashes, word_hashes
from firmmatch.operators.clusters import connected_components
from firmmatch.plans.materialize import materialize

WORDS = 5
THRESHOLD = (80, 100)
FIRST_BUCKETS = 3
BLOCK = 1000


def bucket_count(num: int, den: int) -> int:
    """Buckets per set so that a pair at the threshold shares none with a chance below 1e-8."""
    return int(np.ceil(np.log(1e-8) / np.log(1 - (num / den) ** 2)))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; fewer than ``size`` words are one shingle."""
    for _, offsets, data in slices(column):
        words = word_hashes(data, offsets, SPACED_WORDS)
        shingles = window_hashes(words.hashes, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(shingles[a : b - size + 1]) if b - a >= size else window_hashes(words.hashes[a:b], b - a) if b > a else words.hashes[:0]


def _describe(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(1).integers(1, 1 << 63, 2 * buckets, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        counts, classes, keys = [], [], []
        for found in shingle_sets(batch.column("text"), size):
            counts.append(len(found))
            classes.append(hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest() if len(found) else None)
            low = np.array([(found * f).min() for f in factors]) if len(found) else np.zeros(0, np.uint64)
            keys.append(mix(low[0::2] + mix(low[1::2])).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", *DOC_KEY)), pa.array(counts, pa.int64()), pa.array(classes, pa.string()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", *DOC_KEY, "n_shingles", "class", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            sets = [found.tobytes() for found in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _link(batches: Iterator[pa.RecordBatch], num: int, den: int) -> Iterator[pa.RecordBatch]:
    """Link the sets of each bucket block; its rows follow each other."""
    block, rows, links = None, {}, []

    def linked() -> list[tuple[int, int]]:
        if len({group for group, _ in rows.values()}) < 2:
            return []
        return link_sets(list(rows), [g for g, _ in rows.values()], [np.frombuffer(s, np.uint64) for _, s in rows.values()], num, den)

    for batch in batches:
        for *place, id, group, shingles in zip(*(batch.column(c).to_pylist() for c in ("k", "key", "block", "id", "group", "shingles"))):
            if place != block:
                links += linked()
                block, rows = place, {}
            rows[id] = group, shingles
    links += linked()
    u, v = zip(*links) if links else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])


def _compare(places: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Links between the groups of each bucket in ``places`` (k, key, id, group, size, roams, roaming).

    A bucket above ``BLOCK`` sets is cut into parts of about that size. Parts of its ``roaming`` sets
    that roam come first and meet every other part; the parts of the others meet only those. Each
    meeting of two parts is one block.
    """
    first = F.ceil(F.col("roaming") / BLOCK).cast("int")
    parts = F.ceil((F.col("size") - F.col("roaming")) / BLOCK).cast("int") + first
    own = F.when(F.col("roams"), F.pmod(F.xxhash64("id"), first)).otherwise(first + F.pmod(F.xxhash64("id"), parts - first)).cast("int")
    meets = F.sequence(F.lit(0), F.when(F.col("roams"), parts).otherwise(first) - 1)
    blocks = F.transform(F.array_remove(meets, own), lambda other: F.least(own, other).cast("long") * parts + F.greatest(own, other))
    whole = F.col("size") <= BLOCK
    spread = places.select("k", "key", "id", "group", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(blocks)).alias("block"))
    partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        spread.join(sets, "id").repartition(partitions, "k", "key", "block").sortWithinPartitions("k", "key", "block")
        .mapInArrow(lambda batches: _link(batches, num, den), "u long, v long")
    )


def _linked_classes(docs: DataFrame, size: int, num: int, den: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their class, and classes with the component that their links form."""
    keyed = with_doc_key(docs.select(F.col("doc_id").cast("long"), "text"))
    buckets = bucket_count(num, den)
    described = materialize(
        keyed.mapInArrow(
            lambda batches: _describe(batches, size, buckets),
            "doc_id long, doc_a long, doc_b long, n_shingles long, class string, keys array<long>",
        ), "shingled",
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *DOC_KEY)
    classes = materialize(
        described.where("class is not null").groupBy("class").agg(F.min(F.struct(place.alias("doc"), "keys")).alias("least"))
        .select(F.monotonically_increasing_id().alias("id"), "class", "least.doc", "least.keys"), "classes",
    )
    places = classes.select("id", F.posexplode("keys").alias("k", "key"))
    crowded = places.groupBy("k", "key").agg(F.count("*").alias("size")).where("size > 1")
    places = materialize(places.join(crowded, ["k", "key"]), "buckets")
    wanted = classes.join(places.select("id").distinct(), "id").select("id", *[F.col(f"doc.{c}").alias(c) for c in DOC_KEY])
    sets = materialize(keyed.join(wanted, DOC_KEY).select("id", "text").mapInArrow(lambda batches: _sets(batches, size), "id long, shingles binary"), "sets")

    first = places.where(F.col("k") < FIRST_BUCKETS).withColumns({
        "group": F.col("id"), "roaming": F.lit(BLOCK), "roams": F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("size") / BLOCK)) == 0,
    })
    links = materialize(_compare(first, sets, num, den), "links")
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    rest = places.where((F.col("k") >= FIRST_BUCKETS) | (F.col("size") > BLOCK)).join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    largest = (
        rest.groupBy("k", "key", "group").agg(F.count("*").alias("n")).groupBy("k", "key")
        .agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    )
    rest = rest.join(largest, ["k", "key"]).withColumns({"roaming": F.col("size") - F.col("largest.n"), "roams": F.col("group") != F.col("largest.group")})
    more = _compare(rest, sets, num, den)
    links = materialize(links.unionByName(more), "links")
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    grouped = classes.select("id", "class", "doc").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    first_doc = grouped.groupBy("group").agg(F.min("doc").alias("first"))
    return described, grouped.join(first_doc, "group").select("class", "first")


def similar_groups(docs: DataFrame, size: int = WORDS, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``threshold`` (a fraction); ``component_id`` is the smallest id that links lead to. A text with
    fewer words is one shingle. Documents without words link with nothing and form their own
    component. Rows without an id take part; a component of such rows alone has no id. Repeated rows
    each return a row.
    """
    described, grouped = _linked_classes(docs, size, *threshold)
    return described.join(grouped, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, size: int = WORDS, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """The first document of each component, by id; documents without words all stay."""
    described, grouped = _linked_classes(docs, size, *threshold)
    later = described.join(grouped, "class").where(
        (F.col("first.doc_a") != F.col("doc_a")) | (F.col("first.doc_b") != F.col("doc_b"))
    ).select(*DOC_KEY).distinct()
    row = F.struct(*[F.col(c) for c in docs.columns])
    kept = with_doc_key(docs.select("doc_id", "text", row.alias("row"))).join(later, DOC_KEY, "left_anti")
    copy = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("doc_id"))
    return kept.withColumn("copy", copy).where((F.col("copy") == 1) | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("row.*")
