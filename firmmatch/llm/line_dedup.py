"""Delete runs of lines that repeat earlier ones, found with a suffix array over line ids.

Every line gets an id that equal lines share; a document is a sequence of ids. Prefix doubling ranks
suffixes by their first 1, 2, 4, ... lines: a round sorts the distinct pairs of neighbouring ranks
and numbers them in that order. Suffixes whose start occurs only once are settled and leave the
sorting, so rounds shrink to the repeated part of the corpus.

An interval of the suffix array whose suffixes share their first lines is a repeated run. For each
line the shortest run with ``min_words`` words that starts there, and the shortest that ends there,
names its interval by two overlapping ranks. All places of an interval but the first are deleted.
Together these cover exactly every later copy of every maximal repeated run of that many words, and
since each line holds a word, no run needs more than ``log2(min_words)`` rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmmatch.llm.keys import DOC_KEY, with_doc_key
from firmmatch.plans.materialize import materialize

MIN_WORDS = 50
#: A run with more places than this is looked up apart from the others; results don't depend on it.
COMMON_COPIES = 1000

_WORD = r"[^\x20\x09-\x0D]+"
#: Blank lines belong to the line before them.
_LINE_END = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def _lines(text: Column) -> Column:
    return F.split(text, _LINE_END)


def _rank(rows: DataFrame, names: list[str], label: str) -> DataFrame:
    """Replace the columns ``names`` by ``rank``, their place in sorted order; rows whose values
    occur once are settled and dropped."""
    repeated = rows.groupBy(*names).agg(F.count("*").alias("places")).where("places > 1").select(*names)
    order = materialize(repeated.orderBy(*names).withColumn("rank", F.monotonically_increasing_id()), label)
    return rows.join(order, names).drop(*names)


def _candidate_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words that start or end at each line."""
    doc = Window.partitionBy(*DOC_KEY)
    before = F.coalesce(F.sum("words").over(doc.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summed = lines.withColumn("before", before).withColumn("after", F.col("before") + F.col("words"))
    ahead = doc.orderBy("before").rangeBetween(0, min_words - 1)
    behind = doc.orderBy("after").rangeBetween(-(min_words - 1), 0)
    runs = summed.select(
        "doc_id", *DOC_KEY, "line", "before", "after",
        F.count("*").over(ahead).alias("ahead"), F.max("line").over(ahead).alias("end"), F.max("after").over(ahead).alias("end_words"),
        F.count("*").over(behind).alias("behind"), F.min("line").over(behind).alias("begin"), F.min("before").over(behind).alias("begin_words"),
    )
    run = lambda start, length, unbroken, words: F.when(unbroken & (words >= min_words), F.struct(start.alias("line"), length.cast("int").alias("length")))
    found = F.array_compact(F.array_distinct(F.array(
        run(F.col("line"), F.col("ahead"), F.col("end") - F.col("line") + 1 == F.col("ahead"), F.col("end_words") - F.col("before")),
        run(F.col("begin"), F.col("behind"), F.col("line") - F.col("begin") + 1 == F.col("behind"), F.col("after") - F.col("begin_words")),
    )))
    return runs.select("doc_id", *DOC_KEY, F.explode(found).alias("run")).select("doc_id", *DOC_KEY, "run.*").distinct()


def _later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs (``line``, ``length``) of each document that occur earlier in the corpus."""
    lines = with_doc_key(docs.select("doc_id", "text")).select("doc_id", *DOC_KEY, F.posexplode(_lines(F.col("text"))).alias("line", "content"))
    lines = lines.select(
        "doc_id", *DOC_KEY, "line", F.regexp_count("content", F.lit(_WORD)).alias("words"),
        F.btrim("content", F.lit(" \t\n\x0b\f\r")).alias("content"),
    ).where("words > 0").select("doc_id", *DOC_KEY, "line", "words", F.xxhash64("content").alias("id_a"), F.xxhash64(F.lit(1), "content").alias("id_b"))
    suffixes = materialize(
        _rank(materialize(lines, "lines"), ["id_a", "id_b"], "line-ids").repartition(*DOC_KEY).dropDuplicates([*DOC_KEY, "line"]), "suffixes"
    )
    runs = materialize(_candidate_runs(suffixes, min_words), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    suffixes = suffixes.select(*DOC_KEY, "line", "rank")
    intervals, size = [], 1
    while size <= longest:
        start = suffixes.withColumnRenamed("rank", "first_rank")
        end = suffixes.select(*DOC_KEY, F.col("line").alias("last"), F.col("rank").alias("last_rank"))
        level = runs.where((F.col("length") >= size) & (F.col("length") < 2 * size)).withColumn("last", F.col("line") + F.col("length") - size)
        intervals.append(level.join(start, [*DOC_KEY, "line"]).join(end, [*DOC_KEY, "last"]).drop("last"))
        if 2 * size <= longest:
            next_half = suffixes.select(*DOC_KEY, (F.col("line") - size).alias("line"), F.col("rank").alias("next_rank"))
            pairs = suffixes.withColumnRenamed("rank", "this_rank").join(next_half, [*DOC_KEY, "line"])
            suffixes = materialize(_rank(pairs, ["this_rank", "next_rank"], "ranks"), "suffixes")
        size *= 2
    if not intervals:
        return runs.select(*DOC_KEY, "line", "length")
    name = ["length", "first_rank", "last_rank"]
    places = materialize(reduce(DataFrame.unionByName, intervals), "places")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *DOC_KEY, "line")
    repeated = materialize(places.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"), "repeated-runs")
    # Very common runs are few: written on their own they are small enough to be sent to the places, which
    # so need not meet in one task.
    common = materialize(repeated.where(F.col("copies") > COMMON_COPIES).drop("copies"), "common-runs")
    marked = places.join(common, name, "left")
    rare = marked.where("first is null").drop("first").join(repeated.where(F.col("copies") <= COMMON_COPIES).drop("copies"), name)
    return marked.where("first is not null").unionByName(rare).where(place != F.col("first")).select(*DOC_KEY, "line", "length")


def _merged_spans(runs: DataFrame) -> DataFrame:
    """Per document its deleted lines as sorted, disjoint spans (from, to)."""
    order = Window.partitionBy(*DOC_KEY).orderBy("line", "length")
    reach = F.max(F.col("line") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = runs.withColumn("opens", F.coalesce((F.col("line") > reach).cast("int"), F.lit(1))).withColumn("island", F.sum("opens").over(order))
    spans = islands.groupBy(*DOC_KEY, "island").agg(F.min("line").alias("from"), F.max(F.col("line") + F.col("length")).alias("to"))
    return spans.groupBy(*DOC_KEY).agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("removed_lines"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with later copies of repeated runs cut out of ``text``.

    A run is one or more whole lines in a row that hold ``min_words`` words together. Its first
    place, by ``doc_id`` and then line, stays. Lines are compared without surrounding white space;
    blank lines go or stay with the line before them. Adds ``removed_lines``, the cut spans as (from,
    to) over the non-blank lines from 0, empty where nothing was cut, in place of such a column of ``docs``. A null text stays null, and a
    text that repeats as a whole becomes empty. Rows with the same id and text are one document and
    keep the same lines. Rows without an id come last.
    """
    columns = [f"c{i}" for i in range(len(docs.columns))]
    keyed = with_doc_key(docs.select("doc_id", "text", F.struct(*[F.col(c).alias(a) for c, a in zip(docs.columns, columns)]).alias("row")))
    joined = keyed.join(_merged_spans(_later_copies(docs, min_words)), DOC_KEY, "left")
    spans = F.coalesce(F.col("removed_lines"), F.array().cast("array<struct<from:int,to:int>>"))

    def rest(lines: Column) -> Column:
        start = lambda i: F.coalesce(F.get("removed_lines", i - 1)["to"], F.lit(0))
        end = lambda i: F.coalesce(F.get("removed_lines", i)["from"], F.size(lines))
        gaps = F.transform(F.sequence(F.lit(0), F.size("removed_lines")), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
        return F.array_join(F.flatten(gaps), "\n")

    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.transform(F.array(_lines(F.col("text"))), rest)[0])
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[a].alias(c) for c, a in zip(docs.columns, columns) if c.lower() != "removed_lines"],
        spans.alias("removed_lines"),
    )
