"""Rule-based quality ledger: every rule is evaluated once per document, policies come later.

A ledger row holds a document's measurements and one bit per failed rule. A policy is a named set of
rules; applying it, or asking what it would keep without one of its rules, is bit arithmetic on the
ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from firmmatch.plans.materialize import materialize

#: Rules in bit order; a document fails a rule when the expression over its measurements is true.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Policy versions: the rules that reject a document. A published version never changes.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "2024-1": ("too_few_words", "repeated_windows", "symbols", "repeated_lines"),
    "2024-2": tuple(RULES),
}
CURRENT = "2024-2"

_SPACE = r"[\x20\x09-\x0D]+"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more, in sorting time.

    Windows are sorted by hash with their positions, so repeated ones are neighbours; the positions
    of those, sorted again, tell how many words they cover together.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
        )

    def repeated(windows: Column) -> Column:
        same = lambda w, j: w["h"].eqNullSafe(F.get(windows, j)["h"])
        return F.sort_array(F.transform(F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(F.sort_array(windows(h)), lambda w: _let(repeated(w), covered)))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failed rules of every document, with ``doc_id``.

    A null, empty or blank text has no words and fails ``too_few_words``. Repeated rows are judged
    one by one. No documents give an empty ledger.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), _SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"),
    ))
    line_counts = _let(F.coalesce(lines, F.array().cast("array<string>")), lambda l: F.struct(
        F.size(l).cast("long").alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines")
    ))
    rows = docs.select(
        "doc_id", measured.alias("m"), line_counts.alias("l"),
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
    ).select("doc_id", "m.*", "n_symbols", "l.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    whole = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(whole)).alias("failed")).agg(F.count("*").alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("failed", "docs", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("only_by_this_rule"),
        )
    )


def sole_rule(policy: str) -> Column:
    """The one rule of the policy that a ledger row fails; null where it fails none or several."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    return F.coalesce(*[F.when(failed == mask((rule,)), F.lit(rule)) for rule in POLICIES[policy]])


def judge(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """A stored ledger with ``base_failed``, the policy's verdict ``kept``, and what each rule does alone.

    ``sole_rule`` names the rule without which a rejected document would stay, and ``sole_rule_docs``
    counts the documents that this rule alone rejects. Both are null for all other documents.
    """
    alone = ablations(ledger, policy).select(F.col("rule").alias("sole_rule"), F.col("only_by_this_rule").alias("sole_rule_docs"))
    judged = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failed", sole_rule(policy).alias("sole_rule"),
    )
    # one row per rule
    return judged.join(F.broadcast(alone), "sole_rule", "left").select(*judged.columns, "sole_rule_docs")


def quality_verdicts(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Write the ledger of ``docs`` once and apply a policy to it (see :func:`judge`)."""
    return judge(materialize(build_ledger(docs), "quality-ledger"), policy)
