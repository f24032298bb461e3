"""Blocking: the target union, block sizes and the salted equi-join of each blocking pass.

Each pass is an inner equi-join of purchased records (the probe side) with targets (master rows
and all records) on the pass's keys, with the "earlier" rule as a join residual: the target is
master, or a record whose order is smaller. Passes are made disjoint: a pair is kept by the
first pass whose keys it shares, so the union needs no distinct and the pairs carry both
sides' columns without joining them back.

A hot key (one town holding a tenth of all rows, a placeholder phone, a chain's shared domain)
is quadratic. Before joining, block sizes are counted per pass and key; a key whose
records × targets exceed ``pairs_per_task`` is split into a g × g grid: each record takes one
row tile by hash and is copied to every column tile, each target takes one column tile and is
copied to every row tile. Every (record, target) pair then meets in exactly one of the g²
tiles, and the shuffle spreads the tiles over tasks; no pair is dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmmatch.config import DEFAULT_CONFIG, MatchConfig
from firmmatch.plans.materialize import materialize

KEY_COLUMNS = ("name_match", "address_norm", "zip5", "city_norm", "state_norm", "street_num", "phone10", "web_domain")
RECORD_DISPLAY = ("source_file", "company_name", "address_1", "city", "state", "zip")


def with_order(records: DataFrame, major: str = "source_file") -> DataFrame:
    """Add ``ord``: the struct (major, row_num) that decides which record is earlier.

    ``source_file`` (binary string order) for a one-shot import, ``load_seq`` for file-by-file
    loads and streams.
    """
    return records.withColumn("ord", F.struct(F.col(major).alias("major"), F.col("row_num").alias("row_num")))


def match_targets(stg_master: DataFrame, stg_records: DataFrame) -> DataFrame:
    """Master rows and records in one target shape; records must carry ``ord``."""
    ord_type = stg_records.schema["ord"].dataType
    master = stg_master.select(
        F.col("company_id").cast("string").alias("target_id"),
        F.lit("crm").alias("target_kind"),
        F.lit(None).cast("string").alias("target_file"),
        F.col("company_name").alias("target_name"),
        F.col("address").alias("target_address"),
        *KEY_COLUMNS,
        F.lit(None).cast(ord_type).alias("ord"),
    )
    records = stg_records.select(
        F.col("record_key").alias("target_id"),
        F.lit("purchased").alias("target_kind"),
        F.col("source_file").alias("target_file"),
        F.col("company_name").alias("target_name"),
        F.col("address_1").alias("target_address"),
        *KEY_COLUMNS,
        "ord",
    )
    return master.unionByName(records)


def _pass_keys(passes, extra_keys: Sequence[str]):
    return [(name, tuple(keys) + tuple(k for k in extra_keys if k not in keys)) for name, keys in passes]


def _key_present(cols: Sequence[Column]) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def _shares(keys: Sequence[str]) -> Column:
    """Whether both sides of a pair have the same value of each key."""
    c = F.lit(True)
    for k in keys:
        c = c & F.coalesce(F.col(k) == F.col(f"t_{k}"), F.lit(False))
    return c


def block_sizes(targets: DataFrame, passes, extra_keys: Sequence[str] = (), hashed: bool = False) -> DataFrame:
    """Per pass and key value: master rows and records sharing it (one aggregation for all passes).

    ``key`` is the array of the pass's key values; rows with a NULL key are in no block. With ``hashed`` it is
    96 bits of two hashes of them instead, for callers that only need the sizes.
    """
    def key(keys: Sequence[str]) -> Column:
        cols = [F.col(k) for k in keys]
        return F.struct(F.xxhash64(*cols), F.hash(*cols)) if hashed else F.array(*cols)

    entries = [
        F.struct(
            F.lit(name).alias("pass"),
            F.when(_key_present([F.col(k) for k in keys]), key(keys)).alias("key"),
        )
        for name, keys in _pass_keys(passes, extra_keys)
    ]
    exploded = targets.select("target_kind", F.explode(F.array(*entries)).alias("e")).where(
        F.col("e.key").isNotNull()
    )
    return exploded.groupBy(F.col("e.pass").alias("pass"), F.col("e.key").alias("key")).agg(
        F.count_if(F.col("target_kind") == "crm").alias("master_rows"),
        F.count_if(F.col("target_kind") == "purchased").alias("record_rows"),
    )


def count_candidates(targets: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many candidate pairs all passes find together (one row, ``row_count``), without forming any.

    A block of r records and m master rows holds r·m + r·(r - 1)/2 pairs. Pairs that several passes
    find are counted once by inclusion and exclusion over the blocks of all combinations of passes.
    """
    sets = [c for n in range(1, len(config.passes) + 1) for c in combinations(config.passes, n)]
    merged = [("+".join(name for name, _ in c), tuple(dict.fromkeys(k for _, keys in c for k in keys))) for c in sets]
    added = F.col("pass").isin([name for (name, _), c in zip(merged, sets) if len(c) % 2])
    pairs = F.expr("record_rows * master_rows + record_rows * (record_rows - 1) div 2")
    total = F.sum(F.when(added, pairs).otherwise(-pairs))
    return block_sizes(targets, merged, hashed=True).agg(F.coalesce(total, F.lit(0)).cast("long").alias("row_count"))


def records_with_candidates(targets: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``record_key`` of every record that has a candidate pair, once each, without forming any pair.

    A record has one where a block of its holds a master row or an earlier record.
    """
    entries = [
        F.when(_key_present([F.col(k) for k in keys]), F.struct(F.lit(name).alias("pass"), F.array(*[F.col(k) for k in keys]).alias("key")))
        for name, keys in config.passes
    ]
    rows = targets.select("target_kind", "target_id", "ord", F.explode(F.array(*entries)).alias("block")).where("block is not null")
    blocks = rows.groupBy("block").agg(F.bool_or(F.col("target_kind") == "crm").alias("has_master"), F.min("ord").alias("first"))
    held = rows.where(F.col("target_kind") == "purchased").join(blocks, "block").where(F.col("has_master") | (F.col("first") < F.col("ord")))
    return held.select(F.col("target_id").alias("record_key")).distinct()


def hot_blocks(sizes: DataFrame, pairs_per_task: int) -> DataFrame:
    """Keys whose join work exceeds one task's share, with the grid side ``tiles`` (> 1)."""
    work = F.col("record_rows") * (F.col("record_rows") + F.col("master_rows"))
    tiles = F.ceil(F.sqrt(work / F.lit(float(pairs_per_task)))).cast("int")
    return sizes.where((F.col("record_rows") > 0) & (work > F.lit(pairs_per_task))).select(
        "pass", "key", tiles.alias("tiles")
    )


def _tiled(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], id_cols: Sequence[str], own: str, copy: str, salts: int, hot_only: bool = False
):
    """Attach grid tiles: ``own`` tile by hash of the id, and one copy per ``copy`` tile.

    Rows of other blocks get a single tile; with ``hot_only`` they are left out.

    The list of hot blocks is copied once per salt, so that where it is too large to broadcast, a hot
    block's rows still spread over ``salts`` tasks.
    """
    hk = [F.col("key")[i].alias(f"_hk{i}") for i in range(len(keys))]
    h = hot.select(*hk, "tiles", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    cond = F.pmod(F.xxhash64(*[df[c] for c in id_cols], F.lit(1)), F.lit(salts)).cast("int") == h["_salt"]
    for i, k in enumerate(keys):
        cond = cond & (df[k] == h[f"_hk{i}"])
    joined = df.join(h, cond, "inner" if hot_only else "left").drop("_salt", *[f"_hk{i}" for i in range(len(keys))])
    tiles = F.coalesce(F.col("tiles"), F.lit(1))
    return joined.withColumns(
        {
            own: F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), tiles.cast("long")).cast("int"),
            copy: F.explode(F.sequence(F.lit(0), tiles - 1)),
        }
    ).drop("tiles")


def pair_pass(
    probe: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    earlier_passes: Sequence[Sequence[str]] = (),
    all_passes: Sequence[Sequence[str]] = (),
    salts: int = DEFAULT_CONFIG.hot_block_salts,
    parts: int | None = None,
) -> DataFrame:
    """Pairs of one blocking pass, with the earlier rule and without pairs of earlier passes.

    ``probe`` has record columns (``record_key``, ``ord``, display and key columns); ``targets``
    comes from :func:`match_targets`. The result carries the record's columns, the target's
    columns prefixed ``t_``, and ``passes``: how many of ``all_passes`` the pair shares. With
    ``parts`` the blocks are dealt over that many tasks, however few bytes they hold.
    """
    p = probe.where(_key_present([F.col(k) for k in keys]))
    t = targets.where(_key_present([F.col(k) for k in keys]))
    t = t.select(*[F.col(c).alias(f"t_{c}") for c in t.columns])
    p = _tiled(p, hot, keys, ["record_key"], "_rt", "_tt", salts)
    t = _tiled(t, hot, [f"t_{k}" for k in keys], ["t_target_id", "t_target_kind"], "_tt", "_rt", salts)
    if parts is not None:
        p = p.repartition(parts, "_rt", "_tt", *keys)
        t = t.repartition(parts, "_rt", "_tt", *[f"t_{k}" for k in keys])
    cond = (p["_rt"] == t["_rt"]) & (p["_tt"] == t["_tt"])
    for k in keys:
        cond = cond & (p[k] == t[f"t_{k}"])
    earlier = (t["t_target_kind"] == "crm") | (t["t_ord"] < p["ord"])
    pairs = p.join(t, cond & earlier, "inner").drop(p["_rt"], p["_tt"], t["_rt"], t["_tt"])

    for ks in earlier_passes:
        pairs = pairs.where(~_shares(ks))
    count = sum((F.when(_shares(ks), 1).otherwise(0) for ks in all_passes), F.lit(0))
    return pairs.withColumn("passes", count.cast("long"))


def candidate_pairs(
    probe: DataFrame,
    targets: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    extra_keys: Sequence[str] = (),
    hot: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """All candidate pairs of all passes, each pair once, with ``pass`` (the first pass finding it).

    ``extra_keys`` are added to every pass's keys: ``("street_num",)`` keeps exactly the pairs
    that can be duplicates, since both tiers need equal street numbers. ``parts`` is the number of
    tasks of each pass, for callers whose next step is heavy per pair: it then runs where the pairs
    are formed, and pairs, which can outnumber the rows by far, are never shuffled.
    """
    passes = _pass_keys(config.passes, extra_keys)
    if hot is None:
        hot = materialize(hot_blocks(block_sizes(targets, config.passes, extra_keys), config.pairs_per_task), "hot-blocks")
    out = None
    for i, (name, keys) in enumerate(passes):
        part = pair_pass(
            probe,
            targets,
            keys,
            hot.where(F.col("pass") == name),
            earlier_passes=[k for _, k in passes[:i]],
            all_passes=[k for _, k in passes],
            salts=config.hot_block_salts,
            parts=parts,
        ).withColumn("pass", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


#: What a row shows of itself in a pair. It travels as one array, so that both sides of a pair need the same columns.
SHOWN = ("company_name", "address_1", "city", "state", "zip")


def match_rows(stg_master: DataFrame, stg_records: DataFrame, shown: Sequence[str] = SHOWN) -> DataFrame:
    """Master rows and records in the one shape in which :func:`pairs_among` pairs them with each other.

    ``place`` puts master rows before all records, and these in their order.
    """
    sides = []
    for rows, is_record, own in ((stg_master, False, {"address_1": "address"}), (stg_records, True, {})):
        ord_type = stg_records.schema["ord"].dataType
        order = F.col("ord") if is_record else F.lit(None).cast(ord_type)
        sides.append(rows.select(
            F.col("record_key" if is_record else "company_id").cast("string").alias("id"),
            (F.col("source_file") if is_record else F.lit(None).cast("string")).alias("file"),
            F.struct(F.lit(is_record).alias("is_record"), order.alias("ord")).alias("place"),
            F.array(*[F.col(own.get(c, c)) for c in shown]).cast("array<string>").alias("shown"),
            *KEY_COLUMNS,
        ))
    return sides[0].unionByName(sides[1])


def _first_shared(passes) -> Column:
    """The name of the first of ``passes`` whose keys both sides of a pair share."""
    return F.coalesce(*[F.when(_shares(keys), F.lit(name)) for name, keys in passes])


def pairs_among(
    rows: DataFrame, config: MatchConfig, extra_keys: Sequence[str], parts: int, shown: Sequence[str] = SHOWN
) -> DataFrame:
    """The pairs of :func:`candidate_pairs` where every record is compared with master and all earlier records.

    ``rows`` are those of :func:`match_rows`, with further columns if need be. All blocks that a row is in
    share its ``extra_keys``, so each row is shuffled once, by these, and meets its partners of every pass in
    one task. Where one value of them has more rows than a task's share, its rows are shuffled once for each
    block instead. The rows of hot blocks are dealt over tiles, and each two tiles meet once.
    """
    passes = _pass_keys(config.passes, extra_keys)
    blocks = F.array_compact(F.array(*[
        F.when(_key_present([F.col(k) for k in keys]), F.struct(F.lit(name).alias("pass"), F.xxhash64(F.lit(name), *keys).alias("block")))
        for name, keys in passes
    ]))
    blocked = rows.withColumn("_in", F.explode(blocks)).select(*rows.columns, "_in.*")
    is_record = F.col("place.is_record")
    sizes = blocked.groupBy("block").agg(F.count_if(~is_record).alias("master_rows"), F.count_if(is_record).alias("record_rows"))
    hot = materialize(
        hot_blocks(sizes.select(F.lit(None).cast("string").alias("pass"), F.array("block").alias("key"), "master_rows", "record_rows"), config.pairs_per_task),
        "hot-blocks",
    )

    tiled = _tiled(blocked, hot, ["block"], ["id"], "_own", "_other", config.hot_block_salts, hot_only=True)
    tiled = tiled.withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}).drop("_other")
    meeting = ("pass", "block", "_low", "_high")
    dealt = tiled.repartition(parts, *meeting)
    targets = dealt.select(*[F.col(c).alias(f"t_{c}") for c in dealt.columns])
    once = (F.col("_low") == F.col("_high")) | (F.col("_own") != F.col("t__own"))
    in_tiles = dealt.join(targets, [F.col(c) == F.col(f"t_{c}") for c in meeting], "inner").where(once)

    # Fewer than ``parts`` values can have more rows than an even share.
    common = rows.groupBy(F.xxhash64(*extra_keys).alias("value")).count().where(F.col("count") > rows.count() / parts).collect()
    by_block = F.xxhash64(*extra_keys).isin([r["value"] for r in common])
    spots = F.when(by_block, F.transform(blocks, lambda b: b["block"])).otherwise(F.array(F.lit(0).cast("long")))
    located = rows.where(_key_present([F.col(k) for k in extra_keys])).withColumn("_spot", F.explode(spots))
    met = located.repartition(parts, *extra_keys, "_spot").withColumn("_in", F.explode(blocks)).select(*rows.columns, "_spot", "_in.*")
    met = met.where((F.col("_spot") == 0) | (F.col("_spot") == F.col("block"))).join(hot.select(F.col("key")[0].alias("block")), "block", "left_anti")
    before = Window.partitionBy(*extra_keys, "_spot", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct(*[F.col(c).alias(f"t_{c}") for c in rows.columns])).over(before)
    in_place = met.withColumn("_before", earlier).where(is_record).select(*rows.columns, "pass", F.inline("_before"))

    pairs = in_tiles.select(*in_place.columns).unionByName(in_place)
    pairs = pairs.where((F.col("t_place") < F.col("place")) & (F.col("pass") == _first_shared(passes)))

    further = [c for c in rows.columns if c not in ("id", "file", "place", "shown", *KEY_COLUMNS)]
    of_record = {c: F.col("shown")[i] for i, c in enumerate(shown)}
    of_target = {c: F.col("t_shown")[i] for i, c in enumerate(shown)}
    return pairs.select(
        F.col("id").alias("record_key"), F.col("place.ord").alias("ord"), F.col("file").alias("source_file"),
        *[c.alias(n) for n, c in of_record.items()], *KEY_COLUMNS, *further,
        F.col("t_id").alias("t_target_id"), F.when(F.col("t_place.is_record"), "purchased").otherwise("crm").alias("t_target_kind"),
        F.col("t_file").alias("t_target_file"),
        *[of_target[c].alias(n) for c, n in (("company_name", "t_target_name"), ("address_1", "t_target_address")) if c in of_target],
        *[f"t_{c}" for c in KEY_COLUMNS], F.col("t_place.ord").alias("t_ord"), *[f"t_{c}" for c in further],
        sum((F.when(_shares(keys), 1).otherwise(0) for _, keys in passes), F.lit(0)).cast("long").alias("passes"), "pass",
    )
