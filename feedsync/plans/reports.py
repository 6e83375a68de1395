"""Reports a data team reads before and after a sync.

Profiles of the raw exports (missing values, over-long text, late rows,
lookup misses), checks of the translated feed (repeated and NULL keys), a dry
run of the merge, dashboards over the targets, and the outcome of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.functions.casts import STAGING_TEXT_LIMIT
from feedsync.functions.predicates import matches
from feedsync.functions.text import normal_name, station_key
from feedsync.operators.keys import any_null, key_stats, null_key_columns
from feedsync.operators.merge import ACTIONS, conform, merge_actions
from feedsync.operators.profile import (
    key_checks,
    late_rows,
    long_texts,
    lookup_misses,
    null_profile,
    union_tagged,
)
from feedsync.operators.samples import sample_metrics
from feedsync.operators.staging import stage_snapshot, stage_types
from feedsync.operators.versions import compare_versions
from feedsync.plans.config import (
    ALGAE_METHODS,
    ALGAE_ROUTE,
    BENTHIC,
    CHEMISTRY_FEED,
    CHEMISTRY_ROUTE,
    DATASETS,
    FEED_GUARD,
    HABITAT,
    PHAB_ROUTE,
    REGISTRY_TABLE,
    TARGETS,
    TAXONOMY,
    TAXONOMY_METHODS,
    TAXONOMY_ROUTE,
    Inputs,
)
from feedsync.plans.jobs import translated_rows
from feedsync.plans.sync import SyncRun

ROUTES = (
    (BENTHIC, TAXONOMY_ROUTE),
    (BENTHIC, ALGAE_ROUTE),
    (HABITAT, PHAB_ROUTE),
    (CHEMISTRY_FEED, CHEMISTRY_ROUTE),
)


def _typed(spark: SparkSession, data_dir: str, dataset) -> DataFrame:
    """Staged rows of an export without ids (reports need no numbering)."""
    return stage_snapshot(Inputs(spark, data_dir).read(dataset.table), number=False).rows


# -- raw exports ---------------------------------------------------------


def snapshot_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: rows, NULLs, empty strings and NaN counted apart."""
    inputs = Inputs(spark, data_dir)
    frames = [null_profile(inputs.read(d.table), d.name) for d in DATASETS.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def text_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than the staging limit in every folder of every
    export, one row per (row, column)."""
    inputs = Inputs(spark, data_dir)
    frames = [long_texts(inputs.read(d.table), d.name, STAGING_TEXT_LIMIT) for d in DATASETS.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "dataset", "snapshotfolder", "filename", F.col("filerow").cast("long"), "column_name", "length"
    )


def late_rows_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export folder: rows, rows filed after their sample year, and the
    largest lag in years."""
    inputs = Inputs(spark, data_dir)
    frames = [late_rows(inputs.read(d.table), d.name) for d in DATASETS.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values with no exact match in the method or station lookup."""
    inputs = Inputs(spark, data_dir)
    methods = inputs.read("method_lookup")
    stations = inputs.read("station_lookup")
    frames = []
    for d in DATASETS.values():
        staged = _typed(spark, data_dir, d)
        for lookup, column, table, key in (
            ("method", "collectionmethodcode", methods, "collectionmethodcode"),
            ("station", "stationcode", stations, "stationcode"),
        ):
            if column in staged.columns:
                misses = lookup_misses(staged, column, table, key)
                frames.append(
                    misses.select(F.lit(d.name).alias("dataset"), F.lit(lookup).alias("lookup"), "value", F.col("rows").cast("long"))
                )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unrouted_benthic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows that reach neither benthic target, with why."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    staged = run.stage(BENTHIC)
    methods = run.store.read("method_lookup").select("collectionmethodcode", "collectionmethodname")
    joined = staged.select("objectid", "collectionmethodcode").join(methods, "collectionmethodcode", "left")
    routed = list(TAXONOMY_METHODS) + list(ALGAE_METHODS)
    reason = (
        F.when(F.col("collectionmethodcode").isNull(), "no_code")
        .when(F.col("collectionmethodname").isNull(), "unknown_code")
        .when(~F.col("collectionmethodname").isin(routed), "other_method")
    )
    return joined.select("objectid", "collectionmethodcode", reason.alias("reason")).where(F.col("reason").isNotNull())


def taxa_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon names that differ only in case or white space."""
    staged = _typed(spark, data_dir, BENTHIC).where(F.col("finalid").isNotNull())
    per_name = staged.groupBy("finalid").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy(normal_name(F.col("finalid")).alias("normal"))
        .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def station_sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and export from 2000 on: distinct sample dates, first and
    last date, rows."""
    frames = []
    for d in DATASETS.values():
        staged = _typed(spark, data_dir, d)
        frames.append(
            staged.where(F.col("stationcode").isNotNull())
            .groupBy(station_key(F.col("stationcode")).alias("station"))
            .agg(
                F.count_distinct("sampledate").cast("long").alias("samples"),
                F.min("sampledate").alias("first_date"),
                F.max("sampledate").alias("last_date"),
                F.count(F.lit(1)).cast("long").alias("rows"),
            )
            .select("station", F.lit(d.name).alias("dataset"), "samples", "first_date", "last_date", "rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resubmitted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry result keys that repeat with different results."""
    staged = _typed(spark, data_dir, CHEMISTRY_FEED)
    keys = ["stationcode", "sampledate", "matrixname", "analytename", "fractionname", "replicate"]
    grouped = staged.groupBy(*keys).agg(
        (F.count_distinct("result") + F.max(F.col("result").isNull().cast("int"))).cast("long").alias("versions"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("result").alias("min_result"),
        F.max("result").alias("max_result"),
    )
    return grouped.where(F.col("versions") >= 2)


# -- translated feed -------------------------------------------------------


def _all_translated(spark: SparkSession, data_dir: str, number: bool = True) -> tuple[SyncRun, dict[str, DataFrame]]:
    run = SyncRun(spark, data_dir)
    return run, {route.target: run.translated(ds, route, number=number) for ds, route in ROUTES}


def duplicate_keys_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: translated rows, distinct keys, repeated keys and the
    rows they cover, before deduplication. Ids play no part, so the feed is
    translated without numbering."""
    _, translated = _all_translated(spark, data_dir, number=False)
    frames = [
        key_stats(tr, list(TARGETS[name].keys)).select(F.lit(name).alias("target"), "*")
        for name, tr in translated.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translated benthic rows that cannot merge because a key is NULL;
    written as the quarantine table."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    frames = []
    for route in (TAXONOMY_ROUTE, ALGAE_ROUTE):
        tr = translated_rows(run, BENTHIC, route)
        keys = list(TARGETS[route.target].keys)
        frames.append(
            tr.where(any_null(keys)).select(
                F.lit(route.target).alias("target"), "objectid", null_key_columns(keys).alias("null_columns")
            )
        )
    return run.store.write("key_quarantine", frames[0].unionByName(frames[1]))


def _preview(spark: SparkSession, data_dir: str) -> tuple[SyncRun, DataFrame, DataFrame]:
    run = SyncRun(spark, data_dir, persist_staging=False)
    tr = run.translated(BENTHIC, TAXONOMY_ROUTE)
    src = conform(run.survivors(TAXONOMY_ROUTE, tr), run.store.read(TAXONOMY.name).schema)
    target = run.store.read(TAXONOMY.name)
    return run, src, merge_actions(target, src, list(TAXONOMY.keys), guard=FEED_GUARD)


_PREVIEW_NAMES = {"inserted": "insert", "updated": "update", "protected": "protect", "untouched": "untouched"}


def sync_diff_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the taxonomy sync: each key's action and its id before and
    after. Nothing is written."""
    _, _, acts = _preview(spark, data_dir)
    keys = list(TAXONOMY.keys)
    action = F.col("__action")
    named = F.create_map(*[x for k, v in _PREVIEW_NAMES.items() for x in (F.lit(k), F.lit(v))])[action]
    return acts.select(
        *[F.coalesce(F.col(f"__t.{k}"), F.col(f"__s.{k}")).alias(k) for k in keys],
        named.alias("action"),
        F.col("__t.objectid").alias("old_objectid"),
        F.when(action.isin("inserted", "updated"), F.col("__s.objectid")).otherwise(F.col("__t.objectid")).alias("new_objectid"),
    )


def protected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target keys the feed carries but may not overwrite, with how many
    supplied columns would have changed."""
    _, src, acts = _preview(spark, data_dir)
    keys = {k for k in TAXONOMY.keys}
    compared = [c for c in src.columns if c not in keys and c != "objectid"]
    changed = sum((~F.col(f"__t.{c}").eqNullSafe(F.col(f"__s.{c}"))).cast("int") for c in compared)
    return acts.where(F.col("__action") == "protected").select(
        F.col("__t.objectid").alias("objectid"),
        F.col("__t.record_origin").alias("record_origin"),
        changed.cast("int").alias("changed_columns"),
    )


# -- targets ---------------------------------------------------------------


def _targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return {name: inputs.read(name) for name in TARGETS}


def target_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: NULL keys, repeated keys, NULL ids and repeated ids."""
    frames = [key_checks(df, name, list(TARGETS[name].keys)) for name, df in _targets(spark, data_dir).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, station and sample year: rows, feed rows, sample dates."""
    frames = {
        name: df.groupBy("stationcode", F.year("sampledate").alias("sample_year")).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count(F.when(F.col("record_origin") == "FEED", 1)).cast("long").alias("feed_rows"),
            F.count_distinct("sampledate").cast("long").alias("samples"),
        )
        for name, df in _targets(spark, data_dir).items()
    }
    return union_tagged(frames)


def feed_share_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and owner: rows and their share of the target."""
    frames = {
        name: df.groupBy("record_origin").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        for name, df in _targets(spark, data_dir).items()
    }
    counts = union_tagged(frames)
    total = F.sum("rows").over(Window.partitionBy("target"))
    return counts.select("target", "record_origin", "rows", (F.col("rows") / total).alias("share"))


def stations_missing_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, station codes the station lookup lacks, with row counts."""
    stations = Inputs(spark, data_dir).read("station_lookup")
    frames = {
        name: lookup_misses(df, "stationcode", stations, "stationcode").select(
            F.col("value").alias("stationcode"), F.col("rows").cast("long")
        )
        for name, df in _targets(spark, data_dir).items()
    }
    return union_tagged(frames)


# -- runs ------------------------------------------------------------------


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, keys inserted, updated, protected and untouched by a
    guarded sync of every export."""
    report = SyncRun(spark, data_dir).sync_all()
    return report.where(F.col("measure").isin(*ACTIONS)).select(
        "target", F.col("measure").alias("action"), "rows"
    )


def advance_id_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id registry after a full sync: each floor raised to its target's
    new largest objectid."""
    run = SyncRun(spark, data_dir)
    run.sync_all()
    return run.store.read(REGISTRY_TABLE).select(
        "table_name", "registration_id", F.col("base_id").cast("long").alias("base_id")
    )


def sync_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one guarded taxonomy sync changed: per target column, the rows
    whose value differs afterwards, plus the inserted and untouched row
    counts, so a reviewer sees the effect of a run column by column."""
    run = SyncRun(spark, data_dir)
    before = run.store.read(TAXONOMY.name)
    result = run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,))[0]
    if result.rows is None:
        raise RuntimeError(f"taxonomy sync failed: {run.failures}")
    keys = list(TAXONOMY.keys)
    b, a = before.alias("b"), result.rows.alias("a")
    cond = None
    for k in keys:
        test = F.col(f"b.{k}") == F.col(f"a.{k}")
        cond = test if cond is None else cond & test
    joined = b.join(a, cond, "full_outer")
    both = F.col(f"b.{keys[0]}").isNotNull() & F.col(f"a.{keys[0]}").isNotNull()
    others = [c for c in before.columns if c not in keys]
    wide = joined.agg(
        F.count(F.when(F.col(f"b.{keys[0]}").isNull(), 1)).alias("__inserted"),
        *[F.count(F.when(both & ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), 1)).alias(c) for c in others],
    )
    entries = [F.struct(F.lit("(inserted rows)").alias("column_name"), F.col("__inserted").alias("changed_rows"))]
    entries += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed_rows")) for c in others]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(TAXONOMY.name).alias("target"), "e.column_name", F.col("e.changed_rows").cast("long")
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a full sync set aside, per dataset, target and reason: text too
    long for staging, or NULL key columns (named), to drive feed fixes."""
    run = SyncRun(spark, data_dir)
    run.sync_all()
    frames = []
    for name, dataset in DATASETS.items():
        text = run.store.read(f"{dataset.table}_quarantine")
        frames.append(
            text.groupBy().agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(name).alias("dataset"),
                F.lit(None).cast("string").alias("target"),
                F.lit("text_over_limit").alias("reason"),
                F.lit(None).cast("string").alias("detail"),
                "rows",
            )
        )
        for route in dataset.routes:
            keyq = run.store.read(f"{route.target}_key_quarantine")
            frames.append(
                keyq.groupBy(F.col("null_columns").alias("detail"))
                .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                .select(
                    F.lit(name).alias("dataset"),
                    F.lit(route.target).alias("target"),
                    F.lit("null_key").alias("reason"),
                    "detail",
                    "rows",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("rows") > 0)


def target_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one taxonomy sync added, changed and left alone, read afterwards
    from the two committed versions of the target."""
    run = SyncRun(spark, data_dir)
    run.store.write(TAXONOMY.name, run.store.read(TAXONOMY.name))
    result = run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,))[0]
    if result.rows is None:
        raise RuntimeError(f"taxonomy sync failed: {run.failures}")
    old, new = (run.store.read_version(TAXONOMY.name, v) for v in run.store.versions(TAXONOMY.name)[-2:])
    return compare_versions(old, new, TAXONOMY.keys)


def withdrawn_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows the feed owns whose key the full export no longer carries.

    Folders of every year and rows with over-long text count as carried. Only
    key columns are read and joined.
    """
    run = SyncRun(spark, data_dir)
    out = None
    for dataset, route in ROUTES:
        whole = stage_types(run.export(dataset)).withColumn("objectid", F.lit(None).cast("int"))
        keys = list(TARGETS[route.target].keys)
        carried = run.translated(dataset, route, staged=whole, number=False).select(*keys)
        owned = run.store.read(route.target).where(matches(FEED_GUARD))
        rows = owned.join(carried, keys, "left_anti").select(
            F.lit(route.target).alias("target"), "objectid", "stationcode", "sampledate", "last_edited_date"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def taxonomy_sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invertebrate sample: count, richness, dominance and diversity."""
    return sample_metrics(Inputs(spark, data_dir).read(TAXONOMY.name))
