"""Jobs that run one step of a sync on its own, for checking and tuning.

Each applies a single operator (one kind of crosswalk rule, one filter, one
lookup join, numbering, deduplication, the id base) to the staged or
translated rows of a delivery, so the step can be inspected in isolation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions.predicates import matches
from feedsync.operators import crosswalk
from feedsync.operators.crosswalk import Join, Rule
from feedsync.operators.ids import id_high_water
from feedsync.operators.keys import dedupe, duplicates
from feedsync.operators.merge import conform
from feedsync.plans.config import (
    BENTHIC,
    CHEMISTRY_FEED,
    METHOD_NAME,
    REGISTRY_TABLE,
    TARGETS,
    TAXONOMY,
    TAXONOMY_METHODS,
    TAXONOMY_ROUTE,
    Dataset,
)
from feedsync.plans.jobs import translated_rows
from feedsync.plans.sync import STAGED_ID, SyncRun

# -- single kinds of rules -------------------------------------------------


def _blank(v) -> bool:
    return v is None or str(v).strip() == ""


def _is_plain_column(rule: Rule) -> bool:
    return (
        _blank(rule.special_value)
        and _blank(rule.special_function)
        and _blank(rule.default_value)
        and not _blank(rule.src_table)
        and not _blank(rule.src_column)
    )


def _has_default(rule: Rule) -> bool:
    return _blank(rule.special_value) and _blank(rule.special_function) and not _blank(rule.default_value)


def _is_constant(rule: Rule) -> bool:
    return not _blank(rule.special_value)


def _is_expression(rule: Rule) -> bool:
    return _blank(rule.special_value) and not _blank(rule.special_function)


def apply_rules(
    run: SyncRun,
    dataset: Dataset,
    target: str,
    keep: Callable[[Rule], bool],
) -> DataFrame:
    """Staged rows (all of them, no route filter) mapped by the target's
    rules that ``keep`` selects; keyed by the staged objectid."""
    staged = run.stage(dataset)
    schema = run.store.read(target).schema
    rules = [r for r in run.rules() if r.dest_table.lower() == target and keep(r)]
    tables = {dataset.table: staged}
    for name in dataset.lookups:
        tables[name] = run.store.read(name)
    return crosswalk.translate(tables, rules, target, schema, carry={"objectid": "objectid"})


# Columns of unified_taxonomy that are mapped as they stand, without a default.
PLAIN_COLUMNS = ("sampledate", "collectionmethodcode", "baresult", "labsampleid", "resultqualcode", "collectionmethodname")


def map_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain column rules of unified_taxonomy: staged and lookup columns renamed
    and cast. A column that no rule fills is NULL."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    mapped = apply_rules(run, BENTHIC, TAXONOMY.name, _is_plain_column)
    types = dict(run.store.read(TAXONOMY.name).dtypes)
    return mapped.select(
        "objectid", *[F.col(c) if c in mapped.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in PLAIN_COLUMNS]
    )


def map_rule_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column rules with a default: the cast value, or the default when NULL
    (a lookup miss included)."""
    return apply_rules(SyncRun(spark, data_dir, persist_staging=False), BENTHIC, TAXONOMY.name, _has_default)


def map_rule_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant rules: a typed literal wins over the column the rule names.
    The staged ``program`` is shown beside it."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    out = apply_rules(run, BENTHIC, TAXONOMY.name, _is_constant)
    staged = run.stage(BENTHIC).select("objectid", "program")
    return out.join(staged, "objectid").select("objectid", "record_origin", "program")


def map_rule_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression rules evaluated over the staged and joined tables, the
    whole expression cast to the target type."""
    return apply_rules(SyncRun(spark, data_dir, persist_staging=False), BENTHIC, TAXONOMY.name, _is_expression)


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translated taxonomy rows reduced to the columns unified_taxonomy
    shares with them, in target order and types."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    tr = translated_rows(run, BENTHIC, TAXONOMY_ROUTE)
    return conform(tr, run.store.read(TAXONOMY.name).schema)


# -- filters and lookups ---------------------------------------------------


def filter_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows passing ANDed equality tests."""
    staged = SyncRun(spark, data_dir, persist_staging=False).stage(BENTHIC)
    cond = {"program": "Ambient Bioassessment", "lifestagecode": "L"}
    return staged.where(matches(cond)).select("objectid", "program", "lifestagecode")


def _joined(run: SyncRun, dataset: Dataset, joins: list[Join]) -> DataFrame:
    tables = {dataset.table: run.stage(dataset)}
    for name in dataset.lookups:
        tables[name] = run.store.read(name)
    return crosswalk.join_lookups(tables, dataset.table, joins)


def filter_route_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows whose looked-up method name is an invertebrate
    route; codes that miss the lookup drop out."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    method = Join("method_lookup", BENTHIC.table, (("collectionmethodcode", "collectionmethodcode"),))
    joined = _joined(run, BENTHIC, [method])
    kept = joined.where(matches({METHOD_NAME: list(TAXONOMY_METHODS)}))
    return kept.select(
        F.col(f"{BENTHIC.table}.objectid"),
        F.col(f"{BENTHIC.table}.collectionmethodcode"),
        F.col(METHOD_NAME),
    )


def join_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged chemistry rows enriched from the station lookup on the code as
    staged; misses keep NULL lookup columns."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    station = Join("station_lookup", CHEMISTRY_FEED.table, (("stationcode", "stationcode"),))
    joined = _joined(run, CHEMISTRY_FEED, [station])
    base = CHEMISTRY_FEED.table
    return joined.select(
        F.col(f"{base}.objectid"),
        F.col(f"{base}.stationcode"),
        F.col("station_lookup.countyname"),
        F.col("station_lookup.watershed"),
        F.col("station_lookup.landuse"),
    )


def _target_joins(run: SyncRun, target: str) -> list[Join]:
    schema = run.store.read(target).schema
    return crosswalk.plan_rules(run.rules(), target, schema.fieldNames()).joins


def join_station_datum_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged chemistry rows enriched from the station lookup on station code
    and datum, as the chemistry rules pair them."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    joins = [j for j in _target_joins(run, "unified_chemistry") if j.table == "station_lookup"]
    joined = _joined(run, CHEMISTRY_FEED, joins)
    base = CHEMISTRY_FEED.table
    return joined.select(
        F.col(f"{base}.objectid"),
        F.col(f"{base}.stationcode"),
        F.col(f"{base}.datum"),
        F.col("station_lookup.latitude"),
        F.col("station_lookup.longitude"),
    )


def join_method_and_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows with every lookup the taxonomy rules name, each
    joined once in dependency order; no defaults applied."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    joined = _joined(run, BENTHIC, _target_joins(run, TAXONOMY.name))
    return joined.select(
        F.col(f"{BENTHIC.table}.objectid"),
        F.col("method_lookup.collectionmethodname"),
        F.col("station_lookup.countyname"),
    )


def validate_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that would be ignored or break a run, with the reason."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    targets = {name: run.store.read(name).columns for name in TARGETS}
    return crosswalk.validate(spark, run.store.read("xwalk_rules"), targets)


# -- keys and ids ----------------------------------------------------------


def dedupe_translated_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One translated taxonomy row per key: the one with the lowest new id."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    tr = translated_rows(run, BENTHIC, TAXONOMY_ROUTE)
    return dedupe(tr, list(TAXONOMY.keys), ["objectid"])


def duplicate_taxonomy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every translated taxonomy row whose key repeats, with the count."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    tr = translated_rows(run, BENTHIC, TAXONOMY_ROUTE)
    keys = list(TAXONOMY.keys)
    return duplicates(tr.select("objectid", *keys), keys).select("objectid", *keys, "count")


def assign_taxonomy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids of the translated taxonomy rows: base + rank of staged id."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    tr = run.translated(BENTHIC, TAXONOMY_ROUTE)
    return tr.select(F.col(STAGED_ID).alias("staged_id"), "objectid")


def id_high_water_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: largest objectid, registry floor and the base for new ids."""
    run = SyncRun(spark, data_dir, persist_staging=False)
    registry = run.store.read(REGISTRY_TABLE)
    frames = [id_high_water(run.store.read(name), registry, name) for name in TARGETS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
