"""Jobs that look at the shared tables after, or before, a sync: reports for
monitoring staff, a preview of changed mapping rules, and the undo of a sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.operators import crosswalk
from feedsync.operators.analysis import nearest_measurements, visit_metrics, yearly_trends
from feedsync.operators.crosswalk import Rule
from feedsync.operators.ids import materialise
from feedsync.plans.config import CHEMISTRY, DATASETS, PHAB, TARGETS, TAXONOMY, Inputs, Target
from feedsync.plans.merging import write_by_year
from feedsync.plans.sync import SyncRun
from feedsync.store import TableStore, new_version

ROW_ID = "__row"
KEPT_EDIT = "__kept_edit"


def water_quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend over the years of every analyte at every station."""
    return yearly_trends(Inputs(spark, data_dir).read(CHEMISTRY.name))


def pair_taxonomy_with_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invertebrate sample with the water chemistry nearest in time."""
    inputs = Inputs(spark, data_dir)
    samples = inputs.read(TAXONOMY.name).select("stationcode", "sampledate").distinct()
    return nearest_measurements(samples, inputs.read(CHEMISTRY.name))


def habitat_visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical habitat of each site visit per analyte."""
    return visit_metrics(Inputs(spark, data_dir).read(PHAB.name))


# -- organisms counted twice -------------------------------------------------


def alike(value: Column) -> Column:
    """Text without differences in case or white space, no-break spaces included."""
    return F.lower(F.trim(F.regexp_replace(value, "[ \\t\\n\\r\\u00a0]+", " ")))


def repeated_records(rows: DataFrame, target: Target) -> DataFrame:
    """Rows whose keys differ only in time of day, case or white space from
    another's: ``group_id``, the lowest objectid among them, and ``copies``."""
    kinds = dict(rows.dtypes)
    same = [
        F.to_date(k) if k == target.dated else alike(F.col(k)) if kinds[k] == "string" else F.col(k) for k in target.keys
    ]
    group = Window.partitionBy(*same)
    counted = rows.withColumn("group_id", F.min("objectid").over(group)).withColumn("copies", F.count(F.lit(1)).over(group))
    return counted.where("copies > 1")


def double_counted_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisms that unified_taxonomy counts twice after a sync."""
    from feedsync.plans.jobs import sync_benthic_taxonomy

    return repeated_records(sync_benthic_taxonomy(spark, data_dir), TAXONOMY).select(
        "objectid", "group_id", "copies", "record_origin", "sampledate", "finalid", "baresult"
    )


# -- changed mapping rules ---------------------------------------------------


def preview_rules(run: SyncRun, new_rules: Sequence[Rule]) -> DataFrame:
    """Per target column, the translated rows whose value other rules would change.

    The rows translated by the current rules carry their staged columns along,
    so that the new rules map the same rows again without a join of both results.
    No target changes. Lookups must hold one row per key under both sets of rules.
    """
    out = None
    for dataset in DATASETS.values():
        staged = run.stage(dataset)
        tables = {dataset.table: staged} | {name: run.store.read(name) for name in dataset.lookups}
        for route in dataset.routes:
            schema = run.store.read(route.target).schema
            columns = [
                c for c in schema.fieldNames()
                if c != "objectid" and any(r.dest_table.lower() == route.target and r.dest_column.lower() == c.lower() for r in run.rules())
            ]
            before = crosswalk.translate(
                tables, run.rules(), route.target, schema, conditions=route.conditions, fill_unprojected=True,
                carry={f"__staged_{c}": c for c in staged.columns}, extra_joins=route.joins,
            )
            again = before.select(
                *[F.col(f"__staged_{c}").alias(c) for c in staged.columns], *[F.col(c).alias(f"__old_{c}") for c in columns]
            )
            after = crosswalk.translate(
                tables | {dataset.table: again}, new_rules, route.target, schema, fill_unprojected=True,
                carry={f"__old_{c}": f"__old_{c}" for c in columns},
            )
            have = {c.lower() for c in after.columns}
            counts = [F.count(F.lit(1)).alias("rows")]
            for c in columns:
                old, new = F.col(f"__old_{c}"), F.col(c) if c.lower() in have else F.lit(None)
                counts += [
                    F.count_if(~old.eqNullSafe(new)).alias(f"changed_{c}"),
                    F.count_if(old.isNotNull() & new.isNull()).alias(f"lost_{c}"),
                    F.count_if(old.isNull() & new.isNotNull()).alias(f"gained_{c}"),
                ]
            listed = F.array(*[
                F.struct(F.lit(c).alias("column_name"), "rows", *[F.col(f"{n}_{c}").alias(n) for n in ("changed", "lost", "gained")])
                for c in columns
            ])
            part = after.agg(*counts).select(F.lit(route.target).alias("target"), F.inline(listed))
            out = part if out is None else out.unionByName(part)
    return out


# -- undoing a sync ----------------------------------------------------------


def undo_sync(store: TableStore, target: Target, before: str, synced: str) -> DataFrame:
    """Take back what the sync from version ``before`` to ``synced`` did to the
    stored target, but keep what was edited since; returns the target.

    A row that still equals its synced state returns to its earlier one, or is
    removed if the sync inserted it. Edited rows stay as they are, and deleted
    ones stay deleted. Rows the sync had changed but that were edited since are
    listed in the table ``<target>_kept_edits``. Undoing a sync again changes
    nothing. All versions stay readable.
    """
    keys, columns = list(target.keys), store.read(target.name).columns
    states = {"now": store.read(target.name), "synced": store.read_version(target.name, synced), "before": store.read_version(target.name, before)}
    joined = None
    for name, rows in states.items():
        state = rows.select(*keys, F.struct(*columns).alias(name))
        joined = state if joined is None else joined.join(state, keys, "left")
    unedited = F.col("now").eqNullSafe(F.col("synced"))
    touched = F.col("synced").isNotNull() & ~F.col("synced").eqNullSafe(F.col("before"))
    restored = F.when(unedited, F.col("before")).otherwise(F.col("now"))
    # Written once, since both tables below are made from it.
    rows = joined.select(restored.alias("row"), (touched & ~unedited).alias(KEPT_EDIT)).where("row is not null")
    rows = materialise(rows.select("row.*", KEPT_EDIT), "restored")
    store.write(f"{target.name}_kept_edits", rows.where(KEPT_EDIT).drop(KEPT_EDIT))
    return write_by_year(store, target, rows.drop(KEPT_EDIT), new_version())
