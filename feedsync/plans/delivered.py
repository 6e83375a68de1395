"""Syncs that start from exports as delivered and keep their tables.

Exports arrive as folder trees or zip archives, one folder per export table.
Targets, the id registry, quarantines and run reports live in a lasting store,
so each run continues from the one before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.staging import DEFAULT_CUTOFF_YEAR
from feedsync.plans.config import DATASETS, TARGETS, Dataset, Inputs
from feedsync.plans.sync import SyncRun
from feedsync.session import fresh_run_folder
from feedsync.sources.snapshots import read_snapshot_tree, read_zipped_snapshot
from feedsync.store import TableStore

ID_COLUMNS = (
    "stationcode", "sampledate", "collectionmethodcode", "replicate", "sampletypecode", "finalid",
    "lifestagecode", "matrixname", "analytename", "fractionname", "locationcode",
)


def sync_into(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    exports: Mapping[str, DataFrame] | None = None,
    datasets: Sequence[Dataset] = tuple(DATASETS.values()),
) -> SyncRun:
    """One run into the tables at ``store_dir``; returns the finished run.

    Tables the store does not hold yet start from those in ``data_dir``. A
    failed target keeps its last version, the others go on, and the run then
    raises once its report is written.
    """
    run = SyncRun(spark, data_dir, TableStore(spark, store_dir, Inputs(spark, data_dir).seeds()), exports=exports)
    failures = []
    for dataset in datasets:
        run.sync_dataset(dataset)
        failures += run.failures
    run.advance_registry(tuple(r.target for d in datasets for r in d.routes))
    run.write_report()
    if failures:
        raise RuntimeError(f"sync failed: {failures}")
    return run


def changes_by_year(run: SyncRun) -> DataFrame:
    """What a finished run did to its targets: rows per target and sample year
    now, and how many of them the run inserted and updated."""
    out = None
    for name, changes in run.changes.items():
        found = [(year, changes.get((year, "inserted"), 0), changes.get((year, "updated"), 0)) for year in {y for y, _ in changes}]
        changed = run.spark.createDataFrame(found, "sample_year int, inserted long, updated long")
        years = run.store.read(name).groupBy(F.year(TARGETS[name].dated).alias("sample_year")).agg(F.count("*").alias("rows"))
        part = years.join(F.broadcast(changed), "sample_year", "left").select(
            F.lit(name).alias("target"), "sample_year", "rows",
            F.coalesce("inserted", F.lit(0)).alias("inserted"), F.coalesce("updated", F.lit(0)).alias("updated"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def exports_in_trees(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Exports laid out at ``<root>/<table>/<folder>/<file>``."""
    tables = [d.table for d in DATASETS.values()]
    return {t: read_snapshot_tree(spark, f"{root}/{t}", DEFAULT_CUTOFF_YEAR) for t in tables}


def exports_in_archives(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Exports shipped as zip archives in ``<root>/<table>``, unpacked once."""
    tables = [d.table for d in DATASETS.values()]
    return {t: read_zipped_snapshot(spark, f"{root}/{t}", DEFAULT_CUTOFF_YEAR) for t in tables}


def target_keys(store: TableStore) -> DataFrame:
    """Every row of every target by name, id, owner and key; columns outside
    a target's key are NULL."""
    types = {f.name: f.dataType for t in TARGETS for f in store.read(t).schema.fields}
    out = None
    for name, target in TARGETS.items():
        key = [
            (F.col(c) if c in target.keys else F.lit(None)).cast(types[c]).alias(c) for c in ID_COLUMNS
        ]
        rows = store.read(name).select(F.lit(name).alias("target"), "objectid", *key, "record_origin")
        out = rows if out is None else out.unionByName(rows)
    return out


def sync_archives(spark: SparkSession, data_dir: str, archives: str, store_dir: str | None = None) -> DataFrame:
    """Zip archives of all three exports synced into all four targets;
    returns the targets' keys."""
    store_dir = store_dir or fresh_run_folder(spark, "sync")
    return target_keys(sync_into(spark, data_dir, store_dir, exports_in_archives(spark, archives)).store)
