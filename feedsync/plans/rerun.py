"""Running a sync again: after a stop, on the same export, and year by year.

A target is only ever replaced by writing a complete new version and then
switching to it, and the id registry advances only after that switch. So a
run stopped anywhere leaves the old target readable and no ids consumed,
and rerunning it gives exactly what one clean run gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.plans.config import BENTHIC, TAXONOMY, TAXONOMY_ROUTE, Inputs
from feedsync.plans.sync import StopRequested, SyncRun
from feedsync.session import fresh_run_folder
from feedsync.store import TableStore


def _store(spark: SparkSession, data_dir: str, purpose: str) -> TableStore:
    return TableStore(spark, fresh_run_folder(spark, purpose), Inputs(spark, data_dir).seeds())


def sync_taxonomy_once(spark: SparkSession, data_dir: str, store: TableStore, on_step=None) -> DataFrame:
    """One guarded taxonomy sync into ``store``; advances the registry."""
    run = SyncRun(spark, data_dir, store=store, on_step=on_step)
    result = run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,))[0]
    if result.rows is None:
        raise RuntimeError(f"taxonomy sync failed: {run.failures}")
    run.advance_registry((TAXONOMY.name,))
    run.write_report()
    return result.rows


def restart_sync_after_stop(spark: SparkSession, data_dir: str, stop_at: str = "written") -> DataFrame:
    """Stop a taxonomy sync after its new target was written but before the
    switch, check readers still see the old target, then rerun it."""
    store = _store(spark, data_dir, "restart")
    before = store.current_version(TAXONOMY.name)

    def stop(step: str, name: str) -> None:
        if step == stop_at and name == TAXONOMY.name:
            raise StopRequested(f"stopped at {step} of {name}")

    try:
        sync_taxonomy_once(spark, data_dir, store, on_step=stop)
    except StopRequested:
        pass
    if store.current_version(TAXONOMY.name) != before:
        raise RuntimeError("a stopped run switched the target")
    store.on_step = None
    return sync_taxonomy_once(spark, data_dir, store)


def resync_same_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the same export twice; the keys whose row the second run
    changed, with their objectid before and after."""
    store = _store(spark, data_dir, "resync")
    first = sync_taxonomy_once(spark, data_dir, store)
    second = sync_taxonomy_once(spark, data_dir, store)
    keys = list(TAXONOMY.keys)
    a, b = first.alias("a"), second.alias("b")
    cond = None
    for k in keys:
        test = F.col(f"a.{k}") == F.col(f"b.{k}")
        cond = test if cond is None else cond & test
    joined = a.join(b, cond, "full_outer")
    differs = None
    for c in first.columns:
        test = ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        differs = test if differs is None else differs | test
    return joined.where(differs).select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        F.col("a.objectid").alias("objectid_before"),
        F.col("b.objectid").alias("objectid_after"),
    )


def backfill_taxonomy_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the benthic export into unified_taxonomy one folder year at a
    time, oldest first, each year merging into the previous year's result
    and writing the target before the next year starts."""
    store = _store(spark, data_dir, "backfill")
    run = SyncRun(spark, data_dir, store=store)
    staged = run.stage(BENTHIC)
    result = run.sync_by_year(BENTHIC, TAXONOMY_ROUTE, staged)
    run.advance_registry((TAXONOMY.name,))
    run.write_report()
    return result if result is not None else store.read(TAXONOMY.name)
