"""Runnable jobs over one feed delivery folder.

Each job takes a session and the folder holding the delivery's tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that must write
(staging tables, merged targets, quarantines, the run report) write into a
fresh folder under the shared work root, so the delivery is never modified
and two jobs never see each other's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.staging import stage_snapshot
from feedsync.plans.config import (
    ALGAE_ROUTE,
    FEED_GUARD,
    BENTHIC,
    CHEMISTRY_FEED,
    CHEMISTRY_ROUTE,
    HABITAT,
    PHAB_ROUTE,
    TAXONOMY_ROUTE,
    Dataset,
    Inputs,
    Route,
)
from feedsync.plans.sync import STAGED_ID, SyncRun
from feedsync.store import TableStore

TRANSLATED_VIEWS = {
    "unified_taxonomy": "vw_transl_taxonomy",
    "unified_algae": "vw_transl_algae",
    "unified_phab": "vw_transl_phab",
    "unified_chemistry": "vw_transl_chemistry",
}


# -- staging ---------------------------------------------------------------


def _stage(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return SyncRun(spark, data_dir).stage(dataset)


def stage_benthic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benthic export from 2000 on as the typed, numbered staging table."""
    return _stage(spark, data_dir, BENTHIC)


def stage_habitat_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat export from 2000 on as the typed, numbered staging table."""
    return _stage(spark, data_dir, HABITAT)


def stage_chemistry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry export from 2000 on as the typed, numbered staging table."""
    return _stage(spark, data_dir, CHEMISTRY_FEED)


def stage_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat export coerced to the four staging types, every folder kept.

    Rows whose text does not fit a staging column are set aside, as staging
    does, instead of failing the job: they are written to the quarantine
    table of the run's store.
    """
    run = SyncRun(spark, data_dir)
    staged = stage_snapshot(run.inputs.read(HABITAT.table), cutoff=None, number=False)
    run.store.write(f"{HABITAT.table}_quarantine", staged.quarantine)
    return staged.rows


# -- translation ---------------------------------------------------------


def translated_rows(run: SyncRun, dataset: Dataset, route: Route, keep_staged_id: bool = False) -> DataFrame:
    out = run.translated(dataset, route)
    if keep_staged_id or "objectid" not in out.columns:
        return out
    return out.drop(STAGED_ID)


def _publish(spark: SparkSession, data_dir: str, dataset: Dataset, route: Route) -> DataFrame:
    run = SyncRun(spark, data_dir, persist_staging=False)
    out = run.translated(dataset, route, fill_unprojected=True)
    if "objectid" in out.columns:
        out = out.drop(STAGED_ID)
    else:
        out = out.withColumnRenamed(STAGED_ID, "staged_id")
    view = TRANSLATED_VIEWS[route.target]
    out.createOrReplaceTempView(view)
    return spark.table(view)


def translate_benthic_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows in unified_taxonomy's shape, invertebrate routes,
    with new object ids; published as ``vw_transl_taxonomy``."""
    return _publish(spark, data_dir, BENTHIC, TAXONOMY_ROUTE)


def translate_benthic_algae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged benthic rows in unified_algae's shape, algae routes, with new
    object ids; published as ``vw_transl_algae``."""
    return _publish(spark, data_dir, BENTHIC, ALGAE_ROUTE)


def translate_habitat_phab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged habitat rows in unified_phab's shape; phab has no id counter,
    so ``staged_id`` carries the staged objectid."""
    return _publish(spark, data_dir, HABITAT, PHAB_ROUTE)


def translate_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged chemistry rows in unified_chemistry's shape with the two-key
    station lookup and new object ids."""
    return _publish(spark, data_dir, CHEMISTRY_FEED, CHEMISTRY_ROUTE)


def publish_translated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxonomy translation published as ``vw_transl_taxonomy`` and read
    back by name."""
    translate_benthic_taxonomy(spark, data_dir)
    return spark.table("vw_transl_taxonomy")


# -- sync ------------------------------------------------------------------


def _sync_one(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    target: str,
    update: bool = True,
    guard: dict | None = FEED_GUARD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    run = SyncRun(spark, data_dir)
    result = run.sync_dataset(dataset, targets=(target,), update=update, guard=guard, keep=keep)[0]
    run.write_report()
    if result.rows is None:
        raise RuntimeError(f"sync into {target} failed: {run.failures}")
    return result.rows


def sync_benthic_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benthic export synced into unified_taxonomy; the whole target after."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_taxonomy")


def sync_keep_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benthic export synced into unified_taxonomy while rows already there
    keep their objectid, so links to them survive."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_taxonomy", keep=("objectid",))


def sync_benthic_algae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benthic export synced into unified_algae; the whole target after."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_algae")


def sync_habitat_phab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat export synced into unified_phab; the whole target after."""
    return _sync_one(spark, data_dir, HABITAT, "unified_phab")


def sync_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry export synced into unified_chemistry; the whole target after."""
    return _sync_one(spark, data_dir, CHEMISTRY_FEED, "unified_chemistry")


def sync_benthic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benthic export staged once and synced into both benthic targets.

    One row per target row afterwards, tagged with the target's name.
    """
    run = SyncRun(spark, data_dir)
    results = run.sync_dataset(BENTHIC)
    run.write_report()
    frames = []
    for result in results:
        rows = result.rows if result.rows is not None else run.store.read(result.target)
        frames.append(
            rows.select(
                F.lit(result.target).alias("target"),
                "objectid",
                "stationcode",
                "sampledate",
                "finalid",
                "record_origin",
            )
        )
    return frames[0].unionByName(frames[1])


def sync_all_datasets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All three exports into all four targets in one run; returns the
    persisted run report. Every target is published as a view by name.

    With ``store_dir`` the run continues from the tables kept there."""
    store = TableStore(spark, store_dir, Inputs(spark, data_dir).seeds()) if store_dir else None
    return SyncRun(spark, data_dir, store).sync_all()


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of one full run: per dataset, target and measure, the rows."""
    return SyncRun(spark, data_dir).sync_all()


def upsert_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert without a guard: new keys insert, every existing key takes the
    supplied columns."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_taxonomy", guard=None)


def upsert_taxonomy_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert that updates an existing key only where the target row is the
    feed's own (``record_origin = 'FEED'``)."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_taxonomy")


def insert_missing_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the keys the target lacks; existing rows never change."""
    return _sync_one(spark, data_dir, BENTHIC, "unified_taxonomy", update=False, guard=None)
