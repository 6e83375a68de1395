"""Jobs on the file side of a sync: reading exports, naming tables, CSV
hand-off, and the plain reshaping steps of staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.ids import number_rows
from feedsync.operators.staging import READ_ORDER, folder_counts, lowercase_columns
from feedsync.plans.config import BENTHIC, CHEMISTRY_FEED, HABITAT, Inputs
from feedsync.plans.sync import SyncRun
from feedsync.session import fresh_run_folder
from feedsync.sinks.csv import read_csv, read_records, write_csv
from feedsync.sources.snapshots import union_by_name


def lowercase_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chemistry export with lower-cased column names, values untouched."""
    out = lowercase_columns(Inputs(spark, data_dir).read(CHEMISTRY_FEED.table))
    return out.select(
        "snapshotfolder", "filename", "filerow", "stationcode", "sampledate",
        "analytename", "result", "mdl", "rl", "resqualcode", "datum",
    )


def number_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benthic export row with a gap-free 0-based id in read order."""
    places = Inputs(spark, data_dir).read(BENTHIC.table).select(*READ_ORDER)
    return number_rows(places, READ_ORDER, id_col="objectid", id_type="bigint")


def prune_snapshot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry export folders from 2000 on: name, year, rows."""
    return folder_counts(Inputs(spark, data_dir).read(CHEMISTRY_FEED.table), cutoff=2000)


def union_results_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat and chemistry results stacked by column name."""
    inputs = Inputs(spark, data_dir)
    out = union_by_name({"habitat": inputs.read(HABITAT.table), "chemistry": inputs.read(CHEMISTRY_FEED.table)})
    return out.select(
        "dataset", "SnapshotFolder", "StationCode", "SampleDate", "AnalyteName", "LocationCode",
        "VariableResult", "Result", "MDL", "Datum", "Replicate",
    )


def read_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery's tables by name, then read the taxonomy target
    and the method lookup by name and join them."""
    run = SyncRun(spark, data_dir)
    for name in ("unified_taxonomy", "method_lookup"):
        run.store.read(name).createOrReplaceTempView(name)
    target = spark.table("unified_taxonomy")
    methods = spark.table("method_lookup").select("collectionmethodcode", "collectionmethodname")
    return target.select("objectid", "collectionmethodcode").join(
        methods, "collectionmethodcode", "left"
    ).select("objectid", "collectionmethodcode", "collectionmethodname")


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the benthic export, write it as headerless CSV, and read the
    files back as one raw record per staged row."""
    staged = SyncRun(spark, data_dir, persist_staging=False).stage(BENTHIC)
    folder = fresh_run_folder(spark, "csv")
    write_csv(staged, folder)
    return read_records(spark, folder)


def load_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the CSV hand-off: export the staged benthic rows, then
    load the files by position into the staged schema."""
    staged = SyncRun(spark, data_dir, persist_staging=False).stage(BENTHIC)
    folder = fresh_run_folder(spark, "csv")
    write_csv(staged, folder)
    return read_csv(spark, folder, staged.schema)


def replace_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged benthic rows as table ``staged_benthic``, replacing
    any earlier one, and report its size as read back by name."""
    run = SyncRun(spark, data_dir)
    staged = run.stage(BENTHIC)
    run.store.write("staged_benthic", staged)
    run.store.publish("staged_benthic")
    table = spark.table("staged_benthic")
    return table.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("staged_benthic").alias("table_name"), "rows", F.lit(len(table.columns)).alias("columns")
    )

