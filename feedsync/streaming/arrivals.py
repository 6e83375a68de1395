"""Exports read as a stream of arriving member files.

A feed may deliver its export file by file instead of as one snapshot. The
file stream source records which files each micro-batch consumed in its
checkpoint, so after a restart every file is processed exactly once. Each
sink below writes a batch into a fresh folder and commits it with a marker;
a batch replayed after a crash is either skipped (already committed) or
written again to a new folder, and readers only read committed folders.

* ``running_counts`` keeps a stateful count of rows per dataset, folder
  year and member file.
* ``stage_stream`` stages each batch and appends it to a staging table;
  object ids come from a small ledger of the ids earlier batches used.
* ``sync_stream`` merges each batch into a target, one guarded upsert per
  folder year in ascending order, and commits the target per year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedsync.functions.folders import folder_year, path_part
from feedsync.operators.staging import DEFAULT_CUTOFF_YEAR, stage_snapshot
from feedsync.plans.config import BENTHIC, TAXONOMY_ROUTE, Dataset, Route
from feedsync.plans.sync import SyncRun
from feedsync.store import list_names, make_dirs, touch


def member_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the Parquet member files arriving under ``root/<folder>/``,
    with ``SnapshotFolder`` and ``FileName`` restored from the path."""
    make_dirs(spark, root)
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    body = reader.parquet(root)
    path = F.col("_metadata.file_path")
    return body.select(
        path_part(path, 2).alias("SnapshotFolder"),
        path_part(path, 1).alias("FileName"),
        *[F.col(f"`{c}`") for c in body.columns],
    )


def member_schema(full: T.StructType) -> T.StructType:
    """Schema of a member file: the export's columns without the two that
    the path carries."""
    return T.StructType([f for f in full.fields if f.name not in ("SnapshotFolder", "FileName")])


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


# -- running counts ----------------------------------------------------------


def running_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """A streaming aggregate: rows per dataset, folder year and member file."""
    parts = [
        s.select(
            F.lit(name).alias("dataset"),
            folder_year(F.col("SnapshotFolder")).alias("folder_year"),
            "SnapshotFolder",
            "FileName",
        )
        for name, s in streams.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("dataset", "folder_year", "SnapshotFolder", "FileName").agg(
        F.count(F.lit(1)).alias("rows")
    )


def write_counts(counts: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep each batch's complete count table in a fresh folder under
    ``out/data`` and commit it with a marker under ``out/done``; a replayed
    batch writes a new folder, and readers take the newest committed one."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{out}/data/{name}")
        touch(spark_of(batch), f"{out}/done/{name}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def folder_year_totals(spark: SparkSession, out: str) -> DataFrame:
    """Rows and files per dataset and folder year, from the newest count
    table the stream committed."""
    latest = list_names(spark, f"{out}/done")[-1]
    counts = spark.read.parquet(f"{out}/data/{latest}")
    return counts.groupBy("dataset", "folder_year").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("SnapshotFolder", "FileName").cast("long").alias("files"),
    )


# -- staging -----------------------------------------------------------------


def _ledger(spark: SparkSession, ledger: str) -> list[tuple[int, int, int, str]]:
    """Committed batches as (batch id, first id, ids used, folder name).

    Each entry is an empty marker named ``<batch>-<first>-<used>-<folder>``,
    created only after the batch's rows were written.
    """
    out = []
    for name in list_names(spark, ledger):
        b, first, used, folder = name.split("-", 3)
        out.append((int(b), int(first), int(used), folder))
    return out


def stage_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    out: str,
    cutoff: int = DEFAULT_CUTOFF_YEAR,
) -> str:
    """Stage one micro-batch into a fresh folder under ``out`` and commit it
    in the ledger; returns the committed folder name.

    Rows are numbered after the ids of all earlier batches, in read order
    within the batch, so ids are unique and rise within each file. Rows with
    over-long text go to the quarantine with their ids, as in batch staging.
    A batch already in the ledger is not staged again.
    """
    ledger = f"{out}/_ledger"
    committed = _ledger(spark, ledger)
    for b, _, _, folder in committed:
        if b == batch_id:
            return folder
    base = max([first + used for b, first, used, _ in committed if b < batch_id], default=0)
    staged = stage_snapshot(batch, cutoff=cutoff, id_start=base)
    folder = f"{batch_id:09d}{uuid.uuid4().hex[:8]}"
    staged.rows.write.parquet(f"{out}/rows/{folder}")
    staged.quarantine.write.parquet(f"{out}/quarantine/{folder}")
    used = spark.read.parquet(f"{out}/rows/{folder}").count() + spark.read.parquet(f"{out}/quarantine/{folder}").count()
    touch(spark, f"{ledger}/{batch_id}-{base}-{used}-{folder}")
    return folder


def stage_stream(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    cutoff: int = DEFAULT_CUTOFF_YEAR,
) -> StreamingQuery:
    """Stage arriving files into ``out`` until the input is consumed."""
    kept = stream.where(folder_year(F.col("SnapshotFolder")) >= cutoff)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, batch, batch_id, out, cutoff)

    return (
        kept.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def staged_table(spark: SparkSession, out: str) -> DataFrame:
    """The staged rows of every committed batch (unfinished attempts are
    never read)."""
    folders = [f"{out}/rows/{folder}" for _, _, _, folder in _ledger(spark, f"{out}/_ledger")]
    return spark.read.parquet(*folders)


# -- sync --------------------------------------------------------------------


def sync_batch(
    run: SyncRun,
    batch: DataFrame,
    batch_id: int,
    dataset: Dataset = BENTHIC,
    route: Route = TAXONOMY_ROUTE,
    cutoff: int = DEFAULT_CUTOFF_YEAR,
) -> None:
    """Merge one micro-batch, one guarded upsert per folder year, oldest
    first. Rows are typed as in staging and ordered by read order within a
    year. Each year's new target version is named after the batch and year,
    and switching to it is the commit, so a replayed batch skips the years
    it already merged. Rows that cannot be staged or merged are set aside per
    batch; ``SyncRun.quarantined`` reads them together."""
    if batch.isEmpty():
        return
    tag = f"b{batch_id:09d}"
    typed = stage_snapshot(batch, cutoff=cutoff, number=False)
    run.store.write(f"{dataset.table}_quarantine_{tag}", typed.quarantine)
    staged = typed.rows
    merged = {v.rsplit("-", 1)[-1] for v in run.store.versions(route.target) if f"-{tag}-" in v}
    run.sync_by_year(dataset, route, staged, version_tag=tag, skip=lambda year: f"y{year}" in merged)


def sync_stream(
    run: SyncRun,
    stream: DataFrame,
    checkpoint: str,
    dataset: Dataset = BENTHIC,
    route: Route = TAXONOMY_ROUTE,
    cutoff: int = DEFAULT_CUTOFF_YEAR,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Merge arriving files into ``route``'s target, batch by batch."""
    kept = stream.where(folder_year(F.col("SnapshotFolder")) >= cutoff)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sync_batch(run, batch, batch_id, dataset, route, cutoff)

    writer = kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
