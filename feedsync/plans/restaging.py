"""Bringing a staging table up to date from a newer full export.

Each run records every member file's row count and a digest of its rows. The next
full export is compared with that record; only files that are new or changed are
typed and numbered again. Rows of all other files are copied from the staging
table with their ids moved to where a full staging would number them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsync.operators.ids import materialise
from feedsync.operators.staging import READ_ORDER, numbered_rows, prune_years
from feedsync.plans.config import Dataset
from feedsync.plans.sync import SyncRun

FILE = ["snapshotfolder", "filename"]
SHIFT = "__shift"


def file_record(export: DataFrame) -> DataFrame:
    """One row per member file: its folder and name, number of rows, and a digest.

    Files have the same digest if they hold the same rows, copies counted, in any
    order. NULL equals NULL and NaN equals NaN; text compares exactly.
    """
    columns = sorted((c for c in export.columns if c not in READ_ORDER[:2]), key=str.lower)
    values = [F.col(f"`{c}`") for c in columns]
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    row = [*values, F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values]), F.lit(",".join(columns).lower())]
    sums = [F.sum(F.xxhash64(F.lit(salt), *row).cast("decimal(20,0)")).cast("string") for salt in (1, 2)]
    return export.groupBy(*[F.col(c).alias(c.lower()) for c in READ_ORDER[:2]]).agg(
        F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("digest")
    )


def compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """Files of either record with ``change`` (new, gone, changed or same) and their old and new rows."""
    joined = old.alias("o").join(new.alias("n"), FILE, "full_outer")
    change = (
        F.when(F.col("o.rows").isNull(), "new")
        .when(F.col("n.rows").isNull(), "gone")
        .when((F.col("o.rows") == F.col("n.rows")) & (F.col("o.digest") == F.col("n.digest")), "same")
        .otherwise("changed")
    )
    return joined.select(
        *FILE, change.alias("change"),
        F.coalesce("o.rows", F.lit(0)).alias("old_rows"), F.coalesce("n.rows", F.lit(0)).alias("new_rows"),
    )


def _rows_before(rows: Column) -> Column:
    """Sum of ``rows`` over the files that come earlier in read order; one value per file is summed up."""
    return F.coalesce(F.sum(rows).over(Window.orderBy(*FILE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _moved(rows: DataFrame, shifts: DataFrame) -> DataFrame:
    """The rows of the files in ``shifts``, their ids moved by the file's shift."""
    return rows.join(shifts, FILE).withColumn("objectid", (F.col("objectid") + F.col(SHIFT)).cast("int")).select(rows.columns)


def restage(run: SyncRun, dataset: Dataset) -> DataFrame:
    """Update the staging table and quarantine that ``run``'s store holds from
    the run's export, and return the files with what changed.

    Both end as a full staging would leave them, ids included; later steps of
    ``run`` use them. Without a record of an earlier staging every file is new.
    """
    record = f"{dataset.table}_files"
    export = run.export(dataset)
    kept = export if run.cutoff is None else prune_years(export, run.cutoff)
    new = materialise(file_record(kept), "files")
    earlier = run.store.has(record)
    files = materialise(compared(run.store.read(record) if earlier else new.limit(0), new), "changes")

    again = F.col("change").isin("new", "changed")
    first = _rows_before(F.col("new_rows"))
    shifts = materialise(
        files.select(
            *FILE, "change",
            F.when(again, first - _rows_before(F.when(again, F.col("new_rows")).otherwise(0)))
            .otherwise(first - _rows_before(F.col("old_rows"))).alias(SHIFT),
        ),
        "shifts",
    )
    wanted = shifts.where(again).select(*[F.col(c.lower()).alias(c) for c in READ_ORDER[:2]])
    fresh = numbered_rows(export.join(wanted, list(READ_ORDER[:2]), "left_semi"), run.cutoff)
    staged = _moved(fresh, shifts.where(again))
    if earlier:
        same = shifts.where("change = 'same'")
        for table in (dataset.table, f"{dataset.table}_quarantine"):
            staged = staged.unionByName(_moved(run.store.read(table).select(staged.columns), same))
    run.write_staged(dataset, staged)
    run.store.write(record, new)
    return files
