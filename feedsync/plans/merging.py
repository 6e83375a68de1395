"""Merges into stored targets that write only what changes.

A target is stored in one folder per sample year. Since the sample date is part
of every key, a row and its match always lie in the same year, so a merge reads
and writes the years its source carries and takes over the folders of all others
as they are. Inserting missing keys only adds files.

Each written row notes what the merge did to it and how many source rows carried
its key. Counts for the run report, and which years changed at all, are read from
these notes in the files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.merge import ACTIONS, missing_rows, upsert
from feedsync.plans.config import Target
from feedsync.store import ACTION_NOTE, ROWS_NOTE, TableStore, period_of

YEAR_COLUMN = "sample_year"
CHANGES = ("inserted", "updated")


@dataclass
class Merged:
    """A target after a merge, with its counts."""

    rows: DataFrame
    actions: dict[str, int]  # target rows by what happened to them
    duplicates: int  # source rows beyond the first of their key
    rows_after: int
    by_year: dict[tuple[int, str], int] = field(default_factory=dict)  # rows by sample year and change


def _written(store: TableStore, target: Target, rows: DataFrame, version: str) -> tuple[list[str], DataFrame]:
    """Write ``rows`` by sample year; the folders, and what was noted in them.

    Each task writes the years of its own rows, so that merged rows, most of
    the target at first, are not moved once more only to be written."""
    dated = rows.withColumn(YEAR_COLUMN, F.year(target.dated))
    folders = store.write_periods(target.name, dated, YEAR_COLUMN, version)
    if not folders:
        return folders, dated.limit(0)
    return folders, store.spark.read.option("basePath", store.data_path(target.name, version)).parquet(*folders)


def write_by_year(store: TableStore, target: Target, rows: DataFrame, version: str) -> DataFrame:
    """Replace the stored target by ``rows``, in one folder per sample year."""
    folders, _ = _written(store, target, rows, version)
    return store.switch_to(target.name, version, folders) if folders else store.write(target.name, rows.limit(0))


def merge_into(
    store: TableStore,
    target: Target,
    source: DataFrame,
    version: str,
    update: bool = True,
    guard: Mapping[str, object] | None = None,
    keep: tuple[str, ...] = (),
    years: list[int] | None = None,
) -> Merged:
    """Merge ``source`` into the stored target and switch readers to the result.

    ``source`` has one row per key, without NULL keys, and the number of rows
    that carried the key in ``merge_rows``. For ``update``, ``guard`` and
    ``keep`` see ``upsert``; ``years`` are those of the source, if known. Folders of years in which nothing is inserted or
    updated stay part of the table as they are. A target that is not stored by
    year yet is written in full.
    """
    keys = list(target.keys)
    parts = store.parts(target.name)
    current = None
    if all(period_of(part, YEAR_COLUMN) for part in parts):
        if years is None:
            years = [year for (year,) in source.select(F.year(target.dated)).distinct().collect()]
        current = store.read_periods(target.name, YEAR_COLUMN, list(map(str, years)))
    by_year = current is not None
    if current is None:
        current = store.read(target.name)
    if update:
        merged = upsert(current, source, keys, guard=guard, with_action=True, keep=keep, carry=[ROWS_NOTE])
        merged = merged.withColumnRenamed("action", ACTION_NOTE)
    else:
        merged = missing_rows(current, source, keys).withColumns(
            {ACTION_NOTE: F.lit("inserted"), ROWS_NOTE: F.lit(None).cast("long")}
        )
    folders, notes = _written(store, target, merged, version)
    counted = notes.groupBy(YEAR_COLUMN, ACTION_NOTE).agg(F.count("*"), F.sum(F.col(ROWS_NOTE) - 1)).collect()
    changed = {str(year) for year, action, _, _ in counted if action in CHANGES}
    new = [f for f in folders if period_of(f, YEAR_COLUMN) in changed or (update and not by_year)]
    old = parts if not update else [p for p in parts if by_year and period_of(p, YEAR_COLUMN) not in changed]
    if old + new:
        rows = store.switch_to(target.name, version, old + new, current.schema)
    else:
        rows = store.write(target.name, current.limit(0))

    actions = dict.fromkeys(ACTIONS, 0)
    for _, action, count, _ in counted:
        actions[action] += count
    duplicates = sum(more or 0 for _, _, _, more in counted)
    if not update:
        carried, more = source.agg(F.count("*"), F.coalesce(F.sum(F.col(ROWS_NOTE) - 1), F.lit(0))).first()
        actions["protected"], duplicates = carried - actions["inserted"], more
    after = rows.count()
    actions["untouched"] = after - sum(actions[a] for a in ACTIONS if a != "untouched")
    changes = {(year, action): count for year, action, count, _ in counted if action in CHANGES}
    return Merged(rows, actions, duplicates, after, changes)
