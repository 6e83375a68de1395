"""A sync run: stage each export, translate it per route, and merge it.

For one route the steps are: translate the staged rows by the crosswalk and
keep the route's rows; number them from the target's id base in staged
order; set aside rows with a NULL key column; keep the lowest-numbered row
per key; guarded upsert into the target, written as a new version and then
switched. The id registry advances once, after the loads.

Every step that is read more than once is materialised once: the staging
table and the numbered translation are written, so counts, quarantines and
the merge read them instead of computing them again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators import crosswalk
from feedsync.operators.ids import id_base, materialise, write_numbered
from feedsync.functions.folders import folder_year
from feedsync.operators.keys import any_null, dedupe, null_key_columns
from feedsync.operators.merge import ACTIONS
from feedsync.operators.staging import DEFAULT_CUTOFF_YEAR, numbered_rows, set_aside, stage_snapshot, too_long
from feedsync.plans.config import (
    DATASETS,
    FEED_GUARD,
    REGISTRY_TABLE,
    RULES_TABLE,
    TARGETS,
    Dataset,
    Inputs,
    Route,
)
from feedsync.plans.merging import merge_into
from feedsync.session import fresh_run_folder
from feedsync.store import ROWS_NOTE, TableStore, new_version, period_of

STAGED_ID = "__staged_id"
YEAR = "__year"
POSITION = "__position"
READ_KEY = "__read_"
FIRST = "__first"
FITS = "fits_staging"
REPORT_SCHEMA = "dataset string, target string, measure string, rows bigint, status string"


class StopRequested(Exception):
    """Raised by a step hook to stop a run at a chosen point."""


@dataclass
class RouteResult:
    target: str
    rows: DataFrame | None
    status: str


class SyncRun:
    """One run over a feed delivery in ``data_dir``.

    Tables the run writes (staging, quarantines, targets, registry, report)
    go to ``store``; by default a fresh folder under the shared work root,
    seeded with the delivery's lookups, rules, registry and targets. With
    ``persist_staging`` false the staged rows are used where they were
    numbered (already written once) and no staging table is replaced, for
    jobs that only inspect or translate them.

    A store in a lasting folder lets a later run continue from this one: its
    written targets and registry win over the delivery's. ``exports`` gives
    the raw exports by table name where they do not lie in ``data_dir`` as one
    table each, such as a folder tree or zip archives.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: TableStore | None = None,
        cutoff: int | None = DEFAULT_CUTOFF_YEAR,
        on_step: Callable[[str, str], None] | None = None,
        persist_staging: bool = True,
        exports: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.persist_staging = persist_staging
        self.inputs = Inputs(spark, data_dir)
        self.exports = dict(exports or {})
        self.store = store or TableStore(spark, fresh_run_folder(spark, "sync"), self.inputs.seeds())
        if on_step is not None:
            self.store.on_step = on_step
        self.cutoff = cutoff
        self.report_rows: list[tuple] = []
        self._staged: dict[str, DataFrame] = {}
        self._rules = None
        self.failures: list[tuple[str, str]] = []
        self.changes: dict[str, dict[tuple[int, str], int]] = {}  # per target, rows changed by its last merge

    # -- bookkeeping -----------------------------------------------------

    def _record(self, dataset: str, target: str | None, measure: str, rows: int | None, status: str = "ok") -> None:
        self.report_rows.append((dataset, target, measure, None if rows is None else int(rows), status))

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.report_rows, REPORT_SCHEMA)

    def write_report(self) -> DataFrame:
        return self.store.write("sync_run_report", self.report())

    def rules(self) -> list[crosswalk.Rule]:
        if self._rules is None:
            self._rules = crosswalk.load_rules(self.store.read(RULES_TABLE))
        return self._rules

    def quarantined(self, name: str) -> DataFrame:
        """All rows set aside in table ``name``, those of every stream batch included."""
        parts = [t for t in self.store.names() if t == name or t.startswith(f"{name}_b")]
        frames = [self.store.read(t) for t in sorted(parts)]
        if not frames:
            raise KeyError(f"nothing was set aside in {name}")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=True)
        return out

    # -- staging -----------------------------------------------------------

    def export(self, dataset: Dataset) -> DataFrame:
        """The raw export of a dataset."""
        return self.exports[dataset.table] if dataset.table in self.exports else self.inputs.read(dataset.table)

    def stage(self, dataset: Dataset, record: bool = True) -> DataFrame:
        """Stage an export once per run and replace its staging table."""
        if dataset.name in self._staged:
            return self._staged[dataset.name]
        raw = self.export(dataset)
        if not self.persist_staging:
            self._staged[dataset.name] = stage_snapshot(raw, cutoff=self.cutoff).rows
            return self._staged[dataset.name]
        rows, held = self.write_staged(dataset, numbered_rows(raw, self.cutoff))
        if record:
            self._record(dataset.name, None, "read", raw.count())
            self._record(dataset.name, None, "staged", rows.count())
            self._record(dataset.name, None, "quarantined_text", held.count())
        return rows

    def write_staged(self, dataset: Dataset, numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write the numbered rows once, those that fit apart from those with
        over-long text, as the staging table and its quarantine."""
        version = new_version()
        # Rows stay in the order of their ids, so that later steps can number them where they lie.
        told = numbered.withColumn(FITS, ~too_long(numbered)).sortWithinPartitions(FITS, "objectid")
        folders = self.store.write_periods(dataset.table, told, FITS, version)
        fitting = [f for f in folders if period_of(f, FITS) == "true"]
        others = [f for f in folders if f not in fitting]
        held = self.spark.read.parquet(*others) if others else numbered.limit(0)
        held = self.store.write(f"{dataset.table}_quarantine", set_aside(held))
        if fitting:
            rows = self.store.switch_to(dataset.table, version, fitting)
        else:
            rows = self.store.write(dataset.table, numbered.limit(0))
        self._staged[dataset.name] = rows
        return rows, held

    # -- translation -----------------------------------------------------

    def translated(
        self,
        dataset: Dataset,
        route: Route,
        staged: DataFrame | None = None,
        fill_unprojected: bool = False,
        number: bool = True,
    ) -> DataFrame:
        """Staged rows reshaped to the route's target, route filter applied.

        Carries ``__staged_id``. Targets with an id counter get ``objectid``
        = base + rank by staged id, the base being the larger of the target's
        largest objectid and its registry floor. With ``number`` false no ids
        are assigned, for reports that only need the translated values.
        """
        if staged is None:
            if number:
                staged = self.stage(dataset)
            else:
                raw = self.export(dataset)
                typed = stage_snapshot(raw, cutoff=self.cutoff, number=False).rows
                staged = typed.withColumn("objectid", F.lit(None).cast("int"))
        target = self.store.read(route.target)
        tables = {dataset.table: staged}
        for name in dataset.lookups:
            tables[name] = self.store.read(name)
        out = crosswalk.translate(
            tables,
            self.rules(),
            route.target,
            target.schema,
            conditions=route.conditions,
            carry={STAGED_ID: "objectid"},
            fill_unprojected=fill_unprojected,
            keys=TARGETS[route.target].keys,
            extra_joins=route.joins,
        )
        if not number:
            return out.drop(STAGED_ID)
        base = id_base(target, self.store.read(REGISTRY_TABLE), route.target)
        if base is None:
            return materialise(out, "translated")
        order = [STAGED_ID] + [c for c in out.columns if c != STAGED_ID]
        return write_numbered(out, order, "translated", start=base + 1, block_columns=1)

    # -- merge -------------------------------------------------------------

    def null_key_rows(self, route: Route, translated: DataFrame) -> DataFrame:
        """Translated rows with a NULL key column, naming those columns."""
        keys = list(TARGETS[route.target].keys)
        return translated.where(any_null(keys)).select(
            F.lit(route.target).alias("target"),
            *[c for c in translated.columns if c != "target"],
            null_key_columns(keys).alias("null_columns"),
        )

    def survivors(self, route: Route, translated: DataFrame) -> DataFrame:
        """One row per key with no NULL key column: the lowest-numbered row
        (lowest staged id for targets without an id counter)."""
        keys = list(TARGETS[route.target].keys)
        good = translated.where(~any_null(keys))
        if "objectid" in good.columns:
            return dedupe(good.drop(STAGED_ID), keys, ["objectid"], rows_col=ROWS_NOTE)
        return dedupe(good, keys, [STAGED_ID], rows_col=ROWS_NOTE).drop(STAGED_ID)

    def merge_route(
        self,
        dataset: Dataset,
        route: Route,
        translated: DataFrame,
        update: bool = True,
        guard: dict | None = FEED_GUARD,
        version_tag: str | None = None,
        write_quarantine: bool = True,
        keep: tuple[str, ...] = (),
    ) -> DataFrame:
        """Quarantine NULL keys, dedupe, upsert; returns the new target.

        By default existing keys are updated only where the target row is
        owned by the feed; ``guard=None`` updates every existing key and
        ``update=False`` inserts missing keys only, and updates leave the
        ``keep`` columns as they are. Callers that quarantine
        NULL keys themselves pass ``write_quarantine=False``.
        """
        keys = list(TARGETS[route.target].keys)
        target = TARGETS[route.target]
        years = F.collect_set(F.year(target.dated))
        counts = translated.agg(F.count(F.lit(1)), F.count(F.when(any_null(keys), 1)), years).first()
        if write_quarantine:
            self.store.write(f"{route.target}_key_quarantine", self.null_key_rows(route, translated))
        version = new_version() + (f"-{version_tag}" if version_tag else "")
        merged = merge_into(
            self.store, target, self.survivors(route, translated), version, update=update, guard=guard, keep=keep, years=counts[2]
        )
        self.changes[route.target] = merged.by_year
        self._record(dataset.name, route.target, "translated", counts[0])
        self._record(dataset.name, route.target, "duplicate_rows", merged.duplicates)
        self._record(dataset.name, route.target, "quarantined_key", counts[1])
        for a in ACTIONS:
            self._record(dataset.name, route.target, a, merged.actions[a])
        self._record(dataset.name, route.target, "rows_after", merged.rows_after)
        return merged.rows

    def sync_route(
        self,
        dataset: Dataset,
        route: Route,
        staged: DataFrame | None = None,
        update: bool = True,
        guard: dict | None = FEED_GUARD,
        version_tag: str | None = None,
        keep: tuple[str, ...] = (),
    ) -> RouteResult:
        """Translate and merge one route; a failure leaves its target as it was."""
        try:
            tr = self.translated(dataset, route, staged)
            merged = self.merge_route(dataset, route, tr, update, guard, version_tag, keep=keep)
            return RouteResult(route.target, merged, "ok")
        except StopRequested:
            raise
        except Exception as exc:
            return self._failed_route(dataset, route, exc)

    def _failed_route(self, dataset: Dataset, route: Route, cause: Exception) -> RouteResult:
        for m in ("translated", "duplicate_rows", "quarantined_key") + ACTIONS + ("rows_after",):
            self._record(dataset.name, route.target, m, None, "failed")
        self.failures.append((route.target, repr(cause)))
        return RouteResult(route.target, None, "failed")

    def sync_dataset(
        self,
        dataset: Dataset,
        targets: tuple[str, ...] | None = None,
        update: bool = True,
        guard: dict | None = FEED_GUARD,
        keep: tuple[str, ...] = (),
    ) -> list[RouteResult]:
        """Stage once and sync every route (or the named ones).

        If staging fails, its steps and those of the routes are reported as
        failed and no target changes.
        """
        self.failures = []
        routes = [r for r in dataset.routes if targets is None or r.target in targets]
        try:
            staged = self.stage(dataset)
        except StopRequested:
            raise
        except Exception as exc:
            for m in ("read", "staged", "quarantined_text"):
                self._record(dataset.name, None, m, None, "failed")
            return [self._failed_route(dataset, r, exc) for r in routes]
        return [self.sync_route(dataset, r, staged, update, guard, keep=keep) for r in routes]

    def sync_by_year(
        self,
        dataset: Dataset,
        route: Route,
        staged: DataFrame,
        version_tag: str | None = None,
        skip: Callable[[int], bool] | None = None,
    ) -> DataFrame | None:
        """Merge ``staged`` into the route's target one folder year at a
        time, oldest first, each year against the previous year's result.

        Translation does not depend on the target, so it runs once for all
        years: rows are numbered once by (folder year, staged id), and each
        year only adds its own id base (the target's high-water mark after
        the previous year) to the row's rank within its year. ``skip`` names
        years already merged, for replays. Returns the last target written.
        """
        target = self.store.read(route.target)
        tables = {dataset.table: staged}
        for name in dataset.lookups:
            tables[name] = self.store.read(name)
        # Staged ids give the order within a year; rows staged without ids
        # (arriving files) are ordered by their read order instead.
        carry = {YEAR: "snapshotfolder"}
        if "objectid" in staged.columns:
            carry[STAGED_ID] = "objectid"
        else:
            carry.update({f"{READ_KEY}{c}": c for c in ("snapshotfolder", "filename", "filerow")})
        shaped = crosswalk.translate(
            tables,
            self.rules(),
            route.target,
            target.schema,
            conditions=route.conditions,
            carry=carry,
            keys=TARGETS[route.target].keys,
            extra_joins=route.joins,
        ).withColumn(YEAR, folder_year(F.col(YEAR)))
        first = [c for c in shaped.columns if c == STAGED_ID or c.startswith(READ_KEY)]
        order = [YEAR] + first + [c for c in shaped.columns if c != YEAR and c not in first]
        ranked = write_numbered(shaped, order, "translated", id_col=POSITION, block_columns=1 + len(first), in_place=False)
        firsts = ranked.groupBy(YEAR).agg(F.min(POSITION).alias(FIRST))
        years = sorted(r[YEAR] for r in firsts.select(YEAR).collect())
        ranked = ranked.join(F.broadcast(firsts), YEAR)
        quarantine_body = [c for c in shaped.columns if not c.startswith(READ_KEY)]
        part = f"_{version_tag}" if version_tag else ""
        self.store.write(f"{route.target}_key_quarantine{part}", self.null_key_rows(route, ranked.select(*quarantine_body)))
        written = None
        for year in years:
            if skip is not None and skip(year):
                continue
            rows = ranked.where(F.col(YEAR) == year)
            current = self.store.read(route.target)
            base = id_base(current, self.store.read(REGISTRY_TABLE), route.target)
            body = [c for c in shaped.columns if c != YEAR and not c.startswith(READ_KEY)]
            if STAGED_ID not in body:
                rows = rows.withColumn(STAGED_ID, F.col(POSITION))
                body = [STAGED_ID] + body
            if base is not None:
                rank = F.col(POSITION) - F.col(FIRST) + F.lit(base + 1)
                rows = rows.select(rank.cast("long").alias("objectid"), *body)
            else:
                rows = rows.select(*body)
            tag = f"{version_tag}-y{year}" if version_tag else f"y{year}"
            written = self.merge_route(dataset, route, rows, version_tag=tag, write_quarantine=False)
        return written

    def advance_registry(self, targets: tuple[str, ...] | None = None) -> DataFrame:
        """Raise each registered target's floor to its largest objectid."""
        registry = self.store.read(REGISTRY_TABLE)
        names = [r["table_name"] for r in registry.select("table_name").collect()]
        highs = []
        for name in names:
            if self.store.has(name) and (targets is None or name in targets):
                t = self.store.read(name)
                highs.append(t.agg(F.max("objectid").cast("long").alias("high")).withColumn("table_name", F.lit(name)))
        out = registry
        if highs:
            high = highs[0]
            for h in highs[1:]:
                high = high.unionByName(h)
            out = registry.join(high, "table_name", "left").select(
                "table_name",
                "registration_id",
                F.greatest(F.col("base_id").cast("long"), F.coalesce("high", F.col("base_id").cast("long"))).alias("base_id"),
            )
        return self.store.write(REGISTRY_TABLE, out)

    def sync_all(self) -> DataFrame:
        """Every export into every target; returns the persisted run report."""
        for name in ("benthic", "habitat", "chemistry"):
            self.sync_dataset(DATASETS[name])
        self.advance_registry()
        return self.write_report()


def run_for(spark: SparkSession, data_dir: str, **kwargs) -> SyncRun:
    return SyncRun(spark, data_dir, **kwargs)
