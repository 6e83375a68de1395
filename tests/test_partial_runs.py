"""Runs that carry only part of the data write only what changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedsync.functions.folders import folder_year
from feedsync.plans.config import BENTHIC, FEED_GUARD, TAXONOMY, TAXONOMY_ROUTE, Inputs
from feedsync.plans.delivered import changes_by_year, sync_into
from feedsync.plans.merging import YEAR_COLUMN
from feedsync.plans.restaging import restage
from feedsync.plans.sync import SyncRun
from feedsync.session import fresh_run_folder
from feedsync.store import TableStore, period_of


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_late_year_leaves_other_years_untouched(spark, small):
    export = spark.read.parquet(f"{small}/{BENTHIC.table}.parquet")
    late = folder_year("SnapshotFolder") == 2018
    folder = fresh_run_folder(spark, "lasting")
    first = sync_into(spark, small, folder, {BENTHIC.table: export.where(~late)}, (BENTHIC,))
    before, old = first.store.parts(TAXONOMY.name), first.store.read(TAXONOMY.name)
    registry = first.store.read("id_registry")
    second = sync_into(spark, small, folder, {BENTHIC.table: export.where(late)}, (BENTHIC,))
    after = second.store.parts(TAXONOMY.name)

    report = {r.sample_year: r for r in changes_by_year(second).where(F.col("target") == TAXONOMY.name).collect()}
    changed = {year for year, r in report.items() if r.inserted + r.updated}
    assert 0 < len(changed) < len(report)
    assert {period_of(p, YEAR_COLUMN) for p in set(after) - set(before)} == set(map(str, changed))
    assert {period_of(p, YEAR_COLUMN) for p in set(before) & set(after)} == {str(y) for y in report if y not in changed}

    # The same merge into a table that is not stored by year.
    plain = TableStore(spark, fresh_run_folder(spark, "plain"), Inputs(spark, small).seeds())
    plain.write(TAXONOMY.name, old)
    plain.write("id_registry", registry)
    run = SyncRun(spark, small, plain, exports={BENTHIC.table: export.where(late)})
    run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,))
    assert _rows(plain.read(TAXONOMY.name)) == _rows(second.store.read(TAXONOMY.name))
    added = second.store.read(TAXONOMY.name).join(old, list(TAXONOMY.keys), "left_anti").count()
    assert added == sum(r.inserted for r in report.values())


def test_inserting_missing_keys_only_adds_files(spark, small):
    run = SyncRun(spark, small)
    before = run.store.parts(TAXONOMY.name)
    old = run.store.read(TAXONOMY.name)
    run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,), update=False, guard=FEED_GUARD)
    after = run.store.parts(TAXONOMY.name)
    assert after[: len(before)] == before and len(after) > len(before)
    new = run.store.read(TAXONOMY.name)
    assert set(_rows(old)) <= set(_rows(new))
    report = {r.measure: r.rows for r in run.report().where(F.col("target") == TAXONOMY.name).collect()}
    assert report["inserted"] == new.count() - old.count() > 0
    assert report["translated"] == sum(report[m] for m in ("inserted", "protected", "duplicate_rows", "quarantined_key"))


def test_restaging_equals_a_full_staging(spark, small):
    full = spark.read.parquet(f"{small}/{BENTHIC.table}.parquet")
    year = folder_year("SnapshotFolder")
    old = full.where((year != 2012) & (year < 2019)).withColumn("SampleComments", F.when(year != 2006, F.col("SampleComments")))
    new = full.where(year != 2003)
    store = TableStore(spark, fresh_run_folder(spark, "lasting"), Inputs(spark, small).seeds())
    for export in (old, new):
        run = SyncRun(spark, small, store, exports={BENTHIC.table: export})
        files = restage(run, BENTHIC)
    whole = SyncRun(spark, small, exports={BENTHIC.table: new})
    whole.stage(BENTHIC)
    for table in (BENTHIC.table, f"{BENTHIC.table}_quarantine"):
        assert _rows(store.read(table)) == _rows(whole.store.read(table))
    found = {(r.change, int("".join(filter(str.isdigit, r.snapshotfolder)))) for r in files.collect()}
    assert {y for c, y in found if c == "gone"} == {2003}
    assert {y for c, y in found if c == "new"} >= {2012, 2019}
    assert {y for c, y in found if c == "changed"} == {2006}
    assert run.stage(BENTHIC).count() == store.read(BENTHIC.table).count()
    assert run.translated(BENTHIC, TAXONOMY_ROUTE).count() == whole.translated(BENTHIC, TAXONOMY_ROUTE).count()
