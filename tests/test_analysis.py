"""Monitoring reports against plain SQL, and the undo and preview of a sync."""

from __future__ import annotations

from dataclasses import replace

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from feedsync.plans import analysis, analysis_sql
from feedsync.plans.config import BENTHIC, TAXONOMY
from feedsync.plans.sync import SyncRun
from feedsync.session import fresh_run_folder
from feedsync.store import TableStore, new_version

REPORTS = [
    (analysis.water_quality_trends, analysis_sql.WATER_QUALITY_TRENDS),
    (analysis.pair_taxonomy_with_chemistry, analysis_sql.TAXONOMY_WITH_CHEMISTRY),
    (analysis.habitat_visit_metrics, analysis_sql.HABITAT_VISIT_METRICS),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_report_equals_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_keys_that_differ_in_case_or_space_are_one_record(spark):
    """Made-up rows; the first three name one organism."""
    rows = [
        (5, "S1", "2001-05-01 00:00:00", "M", 1, "Baetis  sp", "L"), (3, "s1 ", "2001-05-01 09:30:00", "M", 1, "baetis SP", "L"),
        (9, "S1", "2001-05-01 00:00:00", "M", 1, "\tBaetis sp", "l"), (1, "S1", "2001-05-02 00:00:00", "M", 1, "Baetis sp", "L"),
        (2, "S1", "2001-05-01 00:00:00", "M", 2, "Baetis sp", "L"),
    ]
    table = spark.createDataFrame(rows, ["objectid", *TAXONOMY.keys]).withColumn("sampledate", F.col("sampledate").cast("timestamp_ntz"))
    found = analysis.repeated_records(table, TAXONOMY).select("objectid", "group_id", "copies").collect()
    assert sorted(map(tuple, found)) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_undo_restores_all_but_later_edits(spark, small):
    run = SyncRun(spark, small)
    store = run.store
    store.write(TAXONOMY.name, store.read(TAXONOMY.name))
    before = store.current_version(TAXONOMY.name)
    original = store.read(TAXONOMY.name)
    run.sync_dataset(BENTHIC, targets=(TAXONOMY.name,))
    synced = store.current_version(TAXONOMY.name)
    after_sync = store.read(TAXONOMY.name)
    assert _rows(analysis.undo_sync(store, TAXONOMY, before, synced)) == _rows(original)
    assert store.read(f"{TAXONOMY.name}_kept_edits").count() == 0

    edited = after_sync.where("replicate <> 3").withColumn(
        "comments", F.when(F.col("replicate") == 2, "edited").otherwise(F.col("comments"))
    )
    store.write(TAXONOMY.name, edited)
    undone = analysis.undo_sync(store, TAXONOMY, before, synced)
    expected = original.where("replicate not in (2, 3)").union(edited.where("replicate = 2"))
    assert _rows(undone) == _rows(expected)
    assert undone.count() == undone.select("objectid").distinct().count()
    kept = store.read(f"{TAXONOMY.name}_kept_edits")
    assert kept.count() == after_sync.where("replicate = 2").exceptAll(original).count()
    assert _rows(analysis.undo_sync(store, TAXONOMY, before, synced)) == _rows(expected)


def test_undo_compares_the_versions_once(spark, monkeypatch):
    store = TableStore(spark, fresh_run_folder(spark, "undo"))
    first = spark.range(5).selectExpr("id as objectid", *[f"string(id) as {k}" for k in TAXONOMY.keys])
    first = first.withColumn(TAXONOMY.dated, F.lit("2020-01-01").cast("timestamp_ntz"))
    versions = [new_version(), new_version()]
    store.write(TAXONOMY.name, first, versions[0])
    store.write(TAXONOMY.name, first.withColumn("objectid", F.col("objectid") + 10), versions[1])
    plans, write = [], store.write
    monkeypatch.setattr(store, "write", lambda name, df: (plans.append(df._jdf.queryExecution().toString()), write(name, df))[1])
    assert _rows(analysis.undo_sync(store, TAXONOMY, *versions)) == _rows(first)
    assert len(plans) == 1 and "Join" not in plans[0]


def test_preview_counts_what_new_rules_change(spark, small):
    run = SyncRun(spark, small, persist_staging=False)
    same = analysis.preview_rules(run, run.rules())
    assert same.where("changed + lost + gained > 0").count() == 0 and same.select("target").distinct().count() == 4
    new = [replace(r, default_value=None) for r in run.rules()]
    found = {(r.target, r.column_name): r for r in analysis.preview_rules(run, new).collect()}
    row = found["unified_taxonomy", "countyname"]
    assert 0 < row.lost == row.changed <= row.rows and row.gained == 0
    assert found["unified_taxonomy", "record_origin"].changed == 0
