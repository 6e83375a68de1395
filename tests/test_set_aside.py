"""Rows and datasets that cannot be loaded are set aside and reported, never lost."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedsync.functions.predicates import matches
from feedsync.plans import jobs
from feedsync.plans.config import DATASETS
from feedsync.plans.sync import SyncRun
from feedsync.streaming.arrivals import sync_batch


@pytest.fixture
def delivery(small, tmp_path):
    """A copy of the smallest delivery whose tables a test may replace."""
    for name in os.listdir(small):
        os.symlink(f"{small}/{name}", tmp_path / name)
    return tmp_path


def replace(delivery, table, df):
    os.rename(delivery / f"{table}.parquet", delivery / f"{table}.original")
    df.write.parquet(str(delivery / f"{table}.parquet"))


def test_staging_failure_is_reported_and_others_go_on(spark, small, delivery):
    habitat = spark.read.parquet(f"{small}/habitat_snapshot.parquet").limit(20)
    replace(delivery, "habitat_snapshot", habitat.withColumn("SnapshotFolder", F.lit("undated")))
    run = SyncRun(spark, str(delivery))
    for name in ("habitat", "chemistry"):
        run.sync_dataset(DATASETS[name])
    report = run.report().collect()
    failed = [r for r in report if r.dataset == "habitat"]
    assert failed and all(r.status == "failed" and r.rows is None for r in failed)
    assert {r.target for r in failed} == {None, "unified_phab"}
    assert all(r.status == "ok" for r in report if r.dataset == "chemistry")


def test_streamed_batches_set_long_text_aside(spark, small):
    run = SyncRun(spark, small)
    raw = run.inputs.read("benthic_snapshot").where("SnapshotFolder like '%2004%' or SnapshotFolder like '%2005%'")
    long_text = raw.withColumn("SampleComments", F.when(F.col("FileRow") % 50 == 0, F.repeat(F.lit("x"), 501)))
    expected = long_text.where("length(SampleComments) > 500").count()
    halves = [long_text.where(f"SnapshotFolder like '%{year}%'") for year in (2004, 2005)]
    for number, half in enumerate(halves):
        sync_batch(run, half, number)
    assert expected > 0
    assert run.quarantined("benthic_snapshot_quarantine").count() == expected


def test_typed_and_set_aside_rows_add_up(spark, small):
    typed = jobs.stage_column_types(spark, small).count()
    assert typed + spark.table("habitat_snapshot_quarantine").count() == spark.read.parquet(f"{small}/habitat_snapshot.parquet").count()


def test_filters_reach_the_scan(spark, small):
    rows = spark.read.parquet(f"{small}/benthic_snapshot.parquet").where(matches({"Program": "x"}))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Program,x)" in plan
