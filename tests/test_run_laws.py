"""Laws a sync run keeps, and the shape of its physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedsync.plans import jobs, rerun
from feedsync.plans.config import BENTHIC, TAXONOMY, TAXONOMY_ROUTE
from feedsync.plans.sync import SyncRun


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sync_does_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(jobs.sync_benthic_taxonomy(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        b = _rows(jobs.sync_benthic_taxonomy(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_run_report_laws(spark, small):
    run = SyncRun(spark, small)
    before = {t: run.store.read(t).count() for t in ("unified_taxonomy", "unified_algae", "unified_phab", "unified_chemistry")}
    report = {(r["dataset"], r["target"], r["measure"]): r["rows"] for r in run.sync_all().collect()}
    for (dataset, target, measure), rows in report.items():
        if measure != "translated":
            continue
        parts = ("inserted", "updated", "protected", "duplicate_rows", "quarantined_key")
        assert rows == sum(report[(dataset, target, p)] for p in parts)
        assert report[(dataset, target, "rows_after")] == before[target] + report[(dataset, target, "inserted")]
        assert report[(dataset, target, "rows_after")] == run.store.read(target).count()
    for dataset in ("benthic", "habitat", "chemistry"):
        assert report[(dataset, None, "staged")] + report[(dataset, None, "quarantined_text")] <= report[(dataset, None, "read")]


def test_resync_changes_only_feed_ids(spark, small):
    diff = rerun.resync_same_snapshot(spark, small)
    assert diff.where(F.col("objectid_before").isNull() | F.col("objectid_after").isNull()).count() == 0
    assert diff.where(F.col("objectid_after") <= F.col("objectid_before")).count() == 0


def test_fanout_equals_separate_syncs(spark, small):
    fan = jobs.sync_benthic_fanout(spark, small)
    cols = ["objectid", "stationcode", "sampledate", "finalid", "record_origin"]
    for target, job in (("unified_taxonomy", jobs.sync_benthic_taxonomy), ("unified_algae", jobs.sync_benthic_algae)):
        alone = job(spark, small).select(*cols)
        assert _rows(fan.where(F.col("target") == target).select(*cols)) == _rows(alone)


def test_restart_equals_one_clean_run(spark, small):
    assert _rows(rerun.restart_sync_after_stop(spark, small)) == _rows(jobs.sync_benthic_taxonomy(spark, small))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_broadcast_lookups_and_combine_before_shuffles(spark, small):
    run = SyncRun(spark, small)
    translated = run.translated(BENTHIC, TAXONOMY_ROUTE)
    survivors = run.survivors(TAXONOMY_ROUTE, translated)
    plan = _plan(survivors)
    assert "partial_min" in plan
    shaped = SyncRun(spark, small)
    from feedsync.operators import crosswalk

    staged = shaped.stage(BENTHIC)
    target = shaped.store.read(TAXONOMY.name)
    tables = {"benthic_snapshot": staged, "method_lookup": shaped.store.read("method_lookup"),
              "station_lookup": shaped.store.read("station_lookup")}
    tr = crosswalk.translate(tables, shaped.rules(), TAXONOMY.name, target.schema,
                             conditions=TAXONOMY_ROUTE.conditions, extra_joins=TAXONOMY_ROUTE.joins)
    tplan = _plan(tr)
    assert tplan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in tplan
