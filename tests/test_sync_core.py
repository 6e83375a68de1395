"""Staging, translation and the guarded upsert against plain SQL."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from feedsync.plans import expected_sql, jobs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stage_benthic_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.stage_benthic_snapshot(spark, folder), duck(folder), expected_sql.STAGED_BENTHIC)


def test_stage_chemistry_matches_sql(spark, small):
    assert_same(jobs.stage_chemistry_snapshot(spark, small), duck(small), expected_sql.STAGED_CHEMISTRY)


@pytest.mark.parametrize("which", ["small", "medium"])
def test_translate_taxonomy_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.translate_benthic_taxonomy(spark, folder), duck(folder), expected_sql.TRANSLATED_TAXONOMY)


@pytest.mark.parametrize("which", ["small", "medium"])
def test_sync_taxonomy_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.sync_benthic_taxonomy(spark, folder), duck(folder), expected_sql.SYNCED_TAXONOMY)


def test_odd_delivery_syncs_with_unique_keys_and_ids(spark, odd):
    """The odd crosswalk maps method names by a join-only rule; the target
    keeps one row per key and unique ids either way."""
    from pyspark.sql import functions as F

    out = jobs.sync_benthic_taxonomy(spark, odd)
    keys = ["stationcode", "sampledate", "collectionmethodcode", "replicate", "finalid", "lifestagecode"]
    assert out.groupBy(*keys).count().where("count > 1").count() == 0
    assert out.where(F.col("objectid").isNotNull()).groupBy("objectid").count().where("count > 1").count() == 0
    view = jobs.translate_benthic_taxonomy(spark, odd)
    assert "collectionmethodname" in view.columns


@pytest.mark.parametrize(
    "job,sql_name",
    [
        (jobs.stage_habitat_snapshot, "STAGED_HABITAT"),
        (jobs.translate_chemistry, "TRANSLATED_CHEMISTRY"),
        (jobs.translate_benthic_algae, "TRANSLATED_ALGAE"),
        (jobs.translate_habitat_phab, "TRANSLATED_PHAB"),
        (jobs.sync_habitat_phab, "SYNCED_PHAB"),
    ],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_other_translations_match_sql(spark, small, job, sql_name):
    assert_same(job(spark, small), duck(small), getattr(expected_sql, sql_name))
