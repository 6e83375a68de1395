"""Report jobs against plain SQL over the same delivery."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from feedsync.plans import expected_sql, files, reports, steps

CASES = [
    (reports.late_rows_by_folder, "LATE_ROWS_BY_FOLDER"),
    (files.prune_snapshot_years, "PRUNED_CHEMISTRY_FOLDERS"),
    (reports.feed_share_by_target, "FEED_SHARE_BY_TARGET"),
    (reports.rows_per_station_year, "ROWS_PER_STATION_YEAR"),
    (reports.stations_missing_from_lookup, "STATIONS_MISSING_FROM_LOOKUP"),
    (steps.id_high_water_job, "ID_HIGH_WATER"),
    (reports.taxa_name_variants, "TAXA_NAME_VARIANTS"),
    (reports.resubmitted_results, "RESUBMITTED_RESULTS"),
    (reports.unrouted_benthic_rows, "UNROUTED_BENTHIC_ROWS"),
    (steps.dedupe_translated_taxonomy, "DEDUPED_TAXONOMY"),
    (steps.duplicate_taxonomy_keys, "DUPLICATE_TAXONOMY_KEYS"),
    (reports.duplicate_keys_by_dataset, "DUPLICATE_KEYS_BY_DATASET"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, small, job, sql_name):
    assert_same(job(spark, small), duck(small), getattr(expected_sql, sql_name))
