"""Jobs run over a delivery of a few rows, against rows worked out by hand.

All stations, taxa, codes and rules below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from feedsync.operators.crosswalk import Join, join_lookups
from feedsync.plans import files, jobs, reports, steps

DAY = dt.datetime(2001, 5, 1)
EDITED = dt.datetime(2002, 1, 1)

FILED = "SnapshotFolder string, FileName string, FileRow long, Program string, StationCode string, SampleDate timestamp_ntz, "
BENTHIC = FILED + (
    "CollectionMethodCode string, SampleTypeCode string, Replicate long, FinalID string, LifeStageCode string, BAResult long"
)
CHEMISTRY = FILED + (
    "MatrixName string, AnalyteName string, FractionName string, Replicate long, Result double, MDL double, RL double, "
    "ResQualCode string, Datum string"
)
HABITAT = FILED + "AnalyteName string, LocationCode string, Replicate long, VariableResult string"
OWNED = "record_origin string, last_edited_date timestamp_ntz"
TAXONOMY = (
    "objectid long, stationcode string, sampledate timestamp_ntz, collectionmethodcode string, replicate int, "
    f"finalid string, lifestagecode string, baresult int, countyname string, {OWNED}, comments string"
)
ALGAE = (
    "objectid long, stationcode string, sampledate timestamp_ntz, collectionmethodcode string, replicate int, "
    f"sampletypecode string, finalid string, baresult int, {OWNED}"
)
PHAB = (
    "objectid long, stationcode string, sampledate timestamp_ntz, analytename string, locationcode string, "
    f"replicate int, variableresult string, {OWNED}"
)
MEASURED = (
    "objectid long, stationcode string, sampledate timestamp_ntz, matrixname string, analytename string, "
    f"fractionname string, replicate int, result double, latitude double, {OWNED}"
)
RULE = (
    "dest_table string, dest_column string, src_base_table string, src_table string, src_column string, "
    "base_join_columns string, src_join_columns string, special_function string, special_value string, "
    "default_value string, primary_key string"
)


def _filed(folder, row, station, *rest, program="Ambient"):
    return (folder, "part.parquet", row, program, station, DAY, *rest)


def _column(target, base, name, default=None):
    return (target, name, base, base, name, None, None, None, None, default, None)


def _expression(target, base, name, text):
    return (target, name, base, None, None, None, None, text, None, None, None)


def _origin(target, base):
    return (target, "record_origin", base, base, "program", None, None, None, "FEED", None, None)


def _rules():
    taxonomy, algae = "unified_taxonomy", "unified_algae"
    phab, chemistry = "unified_phab", "unified_chemistry"
    rules = []
    for target, base in (
        (taxonomy, "benthic_snapshot"), (algae, "benthic_snapshot"),
        (phab, "habitat_snapshot"), (chemistry, "chemistry_snapshot"),
    ):
        rules += [
            _expression(target, base, "stationcode", f"upper(trim({base}.stationcode))"),
            _column(target, base, "sampledate"),
            _column(target, base, "replicate", "1"),
            _origin(target, base),
        ]
    for target in (taxonomy, algae):
        rules += [_column(target, "benthic_snapshot", c) for c in ("collectionmethodcode", "finalid", "baresult")]
    rules += [
        _column(taxonomy, "benthic_snapshot", "lifestagecode", "X"),
        (taxonomy, "countyname", "benthic_snapshot", "station_lookup", "countyname", "stationcode", "stationcode", None, None, "None given", None),
        _column(taxonomy, "benthic_snapshot", "sampletypecode"),  # the target lacks this column
        _column(algae, "benthic_snapshot", "sampletypecode"),
        *[_column(phab, "habitat_snapshot", c) for c in ("analytename", "locationcode", "variableresult")],
        *[_column(chemistry, "chemistry_snapshot", c) for c in ("matrixname", "analytename", "fractionname", "result")],
        (chemistry, "latitude", "chemistry_snapshot", "station_lookup", "latitude", "stationcode,datum", "stationcode,datum", None, None, None, None),
    ]
    return rules


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    tables = {
        "benthic_snapshot": (BENTHIC, [
            _filed("b_1999", 0, "S1", "M1", "BMI", 1, "Baetis", "L", 99),
            _filed("b_2001", 0, "S1", "M1", "BMI", 1, "Baetis", "L", 5),
            _filed("b_2001", 1, "s1 ", "M1", "BMI", 1, "Baetis", "L", 7),
            _filed("b_2001", 2, "S2", "M1", "BMI", None, "Simulium", None, 8, program="Survey"),
            _filed("b_2001", 3, "S1", "M1", "BMI", 1, "Epeorus", "L", 9),
            _filed("b_2001", 4, "", "M1", "BMI", 1, "Baetis", "L", 1),
            _filed("b_2002", 0, "S1", "M9", "BMI", 1, "Baetis", "L", 1),
            _filed("b_2002", 1, "S1", "A1", "Algae", 1, "Navicula", "", 3),
        ]),
        "chemistry_snapshot": (CHEMISTRY, [
            _filed("c_2001", 0, "S1", "water", "pH", "total", 1, 7.5, 0.1, 0.2, "=", "NAD83"),
            _filed("c_2001", 1, "S1", "water", "pH", "total", 2, float("nan"), None, None, "ND", "WGS84"),
            _filed("c_2001", 2, "S3", "water", "pH", "total", 1, 6.5, None, None, "=", "NAD83"),
        ]),
        "habitat_snapshot": (HABITAT, [_filed("h_2001", 0, "S1", "shade", "left", 1, "full")]),
        "station_lookup": (
            "stationcode string, stationname string, latitude double, longitude double, datum string, "
            "countyname string, watershed string, landuse string",
            [("S1", "one", 35.5, -119.5, "NAD83", "Kern", "upper", "open"), ("S2", "two", 36.5, -118.5, "NAD83", None, None, "farm")],
        ),
        "method_lookup": ("collectionmethodcode string, collectionmethodname string", [("M1", "BMI_RWB"), ("A1", "Algae_RWB")]),
        "xwalk_rules": (RULE, _rules()),
        "id_registry": (
            "table_name string, registration_id int, base_id long",
            [("unified_taxonomy", 1, 100), ("unified_algae", 2, 0), ("unified_chemistry", 3, 50)],
        ),
        "unified_taxonomy": (TAXONOMY, [
            (10, "S1", DAY, "M1", 1, "Baetis", "L", 1, "old", "FEED", EDITED, "kept"),
            (20, "S1", DAY, "M1", 1, "Epeorus", "L", 2, "old", "LOCAL", EDITED, None),
            (30, "S9", DAY, "M1", 1, "Baetis", "L", 3, "old", "FEED", EDITED, None),
        ]),
        "unified_algae": (ALGAE, [(4, "S1", DAY, "A1", 1, None, "Navicula", 1, "FEED", EDITED)]),
        "unified_phab": (PHAB, [(1, "S1", DAY, "shade", "left", 1, "none", None, EDITED)]),
        "unified_chemistry": (MEASURED, [(60, "S1", DAY, "water", "pH", "total", 1, 7.0, 1.0, "FEED", EDITED)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_numbering_follows_the_read_order(spark, delivery):
    out = files.number_staged_rows(spark, delivery)
    assert rows(out, "objectid", "SnapshotFolder", "FileRow") == [
        (0, "b_1999", 0), (1, "b_2001", 0), (2, "b_2001", 1), (3, "b_2001", 2),
        (4, "b_2001", 3), (5, "b_2001", 4), (6, "b_2002", 0), (7, "b_2002", 1),
    ]


def test_rules_of_each_kind(spark, delivery):
    by_id = lambda df, name: [r[1] for r in sorted(df.select("objectid", name).collect())]
    columns = steps.map_rule_columns(spark, delivery)
    assert by_id(columns, "baresult") == [5, 7, 8, 9, 1, 1, 3]
    assert columns.columns == ["objectid", *steps.PLAIN_COLUMNS]
    assert by_id(columns, "collectionmethodname") == [None] * 7  # no rule fills it
    defaults = steps.map_rule_defaults(spark, delivery)
    assert by_id(defaults, "lifestagecode") == ["L", "L", "X", "L", "L", "L", "X"]
    assert by_id(defaults, "replicate") == [1] * 7
    assert by_id(defaults, "countyname") == ["Kern", "None given", "None given", "Kern", "None given", "Kern", "Kern"]
    constants = steps.map_rule_constants(spark, delivery)
    assert rows(constants)[2] == (2, "FEED", "Survey") and len(rows(constants)) == 7
    expressions = steps.map_rule_expressions(spark, delivery)
    assert by_id(expressions, "stationcode") == ["S1", "S1", "S2", "S1", None, "S1", "S1"]


def test_filters_and_lookups(spark, delivery):
    assert rows(steps.filter_route_methods(spark, delivery), "objectid") == [(0,), (1,), (2,), (3,), (4,)]
    assert rows(steps.join_station_lookup(spark, delivery), "objectid", "countyname", "landuse") == [
        (0, "Kern", "open"), (1, "Kern", "open"), (2, None, None),
    ]
    assert rows(steps.join_station_datum_lookup(spark, delivery), "objectid", "latitude") == [(0, 35.5), (1, None), (2, None)]


def test_a_lookup_joined_from_another_lookup(spark):
    tables = {
        "samples": spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id int, station string"),
        "stations": spark.createDataFrame([("a", "K"), ("b", "unknown")], "code string, county string"),
        "counties": spark.createDataFrame([("K", "Kern")], "short string, name string"),
    }
    chain = [Join("stations", "samples", (("code", "station"),)), Join("counties", "stations", (("short", "county"),))]
    out = join_lookups(tables, "samples", chain)
    assert rows(out, "samples.id", "stations.county", "counties.name") == [(1, "K", "Kern"), (2, "unknown", None), (3, None, None)]


def test_new_ids_start_above_the_registry_floor(spark, delivery):
    assert rows(steps.assign_taxonomy_ids(spark, delivery)) == [(0, 101), (1, 102), (2, 103), (3, 104), (4, 105)]


def test_crosswalk_findings(spark, delivery):
    assert rows(steps.validate_crosswalk(spark, delivery)) == [("unified_taxonomy", "sampletypecode", "dropped_column")]


SHOWN = ("objectid", "finalid", "baresult", "countyname", "record_origin", "comments")
UPDATED = (101, "Baetis", 5, "Kern", "FEED", "kept")
INSERTED = (103, "Simulium", 8, "None given", "FEED", None)
FOREIGN = (20, "Epeorus", 2, "old", "LOCAL", None)
ABSENT = (30, "Baetis", 3, "old", "FEED", None)


def test_preview_names_each_action(spark, delivery):
    assert rows(reports.sync_diff_preview(spark, delivery), "action", "old_objectid", "new_objectid") == [
        ("insert", None, 103), ("protect", 20, 20), ("untouched", 30, 30), ("update", 10, 101),
    ]


def test_upserts(spark, delivery):
    assert rows(jobs.upsert_taxonomy_guarded(spark, delivery), *SHOWN) == [UPDATED, INSERTED, FOREIGN, ABSENT]
    taken = (104, "Epeorus", 9, "Kern", "FEED", None)
    assert rows(jobs.upsert_taxonomy(spark, delivery), *SHOWN) == [UPDATED, INSERTED, taken, ABSENT]
    before = (10, "Baetis", 1, "old", "FEED", "kept")
    assert rows(jobs.insert_missing_taxonomy(spark, delivery), *SHOWN) == [before, INSERTED, FOREIGN, ABSENT]


def test_chemistry_sync(spark, delivery):
    assert rows(jobs.sync_chemistry(spark, delivery), "objectid", "stationcode", "replicate", "result", "latitude") == [
        (61, "S1", 1, 7.5, 35.5), (62, "S1", 2, None, None), (63, "S3", 1, 6.5, None),
    ]


def test_run_counts_and_id_floors(spark, delivery):
    counts = {(t, a): n for t, a, n in rows(reports.merge_action_counts(spark, delivery))}
    assert [counts["unified_taxonomy", a] for a in ("inserted", "updated", "protected", "untouched")] == [1, 1, 1, 1]
    assert [counts["unified_phab", a] for a in ("inserted", "updated", "protected", "untouched")] == [0, 0, 1, 0]
    assert [counts["unified_chemistry", a] for a in ("inserted", "updated", "protected", "untouched")] == [2, 1, 0, 0]


def test_rows_that_cannot_merge(spark, delivery):
    assert ("unified_taxonomy", 105, "stationcode") in rows(reports.quarantine_null_keys(spark, delivery))
    assert [r for r in rows(reports.lookup_miss_report(spark, delivery)) if r[0] == "benthic" and r[2]] == [
        ("benthic", "method", "M9", 1), ("benthic", "station", "s1 ", 1),
    ]
