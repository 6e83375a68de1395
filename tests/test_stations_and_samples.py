"""Station lists, sample summaries and version comparison on small made-up rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from feedsync.operators.merge import upsert
from feedsync.operators.samples import sample_metrics
from feedsync.operators.stations import latest_stations, station_changes
from feedsync.operators.versions import compare_versions

LISTS = (
    "DeliveryDate timestamp_ntz, StationCode string, StationName string, Latitude double, Longitude double, "
    "Datum string, CountyName string, Watershed string, LandUse string"
)
FEB, MAY, AUG = datetime(2023, 2, 1), datetime(2023, 5, 1), datetime(2023, 8, 1)


@pytest.fixture(scope="module")
def lists(spark):
    rows = [
        (FEB, " a1 ", "Ford", 1.0, 2.0, "NAD83", "Kern", "w", "x"),
        (FEB, "A1", "Ford", 1.0, 2.0, "NAD83", "Kern", "w", "x"),
        (AUG, "A1", "Ford", float("nan"), 2.0, "NAD83", "", "w", "x"),
        (AUG, "A1", "Ford", 9.0, 2.0, "NAD83", "Kern", "w", "x"),
        (FEB, "B2", "Weir", 5.0, 6.0, None, "Napa", None, ""),
        (MAY, "b2", "Weir", 5.0, 6.0, None, "Napa", None, "farm"),
        (MAY, "  ", "Blank", 0.0, 0.0, None, None, None, None),
        (MAY, None, "None", 0.0, 0.0, None, None, None, None),
    ]
    return spark.createDataFrame(rows, LISTS)


def test_changes_compare_with_the_latest_list_naming_the_station(lists):
    found = [r.asDict() for r in station_changes(lists).collect()]
    assert found == [
        {
            "stationcode": "A1", "deliverydate": AUG, "previous_date": FEB,
            "old_countyname": "Kern", "new_countyname": None, "old_datum": "NAD83", "new_datum": "NAD83",
            "old_latitude": 1.0, "new_latitude": None, "old_longitude": 2.0, "new_longitude": 2.0,
        }
    ]


def test_refresh_replaces_all_attributes_and_repeats_without_effect(spark, lists):
    schema = ("stationcode string, stationname string, latitude double, longitude double, datum string, "
              "countyname string, watershed string, landuse string")
    lookup = spark.createDataFrame(
        [("A1", "Old", 0.0, 0.0, "old", "old", "old", "old"), ("C3", "Kept", 3.0, 3.0, None, None, None, None)], schema
    )
    once = upsert(lookup, latest_stations(lists), ["stationcode"])
    expected = {
        ("A1", "Ford", None, 2.0, "NAD83", None, "w", "x"),
        ("B2", "Weir", 5.0, 6.0, None, "Napa", None, "farm"),
        ("C3", "Kept", 3.0, 3.0, None, None, None, None),
    }
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in upsert(once, latest_stations(lists), ["stationcode"]).collect()} == expected


def test_sample_metrics(spark):
    rows = [("s", "b", 2), ("s", "a", 1), ("s", "a", 1), ("s", "c", 0), ("s", "c", None), ("t", "z", 7), ("u", "z", 0)]
    table = spark.createDataFrame(rows, "sample string, finalid string, baresult int")
    found = {r["sample"]: tuple(r)[1:] for r in sample_metrics(table, ["sample"]).collect()}
    assert set(found) == {"s", "t"}
    assert found["s"][:4] == (4, 2, "a", 0.5) and math.isclose(found["s"][4], math.log(2))
    assert found["t"] == (7, 1, "z", 1.0, 0.0)


def test_versions_compare_exactly(spark):
    schema = "objectid long, k string, a string, b double"
    old = spark.createDataFrame([(1, "same", None, 1.0), (2, "edit", "x", 1.0), (3, "gone", "x", 1.0), (4, "renum", "x", 1.0)], schema)
    new = spark.createDataFrame([(1, "same", None, 1.0), (2, "edit", "X", None), (5, "new", None, None), (6, "renum", "x", 1.0)], schema)
    found = {r.k: tuple(r)[1:] for r in compare_versions(old, new, ["k"]).collect()}
    assert found == {
        "same": ("unchanged", None, 1, 1),
        "edit": ("changed", "a,b", 2, 2),
        "gone": ("removed", None, 3, None),
        "new": ("added", None, None, 5),
        "renum": ("changed", "objectid", 4, 6),
    }


def test_kept_columns_are_set_on_insert_only(spark):
    schema = "objectid long, k string, v string"
    target = spark.createDataFrame([(1, "a", "old")], schema)
    source = spark.createDataFrame([(10, "a", None), (11, "b", "new")], schema)
    merged = upsert(target, source, ["k"], keep=["objectid"])
    assert {tuple(r) for r in merged.collect()} == {(1, "a", None), (11, "b", "new")}
