"""A small hand-built feed synced end to end.

The export, lookup, rules and target below are made up for the test; every
merge outcome and every rule kind occurs in them.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedsync.operators import crosswalk
from feedsync.operators.ids import id_base, number_rows
from feedsync.operators.keys import dedupe, duplicates
from feedsync.operators.merge import upsert
from feedsync.operators.staging import stage_snapshot

KEYS = ["stationcode", "replicate"]
ROUTE_TAXONOMY = {"methods.name": ["BMI_RWB", "BMI_TRC"]}
ROUTE_ALGAE = {"methods.name": ["Algae_RWB"]}


@pytest.fixture(scope="module")
def feed(spark):
    # Invented snapshot rows: folder, file, row, station, rep, method, taxon, result.
    rows = [
        ("Year=1999", "f.parquet", 0, "old", 1, "m1", "Baetis", 9.0, None),
        ("Year=2000", "f.parquet", 0, "a", 1, "m1", "Baetis", math.nan, None),
        ("Year=2000", "f.parquet", 1, "b", 1, "m1", "Baetis", 20.0, None),
        ("Year=2000", "f.parquet", 2, "c", 1, "m2", "", 30.0, None),
        ("Year=2001", "f.parquet", 0, "d", 1, "m1", "Baetis", 2.5, "x"),
        ("Year=2001", "f.parquet", 1, "d", 1, "m1", "Simulium", 50.0, "x"),
        ("Year=2001", "f.parquet", 2, "e", 1, "m3", "Navicula", 7.0, "x"),
        ("Year=2001", "f.parquet", 3, "f", 1, "m9", "Baetis", 1.0, "x"),
    ]
    raw = spark.createDataFrame(
        rows,
        "SnapshotFolder string, FileName string, FileRow long, StationCode string, Rep long, "
        "MethodCode string, FinalID string, Result double, Comments string",
    )
    methods = spark.createDataFrame(
        [("m1", "BMI_RWB"), ("m2", "BMI_TRC"), ("m3", "Algae_RWB")], "code string, name string"
    )
    rule_rows = [
        ("taxonomy", "stationcode", "staged", None, None, None, None, "upper(staged.stationcode)", None, None),
        ("taxonomy", "replicate", "staged", "staged", "rep", None, None, None, None, None),
        ("taxonomy", "finalid", "staged", "staged", "finalid", None, None, None, None, "Unknown"),
        ("taxonomy", "result", "staged", "staged", "result", None, None, None, None, None),
        ("taxonomy", "record_origin", "staged", "staged", "methodcode", None, None, None, "FEED", None),
        ("taxonomy", "note", "staged", "methods", None, "methodcode", "code", None, None, None),
        ("taxonomy", "ghost", "staged", "staged", "rep", None, None, None, None, None),
    ]
    rules_df = spark.createDataFrame(
        rule_rows,
        "dest_table string, dest_column string, src_base_table string, src_table string, src_column string, "
        "base_join_columns string, src_join_columns string, special_function string, special_value string, "
        "default_value string",
    )
    target = spark.createDataFrame(
        [
            (1, "A", 1, "old", 1, "FEED", "a"),
            (2, "B", 1, "old", 2, "LOCAL", "b"),
            (3, "C", 1, "old", 3, None, "c"),
            (4, "Z", 1, "old", 4, "FEED", "z"),
        ],
        "objectid long, stationcode string, replicate int, finalid string, result int, record_origin string, note string",
    )
    staged = stage_snapshot(raw, cutoff=2000).rows
    rules = crosswalk.load_rules(rules_df)
    tr = crosswalk.translate(
        {"staged": staged, "methods": methods}, rules, "taxonomy", target.schema,
        conditions=ROUTE_TAXONOMY, carry={"staged_id": "objectid"},
    )
    registry = spark.createDataFrame([("taxonomy", 1, 0)], "table_name string, registration_id int, base_id long")
    base = id_base(target, registry, "taxonomy")
    numbered = number_rows(tr, ["staged_id", "finalid"], id_col="objectid", start=base + 1)
    return {
        "raw": raw, "staged": staged, "methods": methods, "rules": rules, "target": target,
        "translated": numbered, "base": base,
    }


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_prunes_types_and_numbers(feed):
    staged = feed["staged"]
    assert staged.count() == 7
    got = {r["stationcode"]: r for r in staged.collect()}
    assert "old" not in got
    assert got["a"]["result"] is None
    assert got["c"]["finalid"] is None
    assert sorted(r["objectid"] for r in staged.collect()) == list(range(7))
    assert got["a"]["objectid"] == 0 and got["f"]["objectid"] == 6
    assert [f.dataType.simpleString() for f in staged.schema.fields][:4] == ["int", "string", "string", "int"]


def test_translation_applies_every_rule_kind(feed):
    cols = ["objectid", "stationcode", "replicate", "finalid", "result", "record_origin"]
    assert feed["base"] == 4
    assert _rows(feed["translated"], cols) == [
        (5, "A", 1, "Baetis", None, "FEED"),
        (6, "B", 1, "Baetis", 20, "FEED"),
        (7, "C", 1, "Unknown", 30, "FEED"),
        (8, "D", 1, "Baetis", 3, "FEED"),
        (9, "D", 1, "Simulium", 50, "FEED"),
    ]
    assert "ghost" not in feed["translated"].columns
    assert "note" not in feed["translated"].columns


def _source(feed):
    return dedupe(feed["translated"].drop("staged_id"), KEYS, ["objectid"])


def test_guarded_upsert(feed):
    out = upsert(feed["target"], _source(feed), KEYS, guard={"record_origin": "FEED"})
    cols = feed["target"].columns
    assert _rows(out, cols) == [
        (2, "B", 1, "old", 2, "LOCAL", "b"),
        (3, "C", 1, "old", 3, None, "c"),
        (4, "Z", 1, "old", 4, "FEED", "z"),
        (5, "A", 1, "Baetis", None, "FEED", "a"),
        (8, "D", 1, "Baetis", 3, "FEED", None),
    ]


def test_unguarded_upsert_and_insert_only(feed):
    cols = feed["target"].columns
    full = upsert(feed["target"], _source(feed), KEYS)
    assert (6, "B", 1, "Baetis", 20, "FEED", "b") in _rows(full, cols)
    assert (7, "C", 1, "Unknown", 30, "FEED", "c") in _rows(full, cols)
    inserted = upsert(feed["target"], _source(feed), KEYS, update=False)
    assert _rows(inserted, cols) == sorted(_rows(feed["target"], cols) + [(8, "D", 1, "Baetis", 3, "FEED", None)])


def test_duplicates_and_high_water(feed, spark):
    dup = duplicates(feed["translated"], KEYS)
    assert _rows(dup, ["objectid", "count"]) == [(8, 2), (9, 2)]
    high = feed["target"].select("objectid").unionByName(feed["translated"].select("objectid"))
    assert high.agg(F.max("objectid")).first()[0] == 9


def test_algae_route_gets_station_e_only(feed):
    tr = crosswalk.translate(
        {"staged": feed["staged"], "methods": feed["methods"]}, feed["rules"], "taxonomy",
        feed["target"].schema, conditions=ROUTE_ALGAE,
    )
    assert [r["stationcode"] for r in tr.collect()] == ["E"]
