"""Merges agree with a keyed table's INSERT ... ON CONFLICT, and guarded
rows never change."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsync.operators.merge import upsert

KEYS = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 3))
ORIGINS = st.sampled_from(["FEED", "LOCAL", None])
VALUES = st.one_of(st.none(), st.integers(0, 9))

TARGET_SCHEMA = "k string, r int, v int, record_origin string, note string"
SOURCE_SCHEMA = "k string, r int, v int, record_origin string"


def _unique(rows):
    seen, out = set(), []
    for row in rows:
        if row[:2] not in seen:
            seen.add(row[:2])
            out.append(row)
    return out


targets = st.lists(st.tuples(KEYS, VALUES, ORIGINS, st.sampled_from(["n1", "n2"])), max_size=8).map(
    lambda rows: _unique([(k[0], k[1], v, o, n) for k, v, o, n in rows])
)
sources = st.lists(st.tuples(KEYS, VALUES, ORIGINS), max_size=8).map(
    lambda rows: _unique([(k[0], k[1], v, o) for k, v, o in rows])
)


def _duck(target, source, mode):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR, r INTEGER, v INTEGER, record_origin VARCHAR, note VARCHAR, PRIMARY KEY (k, r))")
    con.execute("CREATE TABLE s (k VARCHAR, r INTEGER, v INTEGER, record_origin VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", source)
    insert = "INSERT INTO t (k, r, v, record_origin) SELECT k, r, v, record_origin FROM s ON CONFLICT (k, r) "
    if mode == "insert":
        con.execute(insert + "DO NOTHING")
    else:
        guard = " WHERE t.record_origin = 'FEED'" if mode == "guarded" else ""
        con.execute(insert + "DO UPDATE SET v = EXCLUDED.v, record_origin = EXCLUDED.record_origin" + guard)
    return sorted(con.execute("SELECT * FROM t").fetchall(), key=repr)


@settings(max_examples=15, deadline=None)
@given(targets, sources, st.sampled_from(["guarded", "full", "insert"]))
def test_upsert_matches_on_conflict(spark, target, source, mode):
    t = spark.createDataFrame(target, TARGET_SCHEMA)
    s = spark.createDataFrame(source, SOURCE_SCHEMA)
    kwargs = {"guarded": {"guard": {"record_origin": "FEED"}}, "full": {}, "insert": {"update": False}}[mode]
    got = sorted((tuple(r) for r in upsert(t, s, ["k", "r"], **kwargs).collect()), key=repr)
    assert got == _duck(target, source, mode)
    protected = {row[:2]: row for row in target if row[3] != "FEED"}
    after = {row[:2]: row for row in got}
    if mode != "full":
        assert all(after[key] == row for key, row in protected.items())
