"""Gap-free numbering, the versioned table store and condition tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsync.functions.predicates import matches
from feedsync.functions.folders import folder_year
from feedsync.operators.ids import number_rows, write_numbered
from feedsync.operators.staging import keep_years, prune_years
from feedsync.plans.config import Target
from feedsync.plans.merging import merge_into
from feedsync.plans.sync import StopRequested
from feedsync.session import fresh_run_folder
from feedsync.store import TableStore, new_version


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3), st.integers(0, 5)),
        min_size=0,
        max_size=40,
    ),
    st.integers(1, 7),
)
def test_number_rows_matches_sorted_positions(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v int, w int").repartition(partitions)
    out = number_rows(df, ["k", "v", "w"], id_col="id", start=10).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(10, 10 + len(rows)))
    key = lambda r: ((r[0] is not None), r[0] or "", r[1], r[2])  # NULLs first, as Spark sorts
    expected = sorted(rows, key=key)
    got = [(r["k"], r["v"], r["w"]) for r in sorted(out, key=lambda r: r["id"])]
    assert got == expected


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("x"))
    a = {r["x"]: r["objectid"] for r in number_rows(df.repartition(3), ["x"]).collect()}
    b = {r["x"]: r["objectid"] for r in number_rows(df.repartition(11), ["x"]).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_numbering_across_blocks(spark):
    far = F.when(F.col("id") % 5 == 0, None).otherwise((F.col("id") * 7919 % 500 - 250) * 100_000)
    df = spark.range(500).select((F.col("id") % 2).cast("string").alias("k"), far.alias("x"), "id")
    out = number_rows(df, ["k", "x", "id"], block_columns=2).collect()
    key = lambda r: (r["k"], r["x"] is not None, r["x"] or 0, r["id"])  # NULLs first, as Spark sorts
    assert [r["objectid"] for r in sorted(out, key=key)] == list(range(500))


def test_store_switches_only_after_a_complete_write(spark):
    store = TableStore(spark, fresh_run_folder(spark, "store-test"))
    store.write("t", spark.createDataFrame([(1,)], "a int"))
    assert store.read("t").collect()[0]["a"] == 1

    def stop(step, name):
        if step == "written":
            raise StopRequested("stop")

    store.on_step = stop
    with pytest.raises(StopRequested):
        store.write("t", spark.createDataFrame([(2, "x")], "a int, b string"))
    store.on_step = None
    assert store.read("t").columns == ["a"]
    store.write("t", spark.createDataFrame([(3, "y")], "a int, b string"))
    assert store.read("t").collect()[0]["b"] == "y"
    assert len(store.versions("t")) == 2


def test_conditions(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "p string, n int")
    assert df.where(matches({})).count() == 3
    assert df.where(matches({"p": []})).count() == 0
    assert df.where(matches({"p": ["A", "B"], "n": 2})).count() == 1
    assert df.where(matches({"p": "A"})).count() == 1
    with pytest.raises(ValueError):
        matches({"p": None})


def test_published_table_is_found_by_other_sessions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for value in (1, 2):
        store.write("shared_name", spark.createDataFrame([(value,)], "a int"))
        store.publish("shared_name")
        assert [r.a for r in spark.newSession().table("shared_name").collect()] == [value]
        assert [r.a for r in spark.table("shared_name").collect()] == [value]
    spark.sql("DROP VIEW shared_name")


def test_year_filter_names_the_folders_for_the_scan(spark, small):
    export = spark.read.parquet(f"{small}/chemistry_snapshot.parquet")
    kept = prune_years(export, 2015)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "In(SnapshotFolder" in plan or "PushedFilters: [In" in plan or "GreaterThanOrEqual(SnapshotFolder" in plan
    assert {r[0] for r in kept.select(folder_year("SnapshotFolder")).distinct().collect()} == {
        y for (y,) in export.select(folder_year("SnapshotFolder")).distinct().collect() if y >= 2015
    }


def test_rows_written_once_get_the_ids_of_their_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v")).repartition(7)
    numbered = write_numbered(rows, ["k", "v"], "test", start=10)
    assert numbered.where(F.col("objectid") != F.col("k") + 10).count() == 0 and numbered.count() == 5000
    spread = rows.withColumn("k", F.shiftleft("k", 12))
    numbered = write_numbered(spread, ["k"], "test")
    assert numbered.where(F.col("objectid") != F.expr("k >> 12")).count() == 0


def test_rows_that_lie_in_order_are_numbered_in_their_files(spark):
    rows = spark.range(0, 400, numPartitions=4).select((F.col("id") / 2).cast("int").alias("k"), F.col("id").alias("v"))
    numbered = write_numbered(rows.where("v <> 7"), ["k", "v"], "test", block_columns=1)
    got = sorted((r["objectid"], r["v"]) for r in numbered.collect())
    assert got == list(enumerate(v for v in range(400) if v != 7))
    assert len([f for f in numbered.inputFiles() if "/rows/" in f]) == 4


def test_files_whose_ranges_meet_are_numbered_in_one_order(spark):
    apart = [("a", k, k) for k in range(100)]
    meeting = [("b", k // 3, k) for k in range(100)]  # three rows share each number, some across two files
    nulls = [(None, None, k) for k in range(10)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(apart + meeting + nulls, 7), "f string, k int, v int")
    for rows in (df, df.repartition(5)):
        numbered = write_numbered(rows, ["f", "k", "v"], "test", start=5, block_columns=2).collect()
        assert [tuple(r)[1:] for r in sorted(numbered)] == nulls + apart + meeting
        assert sorted(r["objectid"] for r in numbered) == list(range(5, 215))


def test_years_are_read_from_folder_names_not_from_every_row(spark):
    folders = ["Benthic_2018", "2018", "benthic 2019", None]
    export = spark.createDataFrame([(name, n) for name in folders for n in range(3)], "SnapshotFolder string, n int")
    kept = keep_years(export, lambda year: year == 2018)
    assert "regexp_replace" not in kept._jdf.queryExecution().toString()
    assert sorted(map(tuple, kept.collect())) == [(name, n) for name in ("2018", "Benthic_2018") for n in range(3)]


def test_rows_are_numbered_by_one_number_for_their_block(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("b", 1)], "k string, v int")
    numbered = number_rows(df, ["k", "v"])
    assert "hashpartitioning(__off" in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, numbered.collect())) == [(0, "a", 1), (1, "b", 1), (2, "b", 2)]


def test_merged_rows_are_not_moved_again_to_be_written(spark):
    plans = []

    class Watched(TableStore):
        def write_periods(self, name, df, column, version):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return super().write_periods(name, df, column, version)

    target = Target("seen", ("station", "day"), "day")
    rows = spark.sql("SELECT 's' AS station, timestamp_ntz'2019-05-01' AS day, 1 AS n, 1L AS merge_rows")
    store = Watched(spark, fresh_run_folder(spark, "merge-test"))
    store.write("seen", rows.drop("merge_rows").limit(0))
    merged = merge_into(store, target, rows, new_version())
    assert merged.actions["inserted"] == merged.rows.count() == 1
    assert plans and not any("Rebalance" in plan or "Repartition" in plan for plan in plans)
