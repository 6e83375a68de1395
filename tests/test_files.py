"""CSV hand-off, union by name and folder years."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from feedsync.functions.folders import folder_year
from feedsync.plans import files, jobs
from feedsync.session import fresh_run_folder
from feedsync.sinks.csv import read_csv, read_records, split_records, write_csv
from feedsync.sources.snapshots import union_by_name


def test_csv_round_trip_equals_staging(spark, small):
    staged = jobs.stage_benthic_snapshot(spark, small)
    loaded = files.load_staging_csv(spark, small)
    assert loaded.schema == staged.schema
    assert loaded.exceptAll(staged).count() == 0 and staged.exceptAll(loaded).count() == 0


def test_csv_dialect(spark):
    # Made-up values covering quotes, commas, line breaks, spaces and NULLs.
    df = spark.createDataFrame(
        [(1, 'say "hi"', " padded ", None), (2, "a,b", "two\nlines", ""), (3, "", "x", "y")],
        "objectid int, a string, b string, c string",
    )
    folder = fresh_run_folder(spark, "csv-test")
    write_csv(df, folder)
    records = {r["objectid"]: r["record"] for r in read_records(spark, folder).collect()}
    assert records[1] == '1,"say ""hi""", padded ,'
    assert records[2] == '2,"a,b","two\nlines",'
    assert records[3] == "3,,x,y"
    parsed = {int(row[0]): row for row in csv.reader(io.StringIO("\n".join(records.values()) + "\n"))}
    assert parsed[2][2] == "two\nlines"


def test_csv_load_fails_on_a_bad_record(spark):
    folder = fresh_run_folder(spark, "csv-bad")
    write_csv(spark.createDataFrame([("1", "x"), ("oops", "y")], "a string, b string"), folder)
    with pytest.raises(Exception) as err:
        read_csv(spark, folder, spark.createDataFrame([], "a int, b string").schema).collect()
    assert "oops" in str(err.value)
    short = fresh_run_folder(spark, "csv-short")
    write_csv(spark.createDataFrame([("1",)], "a string"), short)
    with pytest.raises(Exception):
        read_csv(spark, short, spark.createDataFrame([], "a int, b string").schema).collect()


def test_split_records_keeps_quoted_line_breaks():
    assert split_records('1,"a\nb"\n2,c\n') == ['1,"a\nb"', "2,c"]


def test_union_by_name_widens(spark):
    a = spark.createDataFrame([(1, "x", 5)], "Id long, Name string, V long")
    b = spark.createDataFrame([(2.5, 7, "q")], "id double, name int, extra string")
    out = union_by_name({"a": a, "b": b})
    types = dict(out.dtypes)
    assert types["Id"] == "double" and types["Name"] == "string" and types["V"] == "bigint"
    assert out.count() == 2 and out.where(F.col("extra").isNull()).count() == 1


def test_folder_year(spark):
    df = spark.createDataFrame([("BenthicData_2004",), ("benthic_2004",), ("2004",), ("Year 2004",)], "f string")
    assert {r[0] for r in df.select(folder_year(F.col("f"))).collect()} == {2004}
    bad = spark.createDataFrame([("nodigits",)], "f string")
    with pytest.raises(Exception):
        bad.select(folder_year(F.col("f"))).collect()


def test_csv_keeps_small_decimals_line_breaks_and_fractions(spark):
    # Made-up values that a careless dialect changes.
    df = spark.sql(
        """select int(1) objectid, decimal(0) * 1.00000000BD a, 'x\\ry' b, timestamp_ntz'2020-01-02 03:04:05.25' c
           union all select 2, 0.00000012BD, 'z', timestamp_ntz'2020-01-02 03:04:05'
           union all select 3, -12.5BD, 'z', null"""
    ).selectExpr("objectid", "cast(a as decimal(38,8)) a", "b", "c")
    folder = fresh_run_folder(spark, "csv-exact")
    write_csv(df, folder)
    records = {r["objectid"]: r["record"].split(",")[1] for r in read_records(spark, folder).collect()}
    assert records == {1: "0.00000000", 2: "0.00000012", 3: "-12.50000000"}
    assert sorted(map(tuple, read_csv(spark, folder, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_csv_records_are_read_without_holding_files_in_python(spark):
    folder = fresh_run_folder(spark, "csv-streamed")
    rows = [(1, 'two\nlines, "quoted"', "end\r"), (2, None, None), (None, "no id", " ")]
    write_csv(spark.createDataFrame(rows, "objectid int, a string, b string"), folder)
    records = read_records(spark, folder)
    plan = records._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and "wholetext" not in plan
    found = {(r["objectid"], r["record"]) for r in records.collect()}
    assert found == {(1, '1,"two\nlines, ""quoted""","end\r"'), (2, "2,,"), (None, ",no id, ")}
