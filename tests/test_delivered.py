"""Reading exports whose files disagree, and runs that share lasting tables."""

from __future__ import annotations

import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedsync.plans import jobs, reports
from feedsync.plans.config import CHEMISTRY_FEED, FEED_GUARD
from feedsync.plans.delivered import sync_into
from feedsync.functions.predicates import matches
from feedsync.sources.snapshots import list_members, read_snapshot_tree, read_zipped_snapshot, unpack_members


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    members = {
        "old_1999/a.parquet": "select 'old' as n",
        "y 2001/a.parquet": "select 1L as n, 'only here' as extra",
        "y 2001/b.parquet": "select 1.5D as n",
        "y2002/a.parquet": "select 2L as n",
    }
    for name, sql in members.items():
        spark.sql(sql).coalesce(1).write.parquet(f"{root}/staging/{name}")
        (root / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        part = next((root / "staging" / name).glob("part-*.parquet"))
        part.rename(root / "tree" / name)
    (root / "tree" / "README.txt").write_text("not a folder")
    return str(root / "tree")


def test_disagreeing_files_widen(spark, tree):
    found = read_snapshot_tree(spark, tree, cutoff=2000)
    assert dict(found.dtypes)["n"] == "double"
    rows = {tuple(r) for r in found.select("SnapshotFolder", "FileName", "n", "extra").collect()}
    assert rows == {
        ("y 2001", "a.parquet", 1.0, "only here"), ("y 2001", "b.parquet", 1.5, None), ("y2002", "a.parquet", 2.0, None),
    }


def test_an_archive_reads_like_the_tree_it_holds(spark, tree, tmp_path):
    """Made-up members: other letter case in a name, timestamps in nanoseconds, markers, and one file shipped twice."""
    root, archives = tmp_path / "tree", tmp_path / "zip ped"
    shutil.copytree(tree, root)
    moment = pa.array([1_600_000_000_123_456_000], pa.timestamp("ns", "UTC"))
    plain = moment.cast(pa.timestamp("us"))
    (root / "y2003").mkdir()
    pq.write_table(pa.table({"N": [7], "at": plain}), root / "y2003" / "a.parquet")
    archives.mkdir()
    with zipfile.ZipFile(archives / "all of it.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(root.glob("*/*.parquet")):
            if "2003" not in str(file):
                archive.write(file, f"export/{file.relative_to(root)}")
        archive.writestr("export/y2002/_SUCCESS", b"")
        archive.writestr("notes.txt", b"")
    pq.write_table(pa.table({"N": [7], "at": moment}), tmp_path / "ns.parquet")
    with zipfile.ZipFile(archives / "more.zip", "w") as archive:
        archive.write(tmp_path / "ns.parquet", "y2003/a.parquet")
        archive.write(root / "y2002" / "a.parquet", "y2002/a.parquet")
    for cutoff in (2000, None):
        one, other = read_snapshot_tree(spark, str(root), cutoff), read_zipped_snapshot(spark, str(archives), cutoff)
        again = one.where("SnapshotFolder = 'y2002'")
        columns = sorted(one.columns)
        assert {c.lower(): t for c, t in one.dtypes} == {c.lower(): t for c, t in other.dtypes}
        assert sorted(map(repr, one.union(again).select(columns).collect())) == sorted(map(repr, other.select(columns).toDF(*columns).collect()))


def test_members_of_one_archive_are_unpacked_by_several_tasks(spark, tree, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        for file in Path(tree).glob("*/*.parquet"):
            archive.write(file, str(file.relative_to(tree)))
    members = list_members(spark.createDataFrame([(f"file:{tmp_path}/a.zip",)], "path string"))
    tasks = unpack_members(members.repartition(4), f"file:{tmp_path}/out").withColumn("task", F.spark_partition_id())
    assert members.count() == 4 and tasks.select("task").distinct().count() > 1


def test_folders_before_the_cutoff_are_not_opened(spark, tree):
    assert not any("1999" in f for f in read_snapshot_tree(spark, tree, cutoff=2000).inputFiles())
    assert dict(read_snapshot_tree(spark, tree).dtypes)["n"] == "string"


def test_new_run_continues_from_stored_tables(spark, small, tmp_path):
    first = sync_into(spark, small, str(tmp_path), datasets=(CHEMISTRY_FEED,)).store
    highest = first.read("unified_chemistry").agg(F.max("objectid")).first()[0]
    floor = first.read("id_registry").where("table_name = 'unified_chemistry'").first()["base_id"]
    assert floor >= highest
    second = sync_into(spark, small, str(tmp_path), datasets=(CHEMISTRY_FEED,)).store
    updated = second.read("unified_chemistry").where(F.col("objectid") > highest)
    assert updated.count() > 0 and updated.where("record_origin is distinct from 'FEED'").count() == 0
    assert len(second.versions("sync_run_report")) == 2


def test_kept_ids_survive_a_sync(spark, small):
    before = spark.read.parquet(f"{small}/unified_taxonomy.parquet")
    usual, kept = jobs.sync_benthic_taxonomy(spark, small), jobs.sync_keep_object_ids(spark, small)
    assert before.select("objectid").exceptAll(kept.select("objectid")).count() == 0
    assert kept.drop("objectid").exceptAll(usual.drop("objectid")).count() == 0
    assert kept.select("objectid").distinct().count() == kept.count() == usual.count()


def test_version_diff_keeps_the_laws_of_a_sync(spark, small):
    diff = reports.target_version_diff(spark, small)
    counts = {r.change: r["count"] for r in diff.groupBy("change").count().collect()}
    before = spark.read.parquet(f"{small}/unified_taxonomy.parquet")
    owned = before.where(matches(FEED_GUARD)).select(F.col("objectid").alias("old_objectid"))
    assert "removed" not in counts and counts["added"] > 0
    assert diff.where("change = 'changed'").join(owned, "old_objectid", "left_anti").count() == 0


def test_withdrawn_rows_are_those_no_sync_would_touch(spark, small):
    withdrawn = reports.withdrawn_feed_rows(spark, small).where("target = 'unified_taxonomy'")
    untouched = reports.target_version_diff(spark, small).where("change = 'unchanged'")
    ids = untouched.select(F.col("old_objectid").alias("objectid"))
    assert withdrawn.count() > 0
    assert withdrawn.join(ids, "objectid", "left_anti").count() == 0
