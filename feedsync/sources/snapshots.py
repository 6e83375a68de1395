"""Readers for exports delivered as files.

An export arrives as one folder per year of Parquet member files
(``<root>/<folder>/<file>``), or as zip archives holding such members at
``<folder>/<file>``. The folder and file names are data: they are restored
as ``SnapshotFolder`` and ``FileName`` columns.
"""

from __future__ import annotations

import shutil
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.functions.folders import path_part, year_in
from feedsync.session import fresh_run_folder, ship_package
from feedsync.store import list_folders, list_names

FOLDER_COLUMN = "SnapshotFolder"
FILE_COLUMN = "FileName"


def read_snapshot_tree(spark: SparkSession, root: str, cutoff: int | None = None) -> DataFrame:
    """All Parquet files at ``<root>/<folder>/<file>`` as one table with
    folder and file names restored from each file's path.

    Files may disagree: a column missing from some is NULL there, and types
    widen as in ``union_by_name``. Folders before the year ``cutoff`` are not
    opened. Marker files such as ``_SUCCESS`` are skipped. Files that agree are
    read by one scan, which Spark splits like any Parquet read.
    """
    folders = [f for f in list_folders(spark, root) if cutoff is None or year_in(f) >= cutoff]
    paths = [f"{root}/{f}" for f in folders if _member_files(spark, f"{root}/{f}")]
    if not paths:
        raise ValueError(f"no Parquet files found in folders at {root}")
    return _read_folders(spark, paths)


def _read_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The Parquet files in the folders ``paths`` as one table."""
    path = F.col("_metadata.file_path")
    frames = {}
    for schema, group in _agreeing_paths(spark, paths):
        body = _tree_reader(spark).schema(schema).parquet(*group)
        frames[group[0]] = body.select(
            path_part(path, 2).alias(FOLDER_COLUMN),
            path_part(path, 1).alias(FILE_COLUMN),
            *[F.col(f"`{c}`") for c in body.columns],
        )
    return union_by_name(frames, tag=None)


def _member_files(spark: SparkSession, folder: str) -> list[str]:
    return [f for f in list_names(spark, folder) if f.endswith(".parquet") and not f.startswith(("_", "."))]


def _tree_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", "*.parquet")


def _merged_schema(spark: SparkSession, paths: list[str]) -> T.StructType | None:
    """The files' common schema, or None where a column's types differ."""
    try:
        return _tree_reader(spark).option("mergeSchema", "true").parquet(*paths).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def _agreeing_paths(spark: SparkSession, folders: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Paths grouped by schema, widest schema first.

    Spark reads the footers of all files in one job. Only if they disagree is
    each folder looked at alone, and only in a folder that disagrees within
    itself each file.
    """
    schema = _merged_schema(spark, folders)
    if schema is not None:
        return [(schema, folders)]
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for folder in folders:
        schema = _merged_schema(spark, [folder])
        if schema is not None:
            found = [(schema, folder)]
        else:
            files = [f"{folder}/{f}" for f in _member_files(spark, folder)]
            found = [(_merged_schema(spark, [f]), f) for f in files]
        for schema, path in found:
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return sorted(groups.values(), key=lambda group: -len(group[0]))


def _storage(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Spark writes it, and the path there."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def list_members(archives: DataFrame, cutoff: int | None = None) -> DataFrame:
    """(archive, member) for each Parquet file in ``archives``, zip files by ``path``,
    whose folder is not before the year ``cutoff``.

    Only the directory at an archive's end is read, on the executors. Marker
    files and other members are left out.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                storage, place = _storage(path)
                with storage.open_input_file(place) as source, zipfile.ZipFile(source) as archive:
                    for name in archive.namelist():
                        *_, folder, file = ("", "", *name.split("/"))
                        if file.endswith(".parquet") and folder and not (_hidden(folder) or _hidden(file)):
                            if cutoff is None or year_in(folder) >= cutoff:
                                found.append({"archive": path, "member": name})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("archive", pa.string()), ("member", pa.string())]))

    return archives.select("path").mapInArrow(entries, "archive string, member string")


def _plain_timestamps(schema: pa.Schema) -> pa.Schema:
    """Timestamps in microseconds without zone, the only ones that Spark reads alike from every file."""
    types = [pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type for f in schema]
    return pa.schema([pa.field(f.name, t) for f, t in zip(schema, types)])


def _copy_member(storage: FileSystem, source: zipfile.ZipExtFile, target: str) -> None:
    """Write one unpacked member to ``target``, a megabyte at a time; a file with
    other timestamps is written anew, a row group at a time."""
    with storage.open_output_stream(target) as out:
        shutil.copyfileobj(source, out, 1 << 20)
    with storage.open_input_file(target) as written:
        file = pq.ParquetFile(written)
        schema = _plain_timestamps(file.schema_arrow)
        if schema.types == file.schema_arrow.types:
            return
        with storage.open_output_stream(f"{target}.plain") as out, pq.ParquetWriter(out, schema) as writer:
            for group in range(file.num_row_groups):
                writer.write_table(file.read_row_group(group).cast(schema, safe=False))
    storage.move(f"{target}.plain", target)


def unpack_members(members: DataFrame, root: str) -> DataFrame:
    """Copy each (archive, member) to a folder of its own under ``root``; returns
    the folders that hold ``<folder>/<file>``.

    An executor opens the archive and reads that one member, so a large archive
    is unpacked by as many tasks as it has members. A task that runs again
    writes to a new folder, and only folders returned are ever read.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                storage, place = _storage(entry["archive"])
                folder, file = entry["member"].split("/")[-2:]
                target = f"{root}/{uuid.uuid4().hex}"
                shared, base = _storage(target)
                shared.create_dir(f"{base}/{folder}", recursive=True)
                with storage.open_input_file(place) as source, zipfile.ZipFile(source) as archive:
                    with archive.open(entry["member"]) as member:
                        _copy_member(shared, member, f"{base}/{folder}/{file}")
                yield pa.RecordBatch.from_pydict({"folder": [f"{target}/{folder}"]})

    return members.mapInArrow(copy, "folder string")


def read_zipped_snapshot(spark: SparkSession, path: str, cutoff: int | None = None) -> DataFrame:
    """Every row of every Parquet member of the zip archives at ``path``.

    Members are unpacked once, into the shared work folder, and then read like
    a folder tree: files may disagree in the same ways, and Spark splits large
    ones and skips what a query does not need. Members in folders before the
    year ``cutoff`` stay packed. The archives must lie in storage that Arrow can
    open, such as a mounted folder, HDFS or an object store.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    members = list_members(archives, cutoff).collect()
    if not members:
        raise ValueError(f"no Parquet members found in archives at {path}")
    root = fresh_run_folder(spark, "unpacked")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    each = spark.createDataFrame(members, "archive string, member string").repartition(len(members))
    return _read_folders(spark, [folder for (folder,) in unpack_members(each, root).collect()])


def union_by_name(frames: dict[str, DataFrame], tag: str | None = "dataset") -> DataFrame:
    """Stack frames by column name (case-insensitive), keeping duplicates.

    A column one frame lacks is NULL there. Types widen: integers with
    floating values give double, any other mismatch gives text. With ``tag``
    each row carries the name of its frame.
    """
    order: list[str] = []
    names: dict[str, str] = {}
    types: dict[str, set] = {}
    for frame in frames.values():
        for f in frame.schema.fields:
            key = f.name.lower()
            if key not in names:
                names[key] = f.name
                order.append(key)
            types.setdefault(key, set()).add(f.dataType)
    target: dict[str, T.DataType] = {}
    for key, seen in types.items():
        if len(seen) == 1:
            target[key] = next(iter(seen))
        elif all(isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) for t in seen):
            target[key] = T.LongType()
        elif all(isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)) for t in seen):
            target[key] = T.DoubleType()
        else:
            target[key] = T.StringType()
    out = None
    for label, frame in frames.items():
        have = {f.name.lower(): f.name for f in frame.schema.fields}
        cols = [] if tag is None else [F.lit(label).alias(tag)]
        for key in order:
            if key in have:
                cols.append(F.col(f"`{have[key]}`").cast(target[key]).alias(names[key]))
            else:
                cols.append(F.lit(None).cast(target[key]).alias(names[key]))
        part = frame.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
