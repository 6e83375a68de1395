"""Named tables kept as immutable versions in a shared folder.

A table ``name`` lives under ``<root>/<name>/``:

* ``data/<version>/`` holds the Parquet files of one complete write;
* ``parts/<version>`` lists, one path a line, the folders that make up a
  version which takes over folders of earlier ones; without it a version is
  its own data folder;
* ``current/<version>`` is an empty marker created only after that write
  finished. Creating a file is atomic on every Hadoop file system, so the
  marker is the switch: readers take the newest marked version and never see
  a half-written table. A write that stops before its marker is simply never
  read, and the next attempt writes a new version.

A table written by period, such as the year of a sample, has one folder per
period (``<column>=<value>``). An update then writes the periods it changes
and takes over the others as they are.

Tables that were never written here resolve to a seed path given up front,
such as the feed's own Parquet files, which are only ever read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# What a merge notes with each row it writes: what happened to the row, and how
# many source rows carried its key.
ACTION_NOTE = "merge_action"
ROWS_NOTE = "merge_rows"
NOTES = (ACTION_NOTE, ROWS_NOTE)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when missing)."""
    fs, jpath = _hadoop_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``, hidden ones left out."""
    fs, jpath = _hadoop_path(spark, folder)
    found = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(name for name in found if not name.startswith(("_", ".")))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_path(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it already exists."""
    fs, jpath = _hadoop_path(spark, path)
    fs.create(jpath, False).close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file; fails if it already exists."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write("\n".join(lines).encode())
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_path(spark, path)
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode().splitlines()
    finally:
        source.close()


def new_version() -> str:
    """Version names sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def period_of(part: str, column: str) -> str | None:
    """The period a folder holds, or None for data that is not written by ``column``."""
    name, _, value = part.rstrip("/").rsplit("/", 1)[-1].partition("=")
    return value if name == column else None


class TableStore:
    """Versioned tables under ``root`` with an atomic switch per write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: dict[str, str] | None = None,
        on_step: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.on_step = on_step
        self._schemas: dict[str, T.StructType] = {}  # by version, so that files are asked only once

    def _step(self, step: str, name: str) -> None:
        if self.on_step is not None:
            self.on_step(step, name)

    def data_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/data/{version}"

    def current_version(self, name: str) -> str | None:
        marked = list_names(self.spark, f"{self.root}/{name}/current")
        return marked[-1] if marked else None

    def parts(self, name: str, version: str | None = None) -> list[str]:
        """Paths that make up a version of ``name``, by default the current one."""
        version = version or self.current_version(name)
        if version is None:
            if name not in self.seeds:
                raise KeyError(f"table {name!r} has no written version and no seed")
            return [self.seeds[name]]
        listed = f"{self.root}/{name}/parts/{version}"
        return read_lines(self.spark, listed) if path_exists(self.spark, listed) else [self.data_path(name, version)]

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None or name in self.seeds

    def _load(self, name: str, version: str | None, parts: list[str]) -> DataFrame:
        """Rows in ``parts`` of a version, without what a merge notes beside them."""
        known = version or self.seeds[name]
        if known not in self._schemas:
            self._schemas[known] = self.spark.read.parquet(*parts).drop(*NOTES).schema
        return self.spark.read.schema(self._schemas[known]).parquet(*parts)

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        return self._load(name, version, self.parts(name, version))

    def read_version(self, name: str, version: str) -> DataFrame:
        """One committed version of ``name``, as listed by ``versions``."""
        if version not in self.versions(name):
            raise KeyError(f"table {name!r} has no version {version!r}")
        return self._load(name, version, self.parts(name, version))

    def read_periods(self, name: str, column: str, values: list[str]) -> DataFrame | None:
        """The rows of some periods; None if the table is not written by ``column``."""
        version = self.current_version(name)
        parts = self.parts(name, version)
        if not all(period_of(part, column) for part in parts):
            return None
        wanted = [part for part in parts if period_of(part, column) in values]
        return self._load(name, version, wanted) if wanted else self._load(name, version, parts[:1]).limit(0)

    def write(self, name: str, df: DataFrame, version: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and switch readers to it.

        The data goes to a folder no reader looks at; only after the write job
        committed is the marker created. Returns the table as read back.
        """
        version = version or new_version()
        df.write.mode("errorifexists").parquet(self.data_path(name, version))
        return self._switch(name, version)

    def write_periods(self, name: str, df: DataFrame, column: str, version: str) -> list[str]:
        """Write ``df`` into one folder per value of ``column``, which is not
        stored in the files; returns the folders. Readers see none of them
        until ``switch_to``."""
        target = self.data_path(name, version)
        df.write.mode("errorifexists").partitionBy(column).parquet(target)
        return [f"{target}/{folder}" for folder in list_folders(self.spark, target)]

    def switch_to(self, name: str, version: str, parts: list[str], schema: T.StructType | None = None) -> DataFrame:
        """Make ``parts``, new folders and those taken over, the newest version of
        ``name``. Give the rows' ``schema`` if it is known."""
        if schema is not None:
            self._schemas[version] = schema
        write_lines(self.spark, f"{self.root}/{name}/parts/{version}", parts)
        return self._switch(name, version)

    def _switch(self, name: str, version: str) -> DataFrame:
        self._step("written", name)
        touch(self.spark, f"{self.root}/{name}/current/{version}")
        self._step("switched", name)
        out = self.read(name)
        out.createOrReplaceTempView(name)
        return out

    def publish(self, name: str) -> None:
        """Name the newest version in Spark's catalog, where every session finds
        it; an earlier view of that name is replaced at once."""
        columns = ", ".join(f"`{c}`" for c in self.read(name).columns)
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{part}`" for part in self.parts(name))
        self.spark.catalog.dropTempView(name)  # made by the write; it would hide the view
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {rows}")

    def names(self) -> list[str]:
        """Tables written to this store."""
        return list_names(self.spark, self.root)

    def versions(self, name: str) -> list[str]:
        return list_names(self.spark, f"{self.root}/{name}/current")
