"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every run relies on: UTC wall-clock timestamps, ANSI casts that fail
# loudly, adaptive execution for skewed joins and small shuffles.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "feedsync",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the sync jobs expect.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset, a
    single-machine (``local``) session gets a fresh temporary folder, and a
    cluster session uses a folder inside its shared warehouse directory, which
    every executor can reach; a machine-local folder is never used on a
    cluster.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if master.startswith("local"):
            root = tempfile.mkdtemp(prefix="feedsync-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/_feedsync_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/feedsync/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on the executors.

    Jobs that run Python on executors (Arrow batch functions) reference this
    package's functions. When the package is not installed on the cluster,
    it is zipped once per session and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    folder = tempfile.mkdtemp(prefix="pkg-")
    archive = os.path.join(folder, f"{name}.zip")
    parent = os.path.dirname(package_dir.rstrip("/"))
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
