"""Session helpers: the shared work folder and Hadoop file-system access.

Jobs that keep state (stream checkpoints, outboxes, published tables) need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Session settings the jobs' plans are designed around, for large clusters.
# Adaptive execution re-plans joins from runtime sizes, splits skewed join
# partitions and coalesces small shuffle partitions; the shuffle starts wide
# so that partitions stay near the advisory size at any input size.  Large
# streaming state (one entry per aircraft or per event id) lives in RocksDB.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_conf(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add ``SCALE_CONF`` (and any overrides) to a session builder."""
    for key, value in {**SCALE_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if absent."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; a cluster run needs a shared folder for its state"
        )
    root = tempfile.mkdtemp(prefix="hourbook-ckpt-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a unique subfolder; use what Spark reports.
    return (sc.getCheckpointDir() or root).rstrip("/")


_RUN_DIRS: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/hourbook/{job}-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` gave in this process and that is no longer read."""
    _RUN_DIRS.remove(path)
    jpath = _jpath(spark, path)
    _fs(spark, jpath).delete(jpath, True)


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, jpath):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = _jpath(spark, path)
    return bool(_fs(spark, jpath).exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jpath = _jpath(spark, path)
    fs = _fs(spark, jpath)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def file_size(spark: SparkSession, path: str) -> int:
    jpath = _jpath(spark, path)
    return int(_fs(spark, jpath).getFileStatus(jpath).getLen())


def touch_empty(spark: SparkSession, path: str) -> None:
    """Create or replace an empty object at ``path`` on any Hadoop file system."""
    jpath = _jpath(spark, path)
    _fs(spark, jpath).create(jpath, True).close()


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path``, for comparing locations."""
    jpath = _jpath(spark, path)
    return str(_fs(spark, jpath).makeQualified(jpath)).rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Code that runs Python on executors (pandas batches) refers to this
    package.  A cluster deployment usually ships it with ``--py-files``; this
    does the same from the session by zipping the installed package and
    adding it with ``addPyFile``.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="hourbook-pkg-"), "hourbook.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
