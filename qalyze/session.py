"""Session construction and shared storage locations.

Jobs that persist tables or streaming progress need a folder every executor can reach.
They take it from the session: ``spark.checkpoint.dir`` names the shared checkpoint folder and
``spark.sql.warehouse.dir`` the folder for managed tables. Neither is invented here when the
cluster already sets it; only an unset checkpoint folder is filled in (below the warehouse).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "qalyze", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution stays on so shuffle partitions coalesce at runtime and skewed join
    partitions are split; the session time zone is pinned to UTC so dates and timestamps do
    not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder for tables written by the jobs: ``<warehouse>/qalyze``."""
    base = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return base.rstrip("/") + "/qalyze"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the folder already set on the SparkContext). When neither
    is set, a folder below the warehouse is registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of different inputs apart.

    Paths with a scheme are taken as they are, so a job gets the same tag from any working folder.
    """
    whole = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, tables_dir: str | None = None) -> str:
    """Location of a written table. Outputs derived from different input folders never mix."""
    root = warehouse_root(spark)
    if tables_dir is not None:
        return f"{root}/{source_tag(tables_dir)}/{name}"
    return f"{root}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def spread(df, min_partitions: int | None = None):
    """Spread rows over at least ``min_partitions`` tasks (default: the default parallelism).

    For CPU-heavy per-row work (HTML parsing, long-text regexes, encoders) on inputs stored in few
    files. Inputs that already have enough partitions are returned unchanged, so on large tables
    no shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def stage(df, name: str, options: dict[str, str] | None = None):
    """Write ``df`` once into a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of recomputing earlier stages)
    and lets later stages reuse the rows without recomputing them. Unlike ``Dataset.checkpoint``
    it runs the plan once. Each call takes a fresh folder; the checkpoint folder is scratch space
    that the cluster's retention policy cleans. ``options`` are passed to the Parquet writer.
    """
    path = f"{checkpoint_root(df.sparkSession)}/qalyze-{name}-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df, name: str):
    """Like :func:`stage`, for rows that are needed only within a ``with`` block.

    Their folder is removed at its end. After an error it stays, as it may hold the only copy of rows
    whose table was being replaced.
    """
    path = f"{checkpoint_root(df.sparkSession)}/qalyze-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    yield df.sparkSession.read.parquet(path)
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def assert_progress_kept(spark: SparkSession, output_path: str, progress_path: str) -> None:
    """Refuse to start a stream whose output has history but whose progress is gone.

    It would read all files again and lose or repeat rows.
    """
    if path_exists(spark, output_path) and not path_exists(spark, progress_path):
        raise ValueError(f"{output_path} holds a stream's output, but its progress in {progress_path} is missing")


def assert_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace ``path`` unless it is absent, empty, or a table Spark wrote there.

    Full-replacement writes delete the previous contents of their target; this guard keeps a
    mistyped target (a home folder, a folder of other files) from being wiped.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return
    if not fs.getFileStatus(hadoop_path).isDirectory():
        raise ValueError(f"refusing to replace {path}: it is a file, not a table folder")
    entries = fs.listStatus(hadoop_path)
    if len(entries) == 0:
        return
    names = {e.getPath().getName() for e in entries}
    if "_SUCCESS" in names or "_spark_metadata" in names:
        return
    if all(e.isDirectory() and "=" in e.getPath().getName() for e in entries):
        return
    raise ValueError(f"refusing to replace {path}: it does not hold a table written by Spark")
