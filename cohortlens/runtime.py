"""Session-level helpers: where lineage and stream progress are kept, and counts of what is written."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def lineage_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting (a single machine, as in tests) gets a fresh folder of its own;
    on a cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster (for example on HDFS or "
                "object storage); iterative and streaming jobs keep their progress there")
        configured = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{lineage_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_counted(df: DataFrame, path: str, *counts: Column) -> dict[str, int]:
    """Write ``df`` to the new Parquet folder ``path`` and return the ``counts`` of its rows, taken on the way."""
    seen = Observation()
    df.observe(seen, *counts).write.mode("errorifexists").parquet(path)
    return seen.get


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_runs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders ``run-*`` of ``path`` whose write committed (hold ``_SUCCESS``), sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run-"):
            full = f"{path.rstrip('/')}/{name}"
            if path_exists(spark, f"{full}/_SUCCESS"):
                runs.append(full)
    return sorted(runs)


def new_run_path(path: str) -> str:
    """A fresh ``run-<utc time>-<id>`` folder under ``path``; later runs sort last."""
    import datetime

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
