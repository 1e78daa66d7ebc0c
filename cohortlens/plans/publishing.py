"""Results that appear as a whole: several datasets in one folder, and a manifest written last.

A job may stop between two writes.  Readers therefore take a folder as a result
only when it holds a committed manifest; what a stopped job leaves never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.runtime import list_children, new_run_path, path_exists, write_counted

MANIFEST_DDL = "dataset string, n_rows bigint"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the job that wrote ``folder`` came to its end."""
    return path_exists(spark, f"{folder.rstrip('/')}/manifest/_SUCCESS")


def complete(spark: SparkSession, folder: str, rows: dict[str, int]) -> None:
    """Declare ``folder`` a whole result of datasets with these numbers of rows.  Nothing is written there later."""
    spark.createDataFrame(sorted(rows.items()), MANIFEST_DDL).coalesce(1).write.mode(
        "errorifexists").parquet(f"{folder.rstrip('/')}/manifest")


def publish(spark: SparkSession, base: str, datasets: dict[str, DataFrame]) -> str:
    """Write all ``datasets`` to a new run folder under ``base`` and return it once it is complete."""
    run, rows = new_run_path(base), {}
    for name, df in datasets.items():
        rows[name] = write_counted(df, f"{run}/{name}", F.count(F.lit(1)).alias("n"))["n"]
    complete(spark, run, rows)
    return run


def complete_runs(spark: SparkSession, base: str) -> list[str]:
    """The complete run folders under ``base``, oldest first."""
    runs = [f"{base.rstrip('/')}/{name}" for name in list_children(spark, base) if name.startswith("run-")]
    return [run for run in runs if is_complete(spark, run)]


def published(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One dataset of a complete run folder; FileNotFoundError for a folder that a stopped job left."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete result")
    return spark.read.parquet(f"{folder.rstrip('/')}/{dataset}")
