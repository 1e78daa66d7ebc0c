"""Intermediate tables and size-checked broadcasts of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import scratch_path

BROADCAST_ROWS = 500_000
# Whether Spark removes the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The copy outlives lost executors, is computed once however often it is
    read, and gives later joins a fresh shuffle that Spark can split on skew.
    The shuffle files behind it are of no more use and go at once: a chain of
    many tables would otherwise hold those of all its steps on disk.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` (narrow rows, cheap to count) only while it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def documents_of(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
