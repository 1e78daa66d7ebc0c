"""Shared fixtures: a local Spark session and the test-data folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tiny import rows, tiny_cdm


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cohortlens-test-checkpoints-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="cohortlens-wh-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def base(spark):
    """The tiny vocabulary, with no persons and no records."""
    cdm = tiny_cdm(spark)
    for table in ("person", "death", "visit_occurrence", "condition_occurrence", "observation",
                  "measurement", "drug_exposure"):
        cdm = cdm.with_table(table, rows(spark, table))
    return cdm
