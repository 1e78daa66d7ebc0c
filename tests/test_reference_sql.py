"""Every ready-made run equals its reference SQL, evaluated independently in DuckDB."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import standard
from cohortlens.plans.reference_sql import reference_sql
from comparing import duck_over, normalise

SQL = reference_sql()
NAMES = sorted(SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_run_equals_reference_sql(spark, folder, duck, name):
    df = getattr(standard, name)(spark, folder)
    got = normalise(df.collect())
    want = normalise(duck.execute(SQL[name]).fetchall())
    assert got == want


def test_every_reference_names_a_run():
    assert all(hasattr(standard, n) for n in SQL)
