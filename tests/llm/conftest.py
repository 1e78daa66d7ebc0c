"""Small tables of documents with the odd rows that every operator must bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string"
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns that operators also add."""
    plain = "The quick brown fox jumps over the lazy dog while nine other animals look on from afar"
    rows = [(1, plain, "en", "a", "x", "y"), (2, plain, "en", "a", None, None), (3, None, None, None, None, None),
            (4, "", "en", "b", "x", "y"), (5, LONG, "en", "b", "x", "y"), (6, "word", "en", None, "x", "y"),
            (7, plain.upper() + " today", "en", "a", "x", "y"), (7, plain.upper() + " today", "en", "a", "x", "y"),
            (None, "no id here but some words", "en", "a", "x", "y"), (9, " \n\t ", "de", "b", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
