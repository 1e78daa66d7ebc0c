"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(column: str = "invalid_reason") -> Column:
    """True where a vocabulary row is valid: ``invalid_reason`` is null or ''.

    Any other value, including a string of blanks, marks the row as
    deprecated or upgraded.
    """
    c = F.col(column)
    return c.isNull() | (c == F.lit(""))


def record_date(primary: str, fallback: str | None) -> Column:
    """A record's calendar date: date of ``primary``, else ``fallback``."""
    if fallback is None:
        return F.to_date(F.col(primary))
    return F.coalesce(F.to_date(F.col(primary)), F.col(fallback))
