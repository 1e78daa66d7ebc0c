"""Exact order statistics that stay distributed when one group is huge.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, which is unbounded for a group holding a large share of
the rows (one lab test can hold a tenth of all measurements).  The exact
median here first brackets the middle ranks with ``percentile_approx`` (a
mergeable sketch, combined map-side), then ranks only the values inside the
bracket.  The bracket holds about ``10 / accuracy`` of a group's values, and
values repeated inside it are counted once per distinct value, so the final
per-group sort stays small while the answer stays exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.runtime import lineage_dir

DEFAULT_ACCURACY = 100_000


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def exact_median(df: DataFrame, keys: list[str], value: str,
                 extra_aggs: list[Column] | None = None,
                 accuracy: int = DEFAULT_ACCURACY,
                 name: str = "median",
                 small: Callable[[DataFrame], DataFrame] = lambda bounds: bounds) -> DataFrame:
    """Per ``keys`` group: the exact median of non-null ``value``.

    The median of an even count is the mean of the two middle values.
    Groups are compared null-safely, so a null key is a group of its own.
    ``extra_aggs`` are computed in the same first aggregation over all rows of
    the group (nulls included) and returned beside the median.  Groups with no
    non-null value get a null median.  ``small`` may mark the bounds (one row
    per group) for broadcast; rows are then never shuffled by group.  The
    first aggregation is written to the shared checkpoint folder, as it is
    read three times.
    """
    extra_aggs = extra_aggs or []
    v = F.col(value)
    margin = 5.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    lineage_dir(df.sparkSession)
    stats = df.groupBy(*keys).agg(
        *extra_aggs,
        F.count(v).alias("_n"),
        F.percentile_approx(v, [lo_p, hi_p], accuracy).alias("_bracket"),
    ).withColumn("_lo", F.col("_bracket")[0]).withColumn("_hi", F.col("_bracket")[1]).drop(
        "_bracket").checkpoint()

    groups = {k: f"_group_{k}" for k in keys}
    bounds = stats.where(F.col("_n") > 0).select(
        *[F.col(k).alias(g) for k, g in groups.items()], "_n", "_lo", "_hi")
    same_group = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(g)) for k, g in groups.items()],
                        F.lit(True))
    # One pass gives each value inside the bracket with its count, and the
    # count of all values below it under a null value.  Both are combined
    # map-side, so a value repeated across a large share of the group is one
    # row; ranks are then running totals of those counts.
    counted = (df.join(small(bounds), same_group).where(v <= F.col("_hi"))
               .groupBy(*keys, "_n", F.when(v >= F.col("_lo"), v).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
    ranked = counted.withColumn(
        "_last", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    first = F.col("_last") - F.col("_c") + 1

    def covers(k: Column) -> Column:
        return (first <= k) & (k <= F.col("_last"))

    medians = ranked.groupBy(*keys).agg(
        ((F.max(F.when(covers(k1), F.col("_v"))) + F.max(F.when(covers(k2), F.col("_v")))) / 2)
        .alias(name))

    s = stats.alias("s")
    m = medians.alias("m")
    return s.join(m, _null_safe_on(s, m, keys), "left").select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        *[F.col(f"s.{c}") for c in stats.columns if c not in keys and not c.startswith("_")],
        F.col(f"m.{name}").alias(name),
    )
