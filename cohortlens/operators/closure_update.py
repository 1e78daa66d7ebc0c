"""Keeping the ancestor pairs of the concept hierarchy current from one vocabulary release to the next.

A release changes few links.  Only pairs whose descendant lies at or below the lower
end of a changed link, and whose ancestor lies at or above the upper end of one, can
change; all others are kept as stored.  The affected pairs are worked out anew from
the links above each descendant, round by round, until nothing changes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.hierarchy import CLOSURE_DDL, DEFAULT_HIERARCHY_RELATIONSHIPS, HierarchyCycleError
from cohortlens.plans.publishing import publish, published
from cohortlens.runtime import lineage_dir
from cohortlens.sources.cdm import Cdm

ANCESTOR, DESCENDANT = "ancestor_concept_id", "descendant_concept_id"
LEAST, MOST = "min_levels_of_separation", "max_levels_of_separation"


def links_on(cdm: Cdm, day: datetime.date, relationships: tuple[str, ...] = DEFAULT_HIERARCHY_RELATIONSHIPS) -> DataFrame:
    """(child, parent) links in force on ``day``, both ends of their validity included."""
    in_force = (F.col("valid_start_date") <= F.lit(day)) & (F.lit(day) <= F.col("valid_end_date"))
    return (cdm.table("concept_relationship").where(F.col("relationship_id").isin(*relationships) & in_force)
            .select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent")).distinct())


def _reached(links: DataFrame, start: str, end: str, changed: DataFrame) -> DataFrame:
    """(node): the ``start`` ends of ``changed`` and all that ``links`` lead to from there, from ``end`` to ``start``."""
    found = new = changed.select(F.col(start).alias("node")).distinct().checkpoint()
    while not new.isEmpty():
        step = links.join(new, F.col(end) == F.col("node")).select(F.col(start).alias("node")).distinct()
        new = step.join(found, "node", "left_anti").checkpoint()
        found = found.union(new).checkpoint()
    return found


def changed_pairs(spark, pairs: DataFrame, before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``pairs`` of links ``before`` that links ``after`` can change: as they were, and as they are now.

    Raises :class:`HierarchyCycleError` if a changed link closes a cycle.
    """
    lineage_dir(spark)
    before, after = before.checkpoint(), after.checkpoint()
    changed = before.exceptAll(after).union(after.exceptAll(before)).checkpoint()
    every = before.union(after).distinct()
    below = _reached(every, "child", "parent", changed).withColumnRenamed("node", DESCENDANT)
    above = _reached(every, "parent", "child", changed).withColumnRenamed("node", ANCESTOR)
    affected = pairs.join(below, DESCENDANT, "left_semi").join(above, ANCESTOR, "left_semi").checkpoint()
    kept = (pairs.join(above, ANCESTOR, "left_semi").join(below, DESCENDANT, "left_anti")
            .select(ANCESTOR, F.col(DESCENDANT).alias("parent"), LEAST, MOST)).checkpoint()
    upwards = after.join(below.withColumnRenamed(DESCENDANT, "child"), "child", "left_semi").checkpoint()
    direct = upwards.join(above, F.col("parent") == F.col(ANCESTOR), "left_semi").select(
        F.col("parent").alias(ANCESTOR), F.col("child").alias(DESCENDANT), F.lit(1).alias(LEAST), F.lit(1).alias(MOST))
    now, known = spark.createDataFrame([], CLOSURE_DDL), None
    while True:
        over = kept.unionByName(now.withColumnRenamed(DESCENDANT, "parent"))
        longer = upwards.join(over, "parent").select(
            ANCESTOR, F.col("child").alias(DESCENDANT), (F.col(LEAST) + 1).alias(LEAST), (F.col(MOST) + 1).alias(MOST))
        now = direct.unionByName(longer).groupBy(ANCESTOR, DESCENDANT).agg(
            F.min(LEAST).alias(LEAST), F.max(MOST).alias(MOST)).checkpoint()
        # Pairs only come, fewest levels only fall and most levels only rise: equal sums are equal pairs.
        *sums, looped = now.agg(F.count("*"), F.sum(LEAST), F.sum(MOST), F.max(F.when(F.col(ANCESTOR) == F.col(DESCENDANT),
                                                                                      F.col(ANCESTOR)))).first()
        if looped is not None:
            raise HierarchyCycleError(f"the hierarchy links contain a cycle through concept {looped}")
        if sums == known:
            return affected, now
        known = sums


def store_closure(cdm: Cdm, day: datetime.date, path: str) -> str:
    """Store the ancestor pairs of the links in force on ``day``; from no links at all, every pair is new."""
    links = links_on(cdm, day)
    _, pairs = changed_pairs(cdm.spark, cdm.spark.createDataFrame([], CLOSURE_DDL), links.limit(0), links)
    return publish(cdm.spark, path, {"pairs": pairs})


def advance_closure(cdm: Cdm, stored: str, old_day: datetime.date, new_day: datetime.date, path: str) -> str:
    """Turn the pairs ``stored`` for ``old_day`` into those of ``new_day`` and store them, with what changed.

    Datasets: ``pairs``, and ``changes`` with each pair that differs and its levels on ``new_day``: 'added',
    'removed' (levels null) or 'levels'.
    """
    pairs = published(cdm.spark, stored, "pairs")
    affected, now = changed_pairs(cdm.spark, pairs, links_on(cdm, old_day), links_on(cdm, new_day))
    old = affected.select(ANCESTOR, DESCENDANT, F.struct(LEAST, MOST).alias("old"))
    new = now.select(ANCESTOR, DESCENDANT, F.struct(LEAST, MOST).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "levels"))
    changes = (old.join(new, [ANCESTOR, DESCENDANT], "full_outer").withColumn("change", change).where("change is not null")
               .select(ANCESTOR, DESCENDANT, "change", "new.*"))
    whole = pairs.join(affected.select(ANCESTOR, DESCENDANT), [ANCESTOR, DESCENDANT], "left_anti").unionByName(now)
    return publish(cdm.spark, path, {"pairs": whole, "changes": changes})
