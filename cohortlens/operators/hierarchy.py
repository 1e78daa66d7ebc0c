"""Rebuilding and checking the stored ancestor closure of the concept hierarchy.

The closure is rebuilt by path length: level k holds the distinct
(ancestor, descendant) pairs joined by a path of exactly k edges, and level
k + 1 is level k joined to the edges on its ancestor end.  Each level is a
distributed join plus a distinct, checkpointed to the shared checkpoint folder
so that neither the lineage nor the plan grows with the depth of the
hierarchy.  Fewest and most edges per pair are the least and greatest level at
which the pair appears.  A pair (x, x) at level k >= 1 is a cycle, and the job
stops with an error naming a concept on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.runtime import lineage_dir
from cohortlens.sources.cdm import Cdm

DEFAULT_HIERARCHY_RELATIONSHIPS = ("Is a", "RxNorm - ATC")

CLOSURE_DDL = ("ancestor_concept_id bigint, descendant_concept_id bigint, "
               "min_levels_of_separation int, max_levels_of_separation int")


class HierarchyCycleError(ValueError):
    """The hierarchy edges contain a cycle, so no closure exists."""


def hierarchy_edges(cdm: Cdm, relationships: tuple[str, ...] = DEFAULT_HIERARCHY_RELATIONSHIPS
                    ) -> DataFrame:
    """Distinct (child, parent) edges between valid standard or classification concepts."""
    nodes = (cdm.table("concept")
             .where(is_valid() & F.col("standard_concept").isin("S", "C"))
             .select("concept_id"))
    rel = (cdm.table("concept_relationship")
           .where(is_valid() & F.col("relationship_id").isin(*relationships))
           .select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent")))
    small_nodes = cdm.small(nodes)
    return (rel.join(small_nodes.withColumnRenamed("concept_id", "child"), "child", "left_semi")
            .join(small_nodes.withColumnRenamed("concept_id", "parent"), "parent", "left_semi")
            .distinct())


def ancestor_closure_rebuild(cdm: Cdm,
                             relationships: tuple[str, ...] = DEFAULT_HIERARCHY_RELATIONSHIPS,
                             max_depth: int | None = None) -> DataFrame:
    """The closure of the hierarchy edges with fewest and most edges per pair.

    Self rows at level 0 are added for every concept at an end of an edge.
    ``max_depth`` bounds the number of levels (default: the number of edge
    ends, which no acyclic path can exceed).
    """
    spark = cdm.spark
    lineage_dir(spark)
    edges = hierarchy_edges(cdm, relationships).checkpoint()
    n_edges = edges.count()
    if n_edges == 0:
        return spark.createDataFrame([], CLOSURE_DDL)
    limit = max_depth if max_depth is not None else 2 * n_edges + 1
    # Level 1: descendant = child, ancestor = parent.
    level = edges.select(F.col("parent").alias("ancestor_concept_id"),
                         F.col("child").alias("descendant_concept_id"))
    step_edges = edges.select(F.col("child").alias("ancestor_concept_id"),
                              F.col("parent").alias("_up"))
    levels: list[DataFrame] = []
    k = 1
    while True:
        level = level.checkpoint()
        cyc = level.where(F.col("ancestor_concept_id") == F.col("descendant_concept_id")).limit(1)
        found = cyc.collect()
        if found:
            raise HierarchyCycleError(
                f"the hierarchy edges contain a cycle through concept {found[0][0]} "
                f"(a path of {k} edges leads from it back to itself)")
        if level.isEmpty():
            break
        levels.append(level.withColumn("_level", F.lit(k)))
        if k >= limit:
            raise HierarchyCycleError(f"no end after {limit} levels; the edges must contain a cycle")
        level = (level.join(step_edges, "ancestor_concept_id")
                 .select(F.col("_up").alias("ancestor_concept_id"), "descendant_concept_id")
                 .distinct())
        k += 1
    paths = reduce(lambda a, b: a.unionByName(b), levels)
    closure = paths.groupBy("ancestor_concept_id", "descendant_concept_id").agg(
        F.min("_level").cast("int").alias("min_levels_of_separation"),
        F.max("_level").cast("int").alias("max_levels_of_separation"))
    ends = (edges.select(F.col("child").alias("c"))
            .unionByName(edges.select(F.col("parent").alias("c"))).distinct())
    selfs = ends.select(F.col("c").alias("ancestor_concept_id"), F.col("c").alias("descendant_concept_id"),
                        F.lit(0).alias("min_levels_of_separation"),
                        F.lit(0).alias("max_levels_of_separation"))
    return closure.unionByName(selfs)


def ancestor_closure_check(cdm: Cdm, rebuilt: DataFrame | None = None) -> DataFrame:
    """Pairs where the stored closure and the rebuilt one differ.

    status 'missing' (rebuilt, not stored), 'extra' (stored, not rebuilt) or
    'levels' (both, other min or max).  A pair stored twice is compared by its
    smallest min and largest max.
    """
    rebuilt = rebuilt if rebuilt is not None else ancestor_closure_rebuild(cdm)
    stored = cdm.table("concept_ancestor").groupBy("ancestor_concept_id", "descendant_concept_id").agg(
        F.min("min_levels_of_separation").alias("stored_min"),
        F.max("max_levels_of_separation").alias("stored_max")).withColumn("_s", F.lit(True))
    built = rebuilt.select("ancestor_concept_id", "descendant_concept_id",
                           F.col("min_levels_of_separation").alias("rebuilt_min"),
                           F.col("max_levels_of_separation").alias("rebuilt_max")).withColumn(
        "_r", F.lit(True))
    both = stored.join(built, ["ancestor_concept_id", "descendant_concept_id"], "full_outer")
    status = (F.when(F.col("_s").isNull(), F.lit("missing"))
              .when(F.col("_r").isNull(), F.lit("extra"))
              .when(~F.col("stored_min").eqNullSafe(F.col("rebuilt_min"))
                    | ~F.col("stored_max").eqNullSafe(F.col("rebuilt_max")), F.lit("levels")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("ancestor_concept_id", "descendant_concept_id", "status",
                    F.col("stored_min").cast("int"), F.col("stored_max").cast("int"),
                    F.col("rebuilt_min").cast("int"), F.col("rebuilt_max").cast("int")))
