"""Retired concepts followed to the concepts that replace them today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.runtime import lineage_dir
from cohortlens.sources.cdm import Cdm

REPLACED_BY = ("Concept replaced by", "Maps to")


def retired_concept_successors(cdm: Cdm) -> DataFrame:
    """(retired_concept_id, concept_id, outcome, n_links): where the replacements of each retired concept lead.

    A retired concept has one row, 'replaced', for each current concept that valid
    replacement relationships lead to, on through other retired concepts, with the
    fewest relationships on the way.  One that reaches none has a single row: 'cycle'
    if its replacements lead back to a concept on their way, 'none' if they just end.

    Ways are doubled in length each turn (pointer jumping), so a chain of a thousand
    replacements takes ten turns, each a join of tables bounded by the vocabulary.
    """
    lineage_dir(cdm.spark)
    concepts = cdm.table("concept").select("concept_id", (~is_valid()).alias("retired"))
    retired = concepts.where("retired").select(F.col("concept_id").alias("start")).distinct()
    links = (cdm.table("concept_relationship").where(is_valid() & F.col("relationship_id").isin(*REPLACED_BY))
             .select(F.col("concept_id_1").alias("start"), F.col("concept_id_2").alias("at")).where("start <> at").distinct())
    ways = (links.join(retired, "start", "left_semi")
            .join(concepts.select(F.col("concept_id").alias("at"), F.col("retired").alias("goes_on")), "at")
            .select("start", "at", "goes_on", F.lit(1).alias("n_links"))).checkpoint()
    known = None
    while known != (known := tuple(ways.agg(F.count("*"), F.sum("n_links")).first())):
        first = ways.where("goes_on").select("start", F.col("at").alias("via"), F.col("n_links").alias("before"))
        second = ways.select(F.col("start").alias("via"), "at", "goes_on", F.col("n_links").alias("after"))
        longer = first.join(second, "via").select("start", "at", "goes_on", (F.col("before") + F.col("after")).alias("n_links"))
        ways = ways.unionByName(longer).groupBy("start", "at", "goes_on").agg(F.min("n_links").alias("n_links")).checkpoint()
    replaced = ways.where("not goes_on")
    # A concept that leads back to itself is on a cycle, and so is every way that passes it.
    loops = ways.where("start = at").select("at").distinct()
    cyclic = ways.join(loops, "at", "left_semi").select("start").distinct().withColumn("outcome", F.lit("cycle"))
    open_ends = (retired.join(replaced, "start", "left_anti").join(cyclic, "start", "left")
                 .select("start", F.lit(None).cast("bigint").alias("at"), F.coalesce("outcome", F.lit("none")).alias("outcome"),
                         F.lit(None).cast("int").alias("n_links")))
    return replaced.select("start", "at", F.lit("replaced").alias("outcome"), F.col("n_links").cast("int")).unionByName(
        open_ends).withColumnsRenamed({"start": "retired_concept_id", "at": "concept_id"})
