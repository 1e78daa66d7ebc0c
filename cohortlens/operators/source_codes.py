"""Records that carry their code only as text, given back the concepts it stands for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_code(code: Column) -> Column:
    """A code without dots and surrounding white space, a-z as A-Z; null if nothing is left."""
    bare = F.regexp_replace(F.translate(code, ".", ""), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    return F.nullif(F.translate(bare, LOWER, UPPER), F.lit(""))


def source_code_index(cdm: Cdm) -> DataFrame:
    """What each plain code stands for in each domain: one row per (domain_id, _code).

    ``n_candidates`` source concepts have it; ``source_concept_id`` is the only
    one, or null, and ``concept_id`` the only valid standard concept that this
    one maps to, or null.
    """
    concept, only = cdm.table("concept").where(is_valid()), F.col("_n") == 1
    standard = concept.where(F.col("standard_concept") == "S").select(F.col("concept_id").alias("concept_id_2"))
    maps_to = (cdm.table("concept_relationship").where(is_valid() & (F.col("relationship_id") == "Maps to"))
               .join(cdm.small(standard), "concept_id_2", "left_semi")
               .groupBy(F.col("concept_id_1").alias("source_concept_id"))
               .agg(F.countDistinct("concept_id_2").alias("_n"), F.min("concept_id_2").alias("concept_id"))
               .where(only).drop("_n"))
    codes = (concept.where(F.col("standard_concept").isNull() & F.col("domain_id").isin([d.name for d in DOMAINS]))
             .select("domain_id", plain_code(F.col("concept_code")).alias("_code"), "concept_id")
             .where(F.col("_code").isNotNull()).groupBy("domain_id", "_code")
             .agg(F.countDistinct("concept_id").alias("n_candidates"), F.min("concept_id").alias("_least")))
    found = codes.select("domain_id", "_code", "n_candidates",
                         F.when(F.col("n_candidates") == 1, F.col("_least")).alias("source_concept_id"))
    return found.join(cdm.small(maps_to), "source_concept_id", "left").select(
        "domain_id", "_code", "n_candidates", "source_concept_id", "concept_id")


def recover_source_concepts(cdm: Cdm, path: str) -> DataFrame:
    """Write the six record tables under ``path`` with the source concepts that their recorded codes stand for.

    Rows without a source concept (null or 0) whose recorded code, without
    regard to dots, surrounding white space and case, belongs to exactly one
    source concept of the table's domain get that concept, and its standard
    concept where they had none.  All other rows and values stay as they are.
    ``<path>/<table>`` must not exist yet.

    Returns one row per domain and recorded text of such rows: how many rows
    have it, how many source concepts it may stand for, and what was found.
    """
    path = path.rstrip("/")
    source_code_index(cdm).write.parquet(f"{path}/codes")
    index = cdm.spark.read.parquet(f"{path}/codes")
    considered = []
    for dom in DOMAINS:
        table, source, standard = cdm.table(dom.table), F.col(dom.source_concept_column), F.col(dom.concept_column)
        text = F.col(dom.source_value_column)
        lacks = F.coalesce(source, F.lit(0)) == 0
        found = index.where(F.col("domain_id") == dom.name).where(F.col("source_concept_id").isNotNull()).select(
            "_code", F.col("source_concept_id").alias("_source"), F.col("concept_id").alias("_standard"))
        filled = {
            dom.source_concept_column: F.coalesce("_source", source),
            dom.concept_column: F.when(F.coalesce(standard, F.lit(0)) == 0, F.coalesce("_standard", standard))
            .otherwise(standard)}
        (table.withColumn("_code", F.when(lacks, plain_code(text))).join(cdm.small(found), "_code", "left")
         .select(*[filled.get(c.lower(), F.col(f"`{c}`")).alias(c) for c in table.columns]).write.parquet(f"{path}/{dom.table}"))
        considered.append(table.where(lacks & text.isNotNull()).groupBy(text.alias("source_value")).agg(
            F.count(F.lit(1)).alias("n_records")).withColumn("domain_id", F.lit(dom.name)))
    values = reduce(lambda a, b: a.unionByName(b), considered).withColumn("_code", plain_code(F.col("source_value")))
    return values.join(cdm.small(index), ["domain_id", "_code"], "left").select(
        "domain_id", "source_value", "n_records", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        "source_concept_id", "concept_id")
