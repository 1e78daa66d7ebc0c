"""Tables laid out by person, and the dated history of each person.

Extracting a large cohort from tables in order of arrival moves all their records to
the cohort's persons.  Bucketed by person once, they stay where they are: only the
cohort's ids move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.functions.columns import record_date
from cohortlens.operators.people import earliest_death
from cohortlens.operators.records import PersonsLike, persons_frame, restrict
from cohortlens.operators.vocabulary import ontology
from cohortlens.schema import DOMAINS, TABLE_COLUMNS
from cohortlens.sources.cdm import Cdm


def save_by_person(df: DataFrame, table: str, path: str, buckets: int, *order: str) -> None:
    """Save ``df`` as the catalog table ``table`` at ``path``, in buckets of persons sorted by person and ``order``."""
    (df.repartition(buckets, "person_id").write.bucketBy(buckets, "person_id").sortBy("person_id", *order)
     .option("path", path).mode("errorifexists").saveAsTable(table))


def lay_out_by_person(cdm: Cdm, database: str, path: str, buckets: int) -> Cdm:
    """Save all tables of ``cdm`` in the catalog ``database``, those with persons bucketed, and return them from there.

    Choose ``buckets`` so that one of the largest table fits a task, and at least the shuffle partitions of the jobs
    that read it: Spark moves the records again for more parallel joins than there are buckets.
    """
    cdm.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in cdm.present:
        table, place = f"{database}.{name}", f"{path.rstrip('/')}/{name}"
        if "person_id" in dict(TABLE_COLUMNS[name]):
            save_by_person(cdm.table(name), table, place, buckets)
        else:
            cdm.table(name).write.option("path", place).mode("errorifexists").saveAsTable(table)
    return Cdm.from_catalog(cdm.spark, database)


def timeline(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    """Everything recorded about each person in one dated order, copies counted once.

    Columns: person_id, position (from 1), event_date, domain_id, record_id, concept_id, concept_name.  Records of
    the six domains, visits ('Visit') and the earliest day of death ('Death', without record and concept).  A
    person's days are numbered by the events before them and the events within each day, so that a person with a
    large share of all records is sorted day by day, not at once.
    """
    parts = [cdm.table(d.table).select("person_id", record_date(d.start_column, d.date_fallback).alias("event_date"),
                                       F.lit(d.name).alias("domain_id"), F.col(d.record_id).alias("record_id"),
                                       F.col(d.concept_column).alias("concept_id")) for d in DOMAINS]
    parts.append(cdm.table("visit_occurrence").select(
        "person_id", F.to_date("visit_start_datetime").alias("event_date"), F.lit("Visit").alias("domain_id"),
        F.col("visit_occurrence_id").alias("record_id"), F.col("visit_concept_id").alias("concept_id")))
    missing = F.lit(None).cast("bigint")
    parts.append(earliest_death(cdm).select("person_id", F.col("death_date").alias("event_date"), F.lit("Death").alias(
        "domain_id"), missing.alias("record_id"), missing.alias("concept_id")))
    events = restrict(reduce(DataFrame.unionByName, parts), persons_frame(cdm, persons)).distinct()

    days = events.groupBy("person_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("person_id").orderBy("event_date").rowsBetween(W.unboundedPreceding, -1)
    days = days.select(F.col("person_id").alias("of"), F.col("event_date").alias("day"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = W.partitionBy("person_id", "event_date").orderBy("domain_id", "record_id", "concept_id")
    placed = events.withColumn("nth", F.row_number().over(within)).join(
        days, F.col("person_id").eqNullSafe(F.col("of")) & F.col("event_date").eqNullSafe(F.col("day")))
    names = ontology(cdm).where("concept_id <> 0").select("concept_id", "concept_name")
    return placed.join(cdm.small(names), "concept_id", "left").select(
        "person_id", (F.col("before") + F.col("nth")).cast("int").alias("position"), "event_date", "domain_id", "record_id",
        "concept_id", "concept_name")


def store_timelines(cdm: Cdm, table: str, path: str, buckets: int) -> None:
    """Store the history of every person, arranged by person, as the catalog table ``table``."""
    save_by_person(timeline(cdm), table, path, buckets, "position")


def stored_timelines(spark: SparkSession, table: str, persons: DataFrame | None = None) -> DataFrame:
    """The stored histories of ``persons`` (person_id), or of everyone.  The histories are not moved."""
    return restrict(spark.table(table), None if persons is None else persons.select("person_id").distinct())
