"""Approximate profiles for very large data: sketches instead of exact counts.

``hll_sketch_agg`` (HyperLogLog) and ``percentile_approx``
(mergeable quantile summaries) are partial aggregates: each task combines its
rows into a small sketch before the shuffle, so a hot key costs one sketch
per task, and no distinct set is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators.cohort import hits, side_hits
from cohortlens.operators.profiling import record_concepts
from cohortlens.operators.vocabulary import CriteriaLike
from cohortlens.plans.publishing import complete_runs, publish, published
from cohortlens.sources.cdm import Cdm

# Base-2 logarithm of the sketch's buckets: 16,384 keep every estimate well inside a 5% error bound, and counts
# of a few persons exact.
DISTINCT_BUCKETS = 14
# Accuracy of the quantile sketches: the rank error is at most 1/accuracy of
# the row count.
QUANTILE_ACCURACY = 10_000
# Base-2 logarithm of the persons that a cohort summary keeps: with 65,536 the standard error of an overlap or a
# difference is 0.4 % of the persons in either cohort, and cohorts up to that size are exact.
SUMMARY_SIZE = 16


def approx_concept_person_counts(cdm: Cdm, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimated distinct persons per (domain, standard concept) with records."""
    return (record_concepts(cdm).where(F.col("concept_id").isNotNull())
            .groupBy("domain_id", "concept_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", buckets)).cast("double").alias("approx_n_persons")))


def approx_cohort_size(cdm: Cdm, criteria: CriteriaLike, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimated size of a mapped or-search, without materialising the cohort."""
    crit = Criteria.of(criteria, "mapped", "or")
    return hits(cdm, crit).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", buckets)).cast("double").alias("approx_persons"))


def approx_age_quartiles(cdm: Cdm, as_of_year: int,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of age (as_of_year minus year of birth) over all persons."""
    age = (F.lit(as_of_year) - F.col("year_of_birth")).cast("double")
    q = cdm.table("person").agg(F.percentile_approx(age, [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"))


def approx_measurement_percentiles(cdm: Cdm, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per lab concept: exact value count and approximate 5th, 50th, 95th percentiles."""
    m = cdm.table("measurement").where(F.col("value_as_number").isNotNull())
    q = m.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value_as_number", [0.05, 0.5, 0.95], accuracy).alias("q"))
    return q.select("measurement_concept_id", "n_values", F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def add_cohort_summaries(cdm: Cdm, cohorts: dict[str, CriteriaLike], path: str) -> str:
    """Summarise who is in each named mapped or-cohort and store the summaries (theta sketches) under ``path``.

    The records are read once for all cohorts, and each task reduces them to one sketch per cohort.  Summaries of
    later records are added by calling this again with those records and the same ``path``.
    """
    names = list(cohorts)
    found = side_hits(cdm, [Criteria.of(cohorts[n], "mapped", "or") for n in names]).groupBy("_side").agg(
        F.theta_sketch_agg("person_id", SUMMARY_SIZE).alias("summary"))
    numbered = cdm.spark.createDataFrame(list(enumerate(names)), "_side int, cohort_name string")
    return publish(cdm.spark, path, {"summaries": numbered.join(found, "_side", "left").select("cohort_name", "summary")})


def approx_cohort_overlap(cdm: Cdm, path: str) -> DataFrame:
    """For each two cohorts summarised under ``path``, about how many persons are in both and in only one of them.

    Read from the stored summaries alone: neither records nor person ids are needed.
    """
    runs = complete_runs(cdm.spark, path)
    if not runs:
        raise FileNotFoundError(f"no cohort summaries at {path}")
    parts = [published(cdm.spark, run, "summaries") for run in runs]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    # An empty summary per name, so that a cohort of nobody can be compared too.
    nobody = F.theta_sketch_agg(F.lit(None).cast("bigint"), SUMMARY_SIZE)
    names = whole.groupBy("cohort_name").agg(F.theta_union_agg("summary", SUMMARY_SIZE).alias("merged"), nobody.alias("nobody"))
    names = names.select("cohort_name", F.coalesce("merged", "nobody").alias("s"))
    a, b = names.alias("a"), names.alias("b")

    def size(of: str) -> Column:
        return F.theta_sketch_estimate(F.expr(of)).cast("double")

    return a.join(b, F.col("a.cohort_name") < F.col("b.cohort_name")).select(
        F.col("a.cohort_name").alias("name_a"), F.col("b.cohort_name").alias("name_b"),
        size("theta_intersection(a.s, b.s)").alias("approx_both"),
        size("theta_difference(a.s, b.s)").alias("approx_a_only"), size("theta_difference(b.s, a.s)").alias("approx_b_only"))
