"""End-to-end jobs that write their results: search, extraction, loading.

Jobs never delete or overwrite: a search writes a new result folder, an
extraction writes each dataset once and, when rerun after a stop, writes
only the datasets that have no committed output yet.
"""

from __future__ import annotations

import datetime
import json
import warnings

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators import cohort, people, records, vocabulary
from cohortlens.plans.publishing import complete, is_complete
from cohortlens.runtime import committed_runs, new_run_path, path_exists
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm

TSV = {"sep": "\t", "header": "true"}


def load_cdm(spark: SparkSession, location: str, register: bool = True) -> tuple[Cdm, DataFrame]:
    """Load the required tables from a folder, report them and register them as views."""
    cdm = Cdm.from_parquet(spark, location, infer_schema=True)
    report = cdm.load_report(warn=True)
    if register:
        cdm.register_views()
    return cdm, report


def load_cdm_from_database(spark: SparkSession, url: str, schema: str | None = None,
                           properties: dict[str, str] | None = None, num_partitions: int = 8,
                           register: bool = True) -> tuple[Cdm, DataFrame]:
    """Load the required tables over JDBC, with the same report as :func:`load_cdm`."""
    cdm = Cdm.from_jdbc(spark, url, schema, properties, num_partitions)
    report = cdm.load_report(warn=True)
    if register:
        cdm.register_views()
    return cdm, report


# ------------------------------------------------------------------- search
def _result_folder(spark: SparkSession, out_dir: str, name: str | None) -> str:
    base = out_dir.rstrip("/")
    if name and not path_exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d_%H%M%S_%f")
    return f"{base}/{stamp}"


def searched_concepts(cdm: Cdm, criteria: Criteria) -> DataFrame:
    """The concepts a search looks for, with their dictionary attributes."""
    if criteria.strategy == "mapped":
        concepts = vocabulary.search_concept_rows(cdm, criteria).select("concept_id").distinct()
    else:
        concepts = vocabulary.search_concepts_direct(cdm, criteria).select("concept_id").distinct()
    return concepts.join(cdm.small(vocabulary.ontology(cdm)), "concept_id").select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id", "concept_class_id",
        "concept_code")


def _with_person_counts(concepts: DataFrame, hits: DataFrame) -> DataFrame:
    """``concepts`` with pt_count: distinct persons among ``hits`` per matched concept."""
    counts = hits.groupBy(F.col("matched_concept_id").alias("concept_id")).agg(
        F.countDistinct("person_id").alias("pt_count"))
    return concepts.join(counts, "concept_id", "left")


def searched_concepts_with_counts(cdm: Cdm, criteria: Criteria) -> DataFrame:
    """The concepts a search looked for, with attributes and persons found with each.

    Mapped searches count records by their standard concept, direct searches
    by their recorded source concept, each in the table of the concept's
    domain, whatever the rule; pt_count is null when none is found.
    """
    as_any = Criteria(criteria.pairs, criteria.strategy, "or")
    return _with_person_counts(searched_concepts(cdm, criteria),
                               cohort.side_hits(cdm, [as_any]))


def cohort_search_job(cdm: Cdm, out_dir: str, vocabularies_in: str, codes_in: str,
                      strategy_in: str = "mapped", rule_in: str = "or",
                      vocabularies_out: str | None = None, codes_out: str | None = None,
                      strategy_out: str | None = None, rule_out: str | None = None,
                      name: str | None = None) -> tuple[str, DataFrame]:
    """Run a whole cohort search and save its artefacts in a new result folder.

    Written: ``query.json`` (strategy, vocabularies, codes, rule per side),
    ``inclusion_criteria_mapped`` / ``exclusion_criteria_mapped`` and
    ``inclusion_concepts`` / ``exclusion_concepts`` (tab-separated with a
    header), ``outcome`` and ``patient_list``, and last a manifest: a folder
    without one was left by a stopped job.  Exclusion is used only when
    all four of its arguments are given.  Arguments are checked before any
    data is read.  Returns the folder and the persons (read back from the
    saved patient list).
    """
    spark = cdm.spark
    include = Criteria.from_text(vocabularies_in, codes_in, strategy_in, rule_in)
    use_exclusion = None not in (vocabularies_out, codes_out, strategy_out, rule_out)
    exclude = (Criteria.from_text(vocabularies_out, codes_out, strategy_out, rule_out)
               if use_exclusion else None)
    folder = _result_folder(spark, out_dir, name)

    query = {"inclusion": {"strategy": include.strategy, "vocabularies": vocabularies_in,
                           "codes": codes_in, "rule": include.rule}}
    if exclude is not None:
        query["exclusion"] = {"strategy": exclude.strategy, "vocabularies": vocabularies_out,
                              "codes": codes_out, "rule": exclude.rule}
    spark.createDataFrame([(json.dumps(query),)], "query string").coalesce(1).write.mode(
        "errorifexists").text(f"{folder}/query.json")

    # One pass over the records serves everything below: the sides as given
    # decide membership, and each side taken as an 'or' search gives the
    # persons per searched concept.  The hits (the matching records only)
    # are kept, and recomputed from the records if a block is lost.
    sides = [include] + ([exclude] if exclude is not None else [])
    as_any = [Criteria(c.pairs, c.strategy, "or") for c in sides]
    hits = cohort.side_hits(cdm, sides + as_any).persist(
        StorageLevel.MEMORY_AND_DISK)
    members = cohort.membership_of(cdm, hits, sides)
    try:
        for i, (side, crit) in enumerate(zip(["inclusion", "exclusion"], sides)):
            vocabulary.map_criteria(cdm, crit).write.options(**TSV).mode("errorifexists").csv(
                f"{folder}/{side}_criteria_mapped")
            found = hits.where(F.col("_side") == len(sides) + i)
            _with_person_counts(searched_concepts(cdm, crit), found).write.options(
                **TSV).mode("errorifexists").csv(f"{folder}/{side}_concepts")
        a = F.col("met_0").cast("bigint")
        b = F.col("met_1").cast("bigint") if exclude is not None else F.lit(0).cast("bigint")
        outcome = members.agg(F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias("included"),
                              F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("excluded"),
                              F.coalesce(F.sum(a * b), F.lit(0)).cast("bigint").alias("overlap"))
        outcome = outcome.withColumn("final", F.col("included") - F.col("overlap"))
        outcome.write.options(**TSV).mode("errorifexists").csv(f"{folder}/outcome")
        final = members.where((a == 1) & (b == 0)).select("person_id")
        final.write.options(**TSV).mode("errorifexists").csv(f"{folder}/patient_list")
    finally:
        hits.unpersist()
    saved = spark.read.options(**TSV).schema("person_id bigint").csv(f"{folder}/patient_list")
    complete(spark, folder, {"outcome": 1, "patient_list": saved.count()})
    return folder, saved


def saved_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The persons of a finished search; FileNotFoundError for a folder that a stopped job left."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished search")
    return spark.read.options(**TSV).schema("person_id bigint").csv(f"{folder.rstrip('/')}/patient_list")


# --------------------------------------------------------------- extraction
EXTRACT_DATASETS = ["demographics", "encounters", "observations", "conditions", "procedures",
                    "medications", "measurements", "devices"]


def cohort_extract_job(cdm: Cdm, persons: DataFrame | list[int] | None, out_dir: str,
                       as_of_year: int | None = None) -> DataFrame:
    """Write demographics, visits and the six decoded record tables for a cohort.

    The cohort is frozen first (written under ``persons``) so that every
    dataset, including those written by a later rerun, uses the same persons.
    A folder serves one cohort and one ``as_of_year``: a rerun with others
    raises ValueError and writes nothing.
    Each dataset is written once into a run folder under
    ``<out_dir>/<dataset>``; a rerun skips datasets with a committed run and
    writes the missing ones.  Returns (dataset, n_rows) of the written data.
    """
    spark = cdm.spark
    base = out_dir.rstrip("/")
    cohort_runs = committed_runs(spark, f"{base}/persons")
    asked = records.persons_frame(cdm, persons)
    if asked is None:
        asked = cdm.table("person").select("person_id").distinct()
    asked = asked.withColumn("as_of_year", F.lit(as_of_year).cast("int"))
    if not cohort_runs:
        asked.write.mode("errorifexists").parquet(new_run_path(f"{base}/persons"))
        cohort_runs = committed_runs(spark, f"{base}/persons")
    else:
        stored = spark.read.parquet(cohort_runs[0])
        unmatched = stored.union(asked).groupBy("person_id", "as_of_year").count().where("count != 2")
        if not unmatched.isEmpty():
            raise ValueError(f"{base} holds the extraction of another cohort or year")
    frozen = spark.read.parquet(cohort_runs[0]).select("person_id")

    builders = {
        "demographics": lambda: people.demographics(cdm, frozen, as_of_year),
        "encounters": lambda: records.encounters(cdm, frozen),
        **{name: (lambda fn=fn: fn(cdm, frozen)) for name, fn in records.EXTRACTORS.items()},
    }
    counts = []
    for name in EXTRACT_DATASETS:
        target = f"{base}/{name}"
        runs = committed_runs(spark, target)
        if not runs:
            builders[name]().write.mode("errorifexists").parquet(new_run_path(target))
            runs = committed_runs(spark, target)
        written = spark.read.parquet(runs[0])
        counts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def extracted(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """Read a dataset written by :func:`cohort_extract_job`."""
    runs = committed_runs(spark, f"{out_dir.rstrip('/')}/{dataset}")
    if not runs:
        warnings.warn(f"{dataset} has not been written under {out_dir}", stacklevel=2)
        raise FileNotFoundError(dataset)
    return spark.read.parquet(runs[0])
