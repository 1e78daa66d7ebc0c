"""Ready-made runs of every operator over a folder of data-model tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet`` or ``<folder>/<table>``) and returns a lazy
DataFrame over the whole tables.  Searches use the demonstration cohort
definitions below; they name codes present in every vocabulary release the
library is tested with, so every run reaches records in several domains.
Runs that write (jobs, streams, the de-duplicated table) write under the
session's shared checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.criteria import Criteria, criteria_from_text
from cohortlens.operators import (approx, cleaning, closure_update as closures, cohort, events, hierarchy, people, person_index,
                                  profiling, quality, records, source_codes, studies, timeline, vocabulary)
from cohortlens.operators.person_index import CohortDefinition
from cohortlens.plans import jobs
from cohortlens.plans.publishing import published
from cohortlens.runtime import scratch_path
from cohortlens.sources.cdm import Cdm
from cohortlens.streaming import cohort as streams

# Demonstration criteria: (vocabulary, code) pairs.
# Inclusion: a condition code, a site lab code and a drug class.
INCLUDE = (("ICD10CM", "A00.8"), ("SiteLab", "LAB-00000"), ("ATC", "A01A"))
# Inclusion for the 'and' rule: a procedure code, a lab code and a drug class.
INCLUDE_ALL = (("ICD9Proc", "00.04"), ("SiteLab", "LAB-00002"), ("ATC", "A01"))
# Exclusion: an observation code and a drug class below the inclusion class.
EXCLUDE = (("ICD10CM", "A01.14"), ("ATC", "A01AA"))
# Direct search: recorded source codes of four domains.
DIRECT = (("ICD10CM", "A01.14"), ("ICD9Proc", "00.00"), ("SiteLab", "LAB-00001"),
          ("SiteDevice", "dev_00001"))
# Direct search, every code required.
DIRECT_ALL = (("SiteLab", "LAB-00000"), ("ICD9Proc", "00.04"))
# Criteria as typed, with an unknown code, a vocabulary in the wrong case and
# padding, to show which terms are dropped.
TYPED = (("ICD10CM", "A00.8"), ("ICD10CM", "Z99.999"), ("icd10cm", "A06.3"),
         (" ATC ", " A01A "), ("LOINC", "0000-0"))
# The same kind of criteria as two texts.
TYPED_TEXT = ("ICD10CM, ATC, SiteLab", "A00.8;A06.3, A01A, LAB-00000")
# Named cohorts for the overlap report (the last repeats the second).
OVERLAP = {
    "conditions": (("ICD10CM", "A00.8"), ("ICD10CM", "A06.3")),
    "drugs": (("ATC", "A01A"),),
    "labs": (("SiteLab", "LAB-00000"),),
    "drugs_again": (("ATC", "A01A"),),
}
# Treatments whose order of start is followed: two drug classes and one within the first.
TREATMENTS = {
    "A01A": (("ATC", "A01A"),),
    "A01AB": (("ATC", "A01AB"),),
    "A01B": (("ATC", "A01B"),),
}
# Events looked for one after the other: a lab test or condition, then a drug class.
EARLIER = (("SiteLab", "LAB-00000"), ("ICD10CM", "A00.8"))
LATER = (("ATC", "A01A"),)
AS_OF_YEAR = 2024

INCLUDE_OR = Criteria(INCLUDE, "mapped", "or")
INCLUDE_AND = Criteria(INCLUDE_ALL, "mapped", "and")
EXCLUDE_OR = Criteria(EXCLUDE, "mapped", "or")
DIRECT_OR = Criteria(DIRECT, "direct", "or")
DIRECT_AND = Criteria(DIRECT_ALL, "direct", "and")
# A library of cohorts that are decided together; the last names a code that no vocabulary has.
LIBRARY = (
    CohortDefinition("any of three", INCLUDE_OR),
    CohortDefinition("any of three, not excluded", INCLUDE_OR, EXCLUDE_OR),
    CohortDefinition("all of three, not excluded", INCLUDE_AND, EXCLUDE_OR),
    CohortDefinition("recorded codes, not excluded", DIRECT_OR, EXCLUDE_OR),
    CohortDefinition("all recorded codes", DIRECT_AND),
    CohortDefinition("unknown code", Criteria((("ICD10CM", "Z99.999"),))),
)
# Days that stand for two releases of the vocabulary.
OLD_RELEASE, NEW_RELEASE = datetime.date(2009, 1, 1), datetime.date(2020, 1, 1)
# Buckets of the tables that are laid out by person.
BUCKETS = 32


def _cdm(spark: SparkSession, folder: str) -> Cdm:
    return Cdm.from_parquet(spark, folder)


def _cohort(cdm: Cdm) -> DataFrame:
    return cohort.find_patients(cdm, INCLUDE_OR, EXCLUDE_OR)


# ----------------------------------------------------------------- vocabulary
def ontology(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.ontology(_cdm(spark, folder))


def ontology_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dictionary at a new place and read the stored copy."""
    path = scratch_path(spark, "ontology")
    vocabulary.ontology(_cdm(spark, folder), path)
    return vocabulary.ontology(_cdm(spark, folder), path)


def criteria_text_unpacking(spark: SparkSession, folder: str) -> DataFrame:
    """Criteria typed as two texts, mapped to concepts."""
    return vocabulary.map_criteria(_cdm(spark, folder), criteria_from_text(*TYPED_TEXT))


def ontology_summary(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.ontology_summary(_cdm(spark, folder))


def data_types(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.data_types(_cdm(spark, folder))


def map_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.map_criteria(_cdm(spark, folder), TYPED + INCLUDE)


def unmapped_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.unmapped_criteria(_cdm(spark, folder), TYPED + INCLUDE)


def expand_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.expand_synonyms(_cdm(spark, folder), INCLUDE + DIRECT)


def expand_descendants(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.expand_descendants(_cdm(spark, folder), INCLUDE + DIRECT)


def explore_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.explore_concepts(_cdm(spark, folder), INCLUDE + DIRECT)


def search_concepts_mapped(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.search_concepts_mapped(_cdm(spark, folder), INCLUDE + DIRECT)


def search_concepts_direct(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.search_concepts_direct(_cdm(spark, folder), INCLUDE + DIRECT)


def code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.code_collisions(_cdm(spark, folder))


# --------------------------------------------------------------------- cohort
def find_patients_or(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.find_patients(_cdm(spark, folder), INCLUDE_OR)


def find_patients_and(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.find_patients(_cdm(spark, folder), INCLUDE_AND)


def find_patients_direct(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.find_patients(_cdm(spark, folder), DIRECT_OR)


def find_patients_direct_and(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.find_patients(_cdm(spark, folder), DIRECT_AND)


def find_patients_exclude(spark: SparkSession, folder: str) -> DataFrame:
    return _cohort(_cdm(spark, folder))


def concept_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.concept_counts(_cdm(spark, folder), INCLUDE, "mapped")


def search_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.search_outcome(_cdm(spark, folder), INCLUDE_OR, EXCLUDE_OR)


def mapped_concepts_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.mapped_concepts_with_counts(_cdm(spark, folder), INCLUDE)


def cohort_size_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_size_by_domain(_cdm(spark, folder), INCLUDE)


def cohort_index_date(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_index_date(_cdm(spark, folder), INCLUDE)


def cohort_incidence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_incidence_by_year(_cdm(spark, folder), INCLUDE)


def cohort_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_follow_up(_cdm(spark, folder), INCLUDE)


def cohort_characterization(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return cohort.cohort_characterization(cdm, _cohort(cdm))


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_overlap(_cdm(spark, folder), OVERLAP)


def cohort_records_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return cohort.cohort_records_per_domain(cdm, _cohort(cdm))


def cohort_demographics_summary(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return people.summarize_demographics(people.demographics(cdm, _cohort(cdm), AS_OF_YEAR))


def cohort_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return people.demographic_breakdown(people.demographics(cdm, _cohort(cdm), AS_OF_YEAR))


def cohort_library(spark: SparkSession, folder: str) -> DataFrame:
    """Index who has which concept, then decide a library of cohorts from the index and publish it."""
    cdm, path = _cdm(spark, folder), scratch_path(spark, "cohort_library")
    person_index.add_to_person_index(cdm, f"{path}/index")
    run = person_index.publish_cohort_library(cdm, f"{path}/index", LIBRARY, f"{path}/library")
    return published(spark, run, "members")


# -------------------------------------------------------------------- studies
def cohort_baseline_features(spark: SparkSession, folder: str) -> DataFrame:
    return studies.cohort_baseline_features(_cdm(spark, folder), INCLUDE)


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    return studies.cohort_survival(_cdm(spark, folder), INCLUDE)


def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    return studies.matched_controls(_cdm(spark, folder), INCLUDE)


def drug_eras(spark: SparkSession, folder: str) -> DataFrame:
    return studies.drug_eras(_cdm(spark, folder), output_path=scratch_path(spark, "drug_eras"))


def treatment_pathways(spark: SparkSession, folder: str) -> DataFrame:
    return studies.treatment_pathways(_cdm(spark, folder), INCLUDE, TREATMENTS)


def find_patients_in_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return events.find_patients_in_sequence(_cdm(spark, folder), EARLIER, LATER)


def hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return events.hospital_readmissions(_cdm(spark, folder))


def incidence_rates(spark: SparkSession, folder: str) -> DataFrame:
    return events.incidence_rates(_cdm(spark, folder), INCLUDE)


def drug_condition_signals(spark: SparkSession, folder: str) -> DataFrame:
    return events.drug_condition_signals(_cdm(spark, folder))


# ----------------------------------------------------------------- extraction
def demographics(spark: SparkSession, folder: str) -> DataFrame:
    return people.demographics(_cdm(spark, folder), None, AS_OF_YEAR)


def summarize_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return people.summarize_demographics(people.demographics(_cdm(spark, folder), None, AS_OF_YEAR))


def demographic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return people.demographic_breakdown(people.demographics(_cdm(spark, folder), None, AS_OF_YEAR))


def clinical_data(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each decoded table of the demonstration cohort, whose persons are found once."""
    cdm = _cdm(spark, folder)
    path = scratch_path(spark, "persons")
    _cohort(cdm).write.parquet(path)
    return records.clinical_row_counts(cdm, spark.read.parquet(path))


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    return records.encounters(_cdm(spark, folder))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return records.observations(_cdm(spark, folder))


def conditions(spark: SparkSession, folder: str) -> DataFrame:
    return records.conditions(_cdm(spark, folder))


def procedures(spark: SparkSession, folder: str) -> DataFrame:
    return records.procedures(_cdm(spark, folder))


def medications(spark: SparkSession, folder: str) -> DataFrame:
    return records.medications(_cdm(spark, folder))


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return records.measurements(_cdm(spark, folder))


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return records.devices(_cdm(spark, folder))


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone's dated history, stored by person and read from there."""
    path = scratch_path(spark, "timeline")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    timeline.store_timelines(_cdm(spark, folder), table, path, BUCKETS)
    return timeline.stored_timelines(spark, table)


def death_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return people.death_dedup(_cdm(spark, folder))


def implausible_births(spark: SparkSession, folder: str) -> DataFrame:
    return people.implausible_births(_cdm(spark, folder), AS_OF_YEAR)


# ------------------------------------------------------------------ profiling
def concept_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.concept_prevalence(_cdm(spark, folder))


def source_concept_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.source_concept_prevalence(_cdm(spark, folder))


def concept_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.concept_hierarchy_rollup(_cdm(spark, folder))


def top_concepts_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_concepts_per_domain(_cdm(spark, folder), 10)


def person_record_span(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.person_record_span(_cdm(spark, folder))


def visits_by_type_year(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.visits_by_type_year(_cdm(spark, folder))


def measurement_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.measurement_value_stats(_cdm(spark, folder))


def drug_class_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.drug_class_users(_cdm(spark, folder))


def vocabulary_mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.vocabulary_mapping_coverage(_cdm(spark, folder))


def relationship_validity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.relationship_validity_profile(_cdm(spark, folder))


def concept_depth(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.concept_depth(_cdm(spark, folder))


def ancestor_closure_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.ancestor_closure_rebuild(_cdm(spark, folder))


def ancestor_closure_check(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.ancestor_closure_check(_cdm(spark, folder))


def closure_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ancestor pairs of one release, bring them to the next and list what changes."""
    cdm, path = _cdm(spark, folder), scratch_path(spark, "closure")
    stored = closures.store_closure(cdm, OLD_RELEASE, path)
    return published(spark, closures.advance_closure(cdm, stored, OLD_RELEASE, NEW_RELEASE, path), "changes")


# -------------------------------------------------------------------- approx
def approx_concept_person_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_concept_person_counts(_cdm(spark, folder))


def approx_cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cohort_size(_cdm(spark, folder), INCLUDE)


def approx_age_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_age_quartiles(_cdm(spark, folder), AS_OF_YEAR)


def approx_measurement_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_measurement_percentiles(_cdm(spark, folder))


def approx_cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the overlap cohorts, then compare them by their stored summaries."""
    cdm, path = _cdm(spark, folder), scratch_path(spark, "cohort_summaries")
    approx.add_cohort_summaries(cdm, OVERLAP, path)
    return approx.approx_cohort_overlap(cdm, path)


# ------------------------------------------------------------------- quality
def load_cdm(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_cdm(spark, folder)[1]


def clean_cdm(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_cdm(Cdm.from_parquet(spark, folder, as_delivered=True), scratch_path(spark, "clean"))


def recover_source_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return source_codes.recover_source_concepts(Cdm.from_parquet(spark, folder, as_delivered=True), scratch_path(spark, "recovered"))


def validate_cdm(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_cdm(_cdm(spark, folder))


def orphan_person_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_person_records(_cdm(spark, folder), scratch_path(spark, "quarantine"))


def records_after_death(spark: SparkSession, folder: str) -> DataFrame:
    return quality.records_after_death(_cdm(spark, folder))


def visit_date_inversions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.visit_date_inversions(_cdm(spark, folder))


def duplicate_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_record_ids(_cdm(spark, folder))


def condition_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.condition_dedup(_cdm(spark, folder), scratch_path(spark, "condition_dedup"))


def unmapped_source_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_source_values(_cdm(spark, folder))


def invalid_concept_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_concept_references(_cdm(spark, folder))


def cross_domain_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cross_domain_records(_cdm(spark, folder))


def dangling_visit_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dangling_visit_references(_cdm(spark, folder))


# ---------------------------------------------------------------------- jobs
def cohort_search_job(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return jobs.cohort_search_job(
        cdm, scratch_path(spark, "searches"),
        INCLUDE_OR.vocabularies_text, INCLUDE_OR.codes_text, "mapped", "or",
        EXCLUDE_OR.vocabularies_text, EXCLUDE_OR.codes_text, "mapped", "or",
        name="demonstration")[1]


def cohort_search_job_direct(spark: SparkSession, folder: str) -> DataFrame:
    """A saved search by recorded source codes, less a mapped exclusion."""
    return jobs.cohort_search_job(
        _cdm(spark, folder), scratch_path(spark, "searches"),
        DIRECT_OR.vocabularies_text, DIRECT_OR.codes_text, "direct", "or",
        EXCLUDE_OR.vocabularies_text, EXCLUDE_OR.codes_text, "mapped", "or")[1]


def cohort_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    return jobs.cohort_extract_job(cdm, _cohort(cdm), scratch_path(spark, "extract"), AS_OF_YEAR)


# ----------------------------------------------------------------- streaming
def streaming_cohort_membership(spark: SparkSession, folder: str) -> DataFrame:
    cdm = _cdm(spark, folder)
    out = scratch_path(spark, "membership")
    streams.cohort_membership_stream(cdm, folder, INCLUDE, f"{out}/persons", f"{out}/checkpoint")
    return streams.cohort_members(spark, f"{out}/persons")


def streaming_cohort_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Persons who entered the demonstration cohort as records arrived, and did not leave it."""
    out = scratch_path(spark, "cohort_changes")
    streams.cohort_changes_stream(_cdm(spark, folder), folder, INCLUDE_OR, EXCLUDE_OR, f"{out}/changes", f"{out}/checkpoint")
    return streams.current_cohort(spark, f"{out}/changes")


def streaming_concept_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "lab_counts")
    streams.concept_counts_stream(spark, folder, f"{out}/counts", f"{out}/checkpoint")
    return streams.current_concept_counts(spark, f"{out}/counts")


def streaming_first_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "first_diagnosis")
    streams.first_diagnosis_stream(spark, folder, f"{out}/updates", f"{out}/checkpoint")
    return streams.current_first_diagnosis(spark, f"{out}/updates")
