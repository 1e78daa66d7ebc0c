"""Events in relation to each other: sequences, new cases, readmissions and drug signals.

Everything is reduced to one row per person and day (or person and concept)
before rows are compared, so a busy person brings no more rows to a task than
there are days in the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.functions.criteria import Criteria
from cohortlens.operators.cohort import cohort_index_date, side_hits
from cohortlens.operators.people import earliest_death
from cohortlens.operators.profiling import record_spans
from cohortlens.operators.studies import ingredient_exposures, joined_periods
from cohortlens.operators.vocabulary import CriteriaLike
from cohortlens.sources.cdm import Cdm


def find_patients_in_sequence(cdm: Cdm, first: CriteriaLike, second: CriteriaLike,
                              min_days: int = 1, max_days: int = 365) -> DataFrame:
    """Persons in whom a ``second`` event follows a ``first`` one within a set time.

    Both are mapped or-searches; their event days are the days on which
    matching records start (records without a time have none).  A pair is a
    first day and a second day ``min_days`` to ``max_days`` later.  Per person
    with a pair: the earliest first day that has one, the earliest second day
    paired with it, and the number of pairs.  The pairs are counted by a
    moving range over the person's days, not built.
    """
    if not 0 <= min_days <= max_days:
        raise ValueError("find_patients_in_sequence needs 0 <= min_days <= max_days")
    sides = [Criteria.of(c, "mapped", "or") for c in (first, second)]
    days = (side_hits(cdm, sides).where(F.col("start").isNotNull())
            .groupBy("person_id", F.to_date("start").alias("_day"))
            .agg(F.bool_or(F.col("_side") == 0).alias("_first"), F.bool_or(F.col("_side") == 1).alias("_second")))
    ahead = (Window.partitionBy("person_id").orderBy(F.unix_date("_day")).rangeBetween(min_days, max_days))
    followed = days.select(
        "person_id", "_day", "_first", F.count_if("_second").over(ahead).alias("_n"),
        F.min(F.when(F.col("_second"), F.col("_day"))).over(ahead).alias("_next"))
    return followed.where(F.col("_first") & (F.col("_n") > 0)).groupBy("person_id").agg(
        F.min("_day").alias("first_date"), F.min_by("_next", "_day").alias("second_date"),
        F.sum("_n").alias("n_pairs"))


def hospital_readmissions(cdm: Cdm, within_days: int = 30) -> DataFrame:
    """Hospital stays, and whether another stay began within ``within_days`` days.

    Inpatient visits of a person that share a day, directly or through others,
    form one stay.  A visit that ends before it starts, or has no end, covers
    its first day only; one without a start or a person is left out.
    ``readmitted`` is null for persons who died by the day of discharge.
    """
    inpatient = cdm.table("concept").where(
        is_valid() & (F.col("domain_id") == "Visit") & (F.col("concept_name") == "Inpatient Visit")
    ).select(F.col("concept_id").alias("visit_concept_id"))
    start, end = F.to_date("visit_start_datetime"), F.to_date("visit_end_datetime")
    visits = (cdm.table("visit_occurrence").where(start.isNotNull() & F.col("person_id").isNotNull())
              .join(cdm.small(inpatient), "visit_concept_id", "left_semi")
              .select("person_id", "visit_occurrence_id", start.alias("_start"),
                      F.when(end >= start, end).otherwise(start).alias("_end")))
    stays = joined_periods(visits, ["person_id"], 0, "admission_date").groupBy("person_id", "admission_date").agg(
        F.max("_end").alias("discharge_date"), F.countDistinct("visit_occurrence_id").alias("n_visits"))
    following = F.lead("admission_date").over(Window.partitionBy("person_id").orderBy("admission_date"))
    died = F.coalesce(F.col("death_date") <= F.col("discharge_date"), F.lit(False))
    soon = F.datediff("next_admission_date", "discharge_date") <= within_days
    return (stays.withColumn("next_admission_date", following)
            .join(earliest_death(cdm), "person_id", "left")
            .select("person_id", "admission_date", "discharge_date", "n_visits", "next_admission_date",
                    F.when(~died, F.coalesce(soon, F.lit(False))).alias("readmitted")))


def _january_first(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def incidence_rates(cdm: Cdm, criteria: CriteriaLike, washout_days: int = 365) -> DataFrame:
    """New cases per 1,000 person-years, by calendar year, gender and ten-year age group.

    A person's case day is the day of the first record that a mapped or-search
    finds; persons found without any time are left out.  Everyone in the person
    table is at risk from ``washout_days`` days after they are first seen until
    they are last seen, die or become a case, so conditions that were there
    before are not taken for new ones.  Each person gives one row per calendar
    year at risk, summed up where it is made.
    """
    people = cdm.table("person").select("person_id", "gender_concept_id", "year_of_birth").distinct()
    cases = cohort_index_date(cdm, criteria).select(
        "person_id", F.to_date("index_datetime").alias("_case"), F.lit(True).alias("_found"))
    risk = (people.join(record_spans(cdm).select("person_id", "first_seen", "last_seen"), "person_id")
            .join(earliest_death(cdm), "person_id", "left").join(cases, "person_id", "left")
            .where(F.col("_found").isNull() | F.col("_case").isNotNull())
            .withColumn("_from", F.date_add(F.to_date("first_seen"), washout_days))
            .withColumn("_to", F.least(F.to_date("last_seen"), "death_date", "_case"))
            .where(F.col("_from") <= F.col("_to")))
    yearly = risk.withColumn("year", F.explode(F.sequence(F.year("_from"), F.year("_to"))))
    begins = F.greatest("_from", _january_first(F.col("year")))
    ends = F.least("_to", F.date_sub(_january_first(F.col("year") + 1), 1))
    group = (F.floor((F.col("year") - F.col("year_of_birth")) / 10) * 10).cast("int")
    return yearly.groupBy("year", "gender_concept_id", group.alias("age_group")).agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum((F.datediff(ends, begins) + 1).cast("bigint")).alias("person_days"),
        F.count_if(F.col("_case").between(begins, ends)).alias("n_cases")).withColumn(
        "rate", F.lit(365250.0) * F.col("n_cases") / F.col("person_days"))


def drug_condition_signals(cdm: Cdm, window_days: int = 365) -> DataFrame:
    """For every ingredient and condition: persons in whom the condition began after, and before, the drug.

    A drug begins with a person's first exposure to the ingredient, a condition
    with the first record of its concept (0 is left out).  Only beginnings 1 to
    ``window_days`` days apart count.  If a drug causes a condition, more
    persons have it after than before; whatever merely goes together with the
    drug balances out.  Beginnings meet in stretches of ``window_days`` days,
    so those years apart are never paired.
    """
    if window_days < 1:
        raise ValueError("drug_condition_signals needs window_days of at least 1")

    def stretch(day: str) -> Column:
        return F.floor(F.unix_date(day) / window_days)

    drugs = ingredient_exposures(cdm).groupBy(
        "person_id", F.col("drug_concept_id").alias("ingredient_concept_id")).agg(
        F.min("_start").alias("_drug_day")).withColumn("_stretch", stretch("_drug_day"))
    onsets = (cdm.table("condition_occurrence")
              .where((F.col("condition_concept_id") != 0) & F.col("condition_start_datetime").isNotNull())
              .groupBy("person_id", "condition_concept_id")
              .agg(F.to_date(F.min("condition_start_datetime")).alias("_onset"))
              .withColumn("_stretch", F.explode(F.sequence(stretch("_onset") - 1, stretch("_onset") + 1))))
    apart = F.datediff("_onset", "_drug_day")
    met = drugs.join(onsets, ["person_id", "_stretch"]).where(F.abs(apart).between(1, window_days))
    counts = met.groupBy("ingredient_concept_id", "condition_concept_id").agg(
        F.count_if(apart > 0).alias("n_after"), F.count_if(apart < 0).alias("n_before"))
    return counts.withColumn("ratio", F.when(F.col("n_before") > 0, F.col("n_after") / F.col("n_before")))
