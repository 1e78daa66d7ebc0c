"""Study designs over a cohort: baseline history, survival, controls, treatment order.

All but the drug eras start from the cohort's index days
(:func:`index_days`), which are written once to the shared checkpoint folder;
their persons, broadcast when counted small, cut the record tables down
before anything is aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid, record_date
from cohortlens.operators.cohort import cohort_index_date, find_patients
from cohortlens.operators.people import earliest_death
from cohortlens.operators.profiling import record_spans
from cohortlens.operators.records import persons_frame
from cohortlens.operators.vocabulary import CriteriaLike, search_concept_rows
from cohortlens.runtime import lineage_dir, new_run_path
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import PERSON_ID_BYTES, Cdm

# Broadcast size of a person id with a date, and of a pair of concept ids.
PERSON_DAY_BYTES = 32
CONCEPT_PAIR_BYTES = 32
# Parts a group of persons is numbered in (see _numbered).
NUMBERING_SLICES = 1024


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def index_days(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """(person_id, index_day) of a mapped or-search: the day of the first matching record.

    Persons whose matching records all lack a time are left out.
    """
    lineage_dir(cdm.spark)
    first = cohort_index_date(cdm, criteria).where(F.col("index_datetime").isNotNull())
    return first.select("person_id", F.to_date("index_datetime").alias("index_day")).checkpoint()


def cohort_baseline_features(cdm: Cdm, criteria: CriteriaLike, lookback_days: int = 365) -> DataFrame:
    """What each cohort person had on record in the days before their index day.

    One row per person, table domain and standard concept (other than 0) with
    a record dated 1 to ``lookback_days`` days before the index day: its
    distinct record ids, and the days from the latest of them to the index
    day.  Records of the index day itself never count, so nothing that
    defines the cohort leaks into its history.
    """
    records = _union_all([
        cdm.table(dom.table).where(F.col(dom.concept_column) != 0).select(
            "person_id", F.lit(dom.name).alias("domain_id"),
            F.col(dom.concept_column).alias("concept_id"), F.col(dom.record_id).alias("record_id"),
            record_date(dom.start_column, dom.date_fallback).alias("record_date"))
        for dom in DOMAINS])
    index = cdm.small_if_counted(index_days(cdm, criteria), PERSON_DAY_BYTES)
    before = records.join(index, "person_id").withColumn(
        "_days", F.datediff("index_day", "record_date"))
    return (before.where(F.col("_days").between(1, lookback_days))
            .groupBy("person_id", "domain_id", "concept_id")
            .agg(F.countDistinct("record_id").alias("n_records"),
                 F.min("_days").cast("int").alias("days_before")))


def cohort_survival(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Kaplan-Meier curve of a cohort from index day to death, in days.

    Persons without a death row leave observation on the day they are last
    seen and are still at risk on it; persons who died before their index day
    are left out.  One row per day with a death.  Persons are counted per day
    first, so the running sums see at most one row per day of the calendar
    however many persons there are.
    """
    index = index_days(cdm, criteria)
    members = cdm.small_if_counted(index.select("person_id"), PERSON_ID_BYTES)
    last_seen = record_spans(cdm, members).select("person_id", "last_seen")
    died = F.col("death_date").isNotNull()
    time = F.datediff(F.coalesce("death_date", F.to_date("last_seen")), "index_day")
    per_day = (index.join(last_seen, "person_id", "left")
               .join(earliest_death(cdm), "person_id", "left")
               .select(time.cast("int").alias("day"), died.cast("bigint").alias("_died"))
               .where(F.col("day") >= 0)
               .groupBy("day").agg(F.count(F.lit(1)).alias("_n"), F.sum("_died").alias("n_deaths")))
    later = Window.orderBy(F.desc("day"))
    deaths = per_day.withColumn("n_at_risk", F.sum("_n").over(later)).where(F.col("n_deaths") > 0)
    survived = F.lit(1.0) - F.col("n_deaths") / F.col("n_at_risk")
    return deaths.select("day", "n_at_risk", "n_deaths",
                         F.product(survived).over(Window.orderBy("day")).alias("survival"))


def _numbered(rows: DataFrame, group: list[str], number: str, total: str) -> DataFrame:
    """Number the persons of each group from 0, and add the group's size.

    A group may hold a large share of all persons, so none is sorted in one
    task: persons are numbered within hash slices, and each slice starts
    after the persons of those before it.  The numbers depend on the person
    ids alone, not on the order of rows.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("person_id"), F.lit(NUMBERING_SLICES)))
    keys = [*group, "_slice"]
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(whole).alias(total))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("person_id")) - 1
    return (sliced.withColumn("_place", place).join(starts, keys)
            .withColumn(number, F.col("_start") + F.col("_place"))
            .drop("_slice", "_place", "_start"))


def matched_controls(cdm: Cdm, criteria: CriteriaLike, k: int = 4) -> DataFrame:
    """Up to ``k`` comparison persons per cohort person, none used twice.

    A control is outside the cohort and has the gender and year of birth of
    its case.  Within such a group the persons outside the cohort are dealt
    to the cases in turn, until each case has ``k`` or none is left, so no
    case gets two more than another.  Persons without a gender id or year of
    birth match no one.
    """
    if k < 1:
        raise ValueError("matched_controls needs k of at least 1")
    group = ["gender_concept_id", "year_of_birth"]
    people = cdm.table("person").select("person_id", *group).dropna()
    members = persons_frame(cdm, find_patients(cdm, criteria))
    cases = _numbered(people.join(members, "person_id", "left_semi"), group, "_case", "_cases")
    others = _numbered(people.join(members, "person_id", "left_anti"), group, "_turn", "_others")
    n_cases = cases.groupBy(*group).agg(F.max("_cases").alias("_cases"))
    dealt = (others.join(n_cases, group).where(F.col("_turn") < F.col("_cases") * k)
             .select(F.col("person_id").alias("control_person_id"), *group,
                     (F.col("_turn") % F.col("_cases")).alias("_case")))
    return dealt.join(cases.withColumnRenamed("person_id", "case_person_id"), [*group, "_case"]).select(
        "control_person_id", "case_person_id")


def _last_covered_day(start: Column) -> Column:
    """The last day of an exposure: its end, else its days of supply, else its start."""
    end, supply = F.to_date("drug_exposure_end_datetime"), F.col("days_supply")
    return (F.when(end >= start, end)
            .when(supply > 0, F.date_add(start, supply))
            .otherwise(start))


def ingredient_exposures(cdm: Cdm) -> DataFrame:
    """Drug exposures per ingredient: person_id, drug_concept_id (the ingredient), drug_exposure_id, _start, _end.

    An exposure counts for every valid standard ingredient above its drug
    concept, and is left out without a start time.
    """
    ingredient = (is_valid() & (F.col("concept_class_id") == "Ingredient")
                  & (F.col("standard_concept") == "S"))
    ingredients = cdm.table("concept").where(ingredient).select(
        F.col("concept_id").alias("ancestor_concept_id"))
    above = (cdm.table("concept_ancestor").join(cdm.small(ingredients), "ancestor_concept_id", "left_semi")
             .select(F.col("descendant_concept_id").alias("_drug"),
                     F.col("ancestor_concept_id").alias("drug_concept_id")).distinct())
    start = F.to_date("drug_exposure_start_datetime")
    exposures = cdm.table("drug_exposure").where(start.isNotNull()).select(
        "person_id", F.col("drug_concept_id").alias("_drug"), "drug_exposure_id",
        start.alias("_start"), _last_covered_day(start).alias("_end"))
    return exposures.join(cdm.small_if_counted(above, CONCEPT_PAIR_BYTES), "_drug").drop("_drug")


def joined_periods(rows: DataFrame, course: list[str], gap_days: int, opened: str) -> DataFrame:
    """``rows`` (with days _start and _end) and the first day of the period each belongs to, as ``opened``.

    Rows of one course belong together while each starts at most ``gap_days``
    days after the last day covered so far.  Periods are found from one row
    per course and start day, so a person with very many rows brings no more
    of them to a task than there are days.
    """
    days = rows.groupBy(*course, "_start").agg(F.max("_end").alias("_end"))
    in_order = Window.partitionBy(*course).orderBy("_start")
    covered = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered.isNull() | (F.datediff("_start", covered) > gap_days)
    # Each start day is given the first day of its period: the latest opening day up to it.
    days = days.withColumn("_opens", F.when(opens, F.col("_start"))).withColumn(
        opened, F.max("_opens").over(in_order))
    return rows.join(days.select(*course, "_start", opened), [*course, "_start"])


def drug_eras(cdm: Cdm, gap_days: int = 30, output_path: str | None = None) -> DataFrame:
    """Continuous periods of treatment per person and ingredient.

    Exposures (:func:`ingredient_exposures`) belong to one era while each
    starts at most ``gap_days`` days after the last day covered so far.  With
    ``output_path`` the eras are written as a new run folder under it, which
    replaces earlier runs as the current table.
    """
    course = ["person_id", "drug_concept_id"]
    eras = (joined_periods(ingredient_exposures(cdm), course, gap_days, "drug_era_start_date")
            .groupBy(*course, "drug_era_start_date")
            .agg(F.max("_end").alias("drug_era_end_date"),
                 F.countDistinct("drug_exposure_id").alias("drug_exposure_count")))
    if output_path:
        target = new_run_path(output_path)
        eras.write.mode("errorifexists").parquet(target)
        return cdm.spark.read.parquet(target)
    return eras


def treatment_pathways(cdm: Cdm, criteria: CriteriaLike,
                       treatments: dict[str, CriteriaLike]) -> DataFrame:
    """In which order cohort persons start the named treatments, and how many follow each order.

    A treatment starts on the day of the first drug exposure, on or after the
    index day, that its criteria reach through the standard vocabulary.  Names
    are joined by ' > ' in order of start and by '+' where they start on the
    same day; persons who start none have the empty path.
    """
    if not treatments:
        raise ValueError("treatment_pathways needs one or more named treatments")
    drugs = _union_all([
        search_concept_rows(cdm, wanted).where(F.col("domain_id") == "Drug").select(
            F.lit(name).alias("_name"), F.col("concept_id").alias("drug_concept_id"))
        for name, wanted in treatments.items()]).distinct()
    index = index_days(cdm, criteria)
    day = F.to_date("drug_exposure_start_datetime")
    starts = (cdm.table("drug_exposure").select("person_id", "drug_concept_id", day.alias("_day"))
              .join(cdm.small_if_counted(drugs, CONCEPT_PAIR_BYTES), "drug_concept_id")
              .join(cdm.small_if_counted(index, PERSON_DAY_BYTES), "person_id")
              .where(F.col("_day") >= F.col("index_day"))
              .groupBy("person_id", "_name").agg(F.min("_day").alias("_day")))
    # From here on a person has at most one row per treatment.
    steps = starts.groupBy("person_id", "_day").agg(
        F.array_join(F.array_sort(F.collect_list("_name")), "+").alias("_names"))
    paths = steps.groupBy("person_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_day", "_names")))["_names"], " > ")
        .alias("path"))
    return (index.select("person_id").join(paths, "person_id", "left")
            .groupBy(F.coalesce("path", F.lit("")).alias("path"))
            .agg(F.count(F.lit(1)).alias("n_persons")))
