"""Demographics of persons and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.operators.records import PersonsLike, persons_frame, restrict
from cohortlens.sources.cdm import Cdm

UNKNOWN = "Unknown"
# Broadcast size of one (person_id, death_date) row, hash-table share included.
DEATH_ROW_BYTES = 32
BREAKDOWN_VARIABLES = ["Status", "Gender", "Race", "Ethnicity"]


def earliest_death(cdm: Cdm) -> DataFrame:
    """One row per person with death rows: the earliest death date."""
    return cdm.table("death").groupBy("person_id").agg(F.min("death_date").alias("death_date"))


def death_dedup(cdm: Cdm) -> DataFrame:
    """One death row per person, with row and distinct-date counts and a conflict flag."""
    return (cdm.table("death").groupBy("person_id").agg(
        F.min("death_date").alias("death_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("death_date").alias("n_dates"))
        .withColumn("conflicting", F.col("n_dates") > 1))


def demographics(cdm: Cdm, persons: PersonsLike = None, as_of_year: int | None = None) -> DataFrame:
    """One row per person row: birth, age, decoded gender/race/ethnicity, death and status.

    ``age`` is ``as_of_year`` minus year of birth (no birthday logic);
    ``as_of_year`` defaults to the current year.  Gender, Race and Ethnicity
    are the names of valid concepts of exactly that domain, 'Unknown' when the
    id is null, 0 or matches none.  Several death rows never add rows: the
    earliest date is used.
    """
    people = restrict(cdm.table("person"), persons_frame(cdm, persons))
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    out = people.withColumn("age", (year - F.col("year_of_birth")).cast("int"))
    concept = cdm.table("concept").where(is_valid())
    for label, col in (("Gender", "gender_concept_id"), ("Race", "race_concept_id"),
                       ("Ethnicity", "ethnicity_concept_id")):
        key = f"_k_{col}"
        dictionary = concept.where(F.col("domain_id") == label).select(
            F.col("concept_id").alias(key), F.col("concept_name").alias(f"_{label}"))
        out = out.join(cdm.small(dictionary), F.col(col) == F.col(key), "left").drop(key)
        out = out.withColumn(label, F.when(F.col(col).isNull() | (F.col(col) == 0), F.lit(UNKNOWN))
                             .otherwise(F.coalesce(F.col(f"_{label}"), F.lit(UNKNOWN))))
    # One date per deceased person: broadcast when its counted size fits.
    out = out.join(cdm.small_if_counted(earliest_death(cdm), DEATH_ROW_BYTES), "person_id", "left")
    out = out.withColumn("Status", F.when(F.col("death_date").isNull(), F.lit("Alive"))
                         .otherwise(F.lit("Deceased")))
    return out.select("person_id", "birth_datetime", "year_of_birth", "age", "Gender", "Race",
                      "Ethnicity", "death_date", "Status")


def summarize_demographics(demo: DataFrame) -> DataFrame:
    """One row: person count and mean, median, sample sd of age (3 decimals).

    Null ages are skipped.  The exact median keeps one entry per distinct age
    (a few hundred at most), so it stays bounded whatever the row count.
    """
    return demo.agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg("age"), 3).alias("mean_age"),
        F.round(F.median("age").cast("double"), 3).alias("median_age"),
        F.round(F.stddev_samp("age"), 3).alias("sd_age"),
    )


def demographic_breakdown(demo: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Counts and proportions per (variable, value) of the demographics rows.

    All variables are counted in one aggregation over a stacked view.  Every
    row has one value per variable, so the per-variable sum of the (tiny)
    counts is the row count.
    """
    variables = variables or BREAKDOWN_VARIABLES
    stacked = demo.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value"))
        for v in variables])).alias("kv")).select("kv.*")
    counts = stacked.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("variable"))
    return counts.withColumn("proportion", F.col("n") / total).select(
        "variable", "value", "n", "proportion")


def implausible_births(cdm: Cdm, as_of_year: int, min_year: int = 1900) -> DataFrame:
    """(person_id, reason) for impossible or inconsistent birth data."""
    p = cdm.table("person")
    yob, bdt, mob = F.col("year_of_birth"), F.col("birth_datetime"), F.col("month_of_birth")
    checks = [
        ("too_old", yob < F.lit(min_year)),
        ("future", yob > F.lit(as_of_year)),
        ("year_mismatch", bdt.isNotNull() & (F.year(bdt) != yob)),
        ("month_mismatch", bdt.isNotNull() & mob.isNotNull() & (F.month(bdt) != mob)),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (p.select("person_id", F.explode(reasons).alias("reason")).distinct())
