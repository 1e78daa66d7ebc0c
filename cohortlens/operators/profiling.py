"""Profiles of the records and the vocabulary, over all data.

Every profile is one or two aggregations.  Distinct-person counts per
concept are planned by Spark as a two-level aggregate (first by concept and
person, combined map-side, then by concept), so a hot concept holding a large
share of the rows is spread over many tasks by its persons.  Joins to the
vocabulary broadcast the vocabulary side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.functions.stats import exact_median
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm

# Records that one task of the hierarchy rollup holds; each may count for a dozen ancestors.
RECORDS_PER_PART = 100_000


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def record_concepts(cdm: Cdm, source: bool = False, with_time: bool = False) -> DataFrame:
    """(domain_id, concept_id, person_id[, start]) of every record of the six tables."""
    parts = []
    for dom in DOMAINS:
        col = dom.source_concept_column if source else dom.concept_column
        cols = [F.lit(dom.name).alias("domain_id"), F.col(col).alias("concept_id"), "person_id"]
        if with_time:
            cols.append(F.col(dom.start_column).alias("start"))
        parts.append(cdm.table(dom.table).select(*cols))
    return _union_all(parts)


def concept_prevalence(cdm: Cdm) -> DataFrame:
    """Records and distinct persons per (domain, standard concept), 0 included."""
    return (record_concepts(cdm).where(F.col("concept_id").isNotNull())
            .groupBy("domain_id", "concept_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("person_id").alias("n_persons")))


def source_concept_prevalence(cdm: Cdm) -> DataFrame:
    """Records and distinct persons per (domain, recorded source concept)."""
    return (record_concepts(cdm, source=True).where(F.col("concept_id").isNotNull())
            .groupBy("domain_id", F.col("concept_id").alias("source_concept_id"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("person_id").alias("n_persons")))


def concept_hierarchy_rollup(cdm: Cdm) -> DataFrame:
    """Per ancestor: distinct persons and records carrying it or a descendant.

    Records are dealt by person into parts of bounded size and counted per
    (concept, person) there; the stored closure (bounded by the vocabulary) is
    then joined to those counts, so each record counts once per ancestor.  All
    records of a person are in one part, so that persons are told apart
    without another shuffle, and a task's memory does not grow with the data.
    """
    records = record_concepts(cdm).where(F.col("concept_id").isNotNull()).select("concept_id", "person_id")
    parts = records.count() // RECORDS_PER_PART + 1
    per_person = (records.repartition(parts, "person_id")
                  .groupBy("concept_id", "person_id").agg(F.count(F.lit(1)).alias("_n")))
    closure = cdm.table("concept_ancestor").select(
        "ancestor_concept_id", F.col("descendant_concept_id").alias("concept_id")).distinct()
    # The closure can be many times the size of the vocabulary: it is counted
    # and broadcast only if it fits; otherwise the join is shuffled, and
    # adaptive execution splits the partitions of hot concepts.
    joined = per_person.join(cdm.small_if_counted(closure, 16), "concept_id")
    return joined.groupBy("ancestor_concept_id").agg(
        F.countDistinct("person_id").alias("n_persons"),
        F.sum("_n").cast("bigint").alias("n_records"))


def top_concepts_per_domain(cdm: Cdm, k: int = 10) -> DataFrame:
    """The k standard concepts with most distinct persons in each domain.

    The ranking window runs over per-concept counts (one row per concept,
    bounded by the vocabulary), not over records.
    """
    counts = (record_concepts(cdm)
              .where(F.col("concept_id").isNotNull() & (F.col("concept_id") != 0))
              .groupBy("domain_id", "concept_id")
              .agg(F.countDistinct("person_id").alias("n_persons")))
    order = Window.partitionBy("domain_id").orderBy(F.desc("n_persons"), F.asc("concept_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = cdm.table("concept").select("concept_id", "concept_name")
    return ranked.join(cdm.small(names), "concept_id", "left").select(
        "domain_id", F.col("rank").cast("int").alias("rank"), "concept_id", "concept_name",
        "n_persons")


PERSON_TIMES = [
    ("visit_occurrence", ["visit_start_datetime", "visit_end_datetime"]),
    ("condition_occurrence", ["condition_start_datetime"]),
    ("observation", ["observation_datetime"]),
    ("measurement", ["measurement_datetime"]),
    ("drug_exposure", ["drug_exposure_start_datetime"]),
    ("device_exposure", ["device_exposure_start_datetime"]),
    ("procedure_occurrence", ["procedure_datetime"]),
]


def record_spans(cdm: Cdm, persons: DataFrame | None = None) -> DataFrame:
    """Per person_id found in visits or records: first and last time seen, and row count.

    With ``persons`` (person_id), only their rows are read into the aggregation.
    """
    parts = []
    for table, cols in PERSON_TIMES:
        t = [F.col(c) for c in cols]
        first = t[0] if len(t) == 1 else F.least(*t)
        last = t[0] if len(t) == 1 else F.greatest(*t)
        parts.append(cdm.table(table).select("person_id", first.alias("_first"),
                                             last.alias("_last")))
    rows = _union_all(parts)
    if persons is not None:
        rows = rows.join(persons, "person_id", "left_semi")
    return rows.groupBy("person_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"))


def person_record_span(cdm: Cdm) -> DataFrame:
    """Per person: first and last time seen in visits or records, and row count."""
    spans = record_spans(cdm)
    people = cdm.table("person").select("person_id")
    return people.join(spans, "person_id", "left").select(
        "person_id", "first_seen", "last_seen",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def visits_by_type_year(cdm: Cdm) -> DataFrame:
    """Visits, persons and mean length of stay per (visit type, start year)."""
    v = cdm.table("visit_occurrence")
    start, end = F.col("visit_start_datetime"), F.col("visit_end_datetime")
    stay = F.when(end.isNotNull() & (end >= start),
                  F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0))
    return v.groupBy("visit_concept_id", F.year(start).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.countDistinct("person_id").alias("n_persons"),
        F.avg(stay).alias("mean_stay_days"))


# Broadcast size of one group's ids, count and value bounds, hash-table share included.
GROUP_BOUNDS_BYTES = 64


def measurement_value_stats(cdm: Cdm) -> DataFrame:
    """Counts, extremes, mean and exact median of numeric results per (lab, unit)."""
    m = cdm.table("measurement").select("measurement_concept_id", "unit_concept_id",
                                        "value_as_number")
    v = F.col("value_as_number")
    out = exact_median(
        m, ["measurement_concept_id", "unit_concept_id"], "value_as_number",
        extra_aggs=[F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
                    F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                    F.avg(v).alias("mean_value")],
        name="median_value", small=lambda bounds: cdm.small_if_counted(bounds, GROUP_BOUNDS_BYTES))
    return out.select("measurement_concept_id", "unit_concept_id", "n_rows", "n_values",
                      "min_value", "max_value", "mean_value", "median_value")


def drug_class_users(cdm: Cdm) -> DataFrame:
    """Distinct persons and exposures per valid ATC class, through its descendants."""
    classes = (cdm.table("concept").where(is_valid() & (F.col("vocabulary_id") == "ATC"))
               .select(F.col("concept_id").alias("ancestor_concept_id"), "concept_code"))
    closure = (cdm.table("concept_ancestor")
               .select("ancestor_concept_id", F.col("descendant_concept_id").alias("drug_concept_id"))
               .distinct().join(cdm.small(classes), "ancestor_concept_id"))
    per_person = (cdm.table("drug_exposure").where(F.col("drug_concept_id").isNotNull())
                  .groupBy("drug_concept_id", "person_id").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_person.join(cdm.small_if_counted(closure, 64), "drug_concept_id")
    return joined.groupBy(F.col("ancestor_concept_id").alias("concept_id"), "concept_code").agg(
        F.countDistinct("person_id").alias("n_persons"),
        F.sum("_n").cast("bigint").alias("n_exposures"))


def vocabulary_mapping_coverage(cdm: Cdm) -> DataFrame:
    """Per non-standard vocabulary: valid codes, mapped codes, multiply mapped codes."""
    concept = cdm.table("concept")
    codes = concept.where(is_valid() & F.col("standard_concept").isNull()).select(
        F.col("concept_id").alias("concept_id_1"), "vocabulary_id")
    targets = concept.where(is_valid() & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("concept_id_2"))
    maps = (cdm.table("concept_relationship")
            .where(is_valid() & (F.col("relationship_id") == "Maps to"))
            .select("concept_id_1", "concept_id_2")
            .join(cdm.small(targets), "concept_id_2", "left_semi")
            .groupBy("concept_id_1").agg(F.countDistinct("concept_id_2").alias("_targets")))
    joined = codes.join(maps, "concept_id_1", "left")
    t = F.coalesce(F.col("_targets"), F.lit(0))
    return joined.groupBy("vocabulary_id").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.sum((t >= 1).cast("bigint")).alias("n_mapped"),
        F.sum((t >= 2).cast("bigint")).alias("n_multi"))


def relationship_validity_profile(cdm: Cdm) -> DataFrame:
    """Relationship rows per type by validity encoding: null, '' or another value."""
    r = F.col("invalid_reason")
    return cdm.table("concept_relationship").groupBy("relationship_id").agg(
        F.count_if(r.isNull()).alias("n_null"), F.count_if(r == "").alias("n_empty"),
        F.count_if(r != "").alias("n_invalid"))


def concept_depth(cdm: Cdm) -> DataFrame:
    """Per descendant in the stored closure: deepest level and ancestor count."""
    a = cdm.table("concept_ancestor")
    other = F.when(F.col("ancestor_concept_id") != F.col("descendant_concept_id"),
                   F.col("ancestor_concept_id"))
    return a.groupBy(F.col("descendant_concept_id").alias("concept_id")).agg(
        F.max("max_levels_of_separation").cast("int").alias("depth"),
        F.countDistinct(other).alias("n_ancestors"))
