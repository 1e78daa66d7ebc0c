"""Extraction of decoded records for a cohort: visits and six clinical domains.

Each extractor keeps one output row per input record row of the chosen
persons (repeats and re-sent rows stay as they are) and replaces concept ids
by dictionary attributes through left joins.  The dictionaries are bounded by
the vocabulary and are broadcast, so decoding adds no shuffle and is immune to
skew on hot concepts.  The cohort is found once and its ids are broadcast when
their counted size fits, so the record tables are not shuffled to filter them.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.runtime import lineage_dir
from cohortlens.schema import DOMAIN_BY_NAME, Domain
from cohortlens.sources.cdm import PERSON_ID_BYTES, Cdm

PersonsLike = DataFrame | Iterable[int] | None


def persons_frame(cdm: Cdm, persons: PersonsLike) -> DataFrame | None:
    """The distinct ids (person_id) of the requested persons, or None for everyone.

    A frame is evaluated once per :class:`Cdm`, into the shared checkpoint
    folder: it may be a whole cohort search, and several extractions use it.
    """
    if persons is None:
        return None
    if not isinstance(persons, DataFrame):
        ids = sorted({int(p) for p in persons})
        return cdm.spark.createDataFrame([(i,) for i in ids], "person_id bigint")
    key = ("persons", id(persons))
    if key not in cdm.memo:
        lineage_dir(cdm.spark)
        ids = persons.select(F.col("person_id").cast("bigint").alias("person_id")).distinct().checkpoint()
        # The frame is kept beside its ids, so no other frame can take its identity.
        cdm.memo[key] = persons, cdm.small_if_counted(ids, PERSON_ID_BYTES)
    return cdm.memo[key][1]


def restrict(df: DataFrame, persons: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose person is in ``persons`` (all rows when None)."""
    if persons is None:
        return df
    return df.join(persons, "person_id", "left_semi")


def name_dictionary(cdm: Cdm, zero_is_unknown: bool = True) -> DataFrame:
    """(concept_id, concept_name) of all valid concepts, any domain."""
    d = cdm.table("concept").where(is_valid())
    if zero_is_unknown:
        d = d.where(F.col("concept_id") != 0)
    return d.select("concept_id", "concept_name")


def domain_dictionary(cdm: Cdm, domain: Domain) -> DataFrame:
    """(concept_id, vocabulary_id, concept_code, concept_name) of a domain's valid concepts."""
    dom = F.col("domain_id")
    match = dom.contains(domain.name) if domain.decode_by_contains else dom == F.lit(domain.name)
    return (cdm.table("concept").where(is_valid() & match & (F.col("concept_id") != 0))
            .select("concept_id", "vocabulary_id", "concept_code", "concept_name"))


def decode(df: DataFrame, dictionary: DataFrame, id_col: str, outputs: dict[str, str],
           cdm: Cdm) -> DataFrame:
    """Left-join ``dictionary`` on ``id_col``; add ``outputs`` (new name -> dictionary column)."""
    key = f"_k_{id_col}"
    right = dictionary.select(F.col("concept_id").alias(key),
                              *[F.col(src).alias(dst) for dst, src in outputs.items()])
    if not cdm.fits(right):
        # Only the concepts that occur are needed; few do, even of a very large vocabulary.
        used = df.select(F.col(id_col).alias(key)).distinct()
        right = right.join(used, key, "left_semi")
    return df.join(cdm.small(right), F.col(id_col) == F.col(key), "left").drop(key)


def _clinical(cdm: Cdm, domain_name: str, persons: PersonsLike, copied: list[str],
              named: list[tuple[str, str]]) -> DataFrame:
    dom = DOMAIN_BY_NAME[domain_name]
    rec = restrict(cdm.table(dom.table), persons_frame(cdm, persons))
    dd = domain_dictionary(cdm, dom)
    names = name_dictionary(cdm)
    out = rec
    for part, col in (("concept", dom.concept_column), ("source", dom.source_concept_column)):
        p = f"{dom.result_prefix}_{part}"
        out = decode(out, dd, col, {f"{p}_vocabulary": "vocabulary_id", f"{p}_code": "concept_code",
                                    f"{p}_name": "concept_name"}, cdm)
    for result, col in named:
        out = decode(out, names, col, {result: "concept_name"}, cdm)
    p = dom.result_prefix
    decoded = [f"{p}_{part}_{f}" for part in ("concept", "source")
               for f in ("vocabulary", "code", "name")]
    return out.select("person_id", *copied, *decoded, *[r for r, _ in named])


def observations(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Observation", persons,
                     ["observation_datetime", "value_as_number", "value_as_string",
                      "visit_occurrence_id", "observation_source_value", "unit_source_value"],
                     [("observation_type", "observation_type_concept_id"),
                      ("value_concept", "value_as_concept_id")])


def conditions(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Condition", persons,
                     ["condition_start_datetime", "visit_occurrence_id", "condition_source_value"],
                     [("condition_type", "condition_type_concept_id"),
                      ("condition_status_type", "condition_status_concept_id")])


def procedures(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Procedure", persons,
                     ["procedure_datetime", "quantity", "visit_occurrence_id",
                      "procedure_source_value"],
                     [("procedure_type", "procedure_type_concept_id")])


def medications(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Drug", persons,
                     ["drug_exposure_start_datetime", "drug_exposure_end_datetime", "stop_reason",
                      "refills", "quantity", "days_supply", "sig", "dose_unit_source_value",
                      "visit_occurrence_id", "drug_source_value", "route_source_value"],
                     [("drug_type", "drug_type_concept_id"), ("route_concept", "route_concept_id")])


def measurements(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Measurement", persons,
                     ["measurement_datetime", "value_as_number", "visit_occurrence_id",
                      "measurement_source_value"],
                     [("measurement_type", "measurement_type_concept_id"),
                      ("value_concept", "value_as_concept_id"),
                      ("unit_concept", "unit_concept_id")])


def devices(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    return _clinical(cdm, "Device", persons,
                     ["device_exposure_start_datetime", "device_exposure_end_datetime",
                      "device_source_value", "visit_occurrence_id"],
                     [("device_type", "device_type_concept_id")])


def encounters(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    """Visits with visit, source, admitting and discharge concepts decoded to names."""
    rec = restrict(cdm.table("visit_occurrence"), persons_frame(cdm, persons))
    names = name_dictionary(cdm, zero_is_unknown=False)
    out = rec
    for result, col in (("visit_concept", "visit_concept_id"),
                        ("visit_source_concept", "visit_source_concept_id"),
                        ("admitting_concept", "admitting_source_concept_id"),
                        ("discharge_concept", "discharge_to_concept_id")):
        out = decode(out, names, col, {result: "concept_name"}, cdm)
    return out.select("person_id", "visit_occurrence_id", "visit_start_datetime",
                      "visit_end_datetime", "visit_source_value", "visit_concept",
                      "visit_source_concept", "admitting_concept", "discharge_concept")


EXTRACTORS = {
    "observations": observations,
    "conditions": conditions,
    "procedures": procedures,
    "medications": medications,
    "measurements": measurements,
    "devices": devices,
}


# What the tables of the bundle are called, in the order of EXTRACTORS.
BUNDLE_NAMES = ("Observation", "Condition", "Procedures", "Medications", "Measurements", "Devices")


def clinical_data(cdm: Cdm, persons: PersonsLike = None) -> dict[str, DataFrame]:
    """The six decoded record tables of a cohort, lazily, by name."""
    return {name: fn(cdm, persons) for name, fn in EXTRACTORS.items()}


def clinical_row_counts(cdm: Cdm, persons: PersonsLike = None) -> DataFrame:
    """(dataset, n_rows) of each table of :func:`clinical_data`, empty ones with 0."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
              for name, df in zip(BUNDLE_NAMES, clinical_data(cdm, persons).values())]
    return reduce(DataFrame.union, counts)
