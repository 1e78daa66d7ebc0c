"""A tiny hand-made data-model instance with one example of each awkward case.

All ids, codes and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cohortlens.schema import TABLE_COLUMNS, ddl
from cohortlens.sources.cdm import Cdm

D = dt.date(2000, 1, 1)
E = dt.date(2099, 12, 31)


def ts(y, m=1, d=1):
    return dt.datetime(y, m, d, 8, 0)


CONCEPTS = [
    # id, name, domain, vocabulary, class, standard, code, invalid_reason
    (0, "No matching concept", "Metadata", "None", "Undefined", None, "M0", ""),
    (1, "source condition", "Condition", "ICD10CM", "Code", None, "C1", ""),
    (2, "standard condition", "Condition", "SNOMED", "Finding", "S", "S2", None),
    (3, "child condition", "Condition", "SNOMED", "Finding", "S", "S3", None),
    (4, "observation reached from a condition code", "Observation", "SNOMED", "Finding", "S", "S4", ""),
    (5, "deprecated condition", "Condition", "SNOMED", "Finding", "S", "S5", "D"),
    (6, "collision a", "Condition", "ICD10CM", "Code", None, "Z9", ""),
    (7, "collision b", "Condition", "ICD9CM", "Code", None, "Z9", ""),
    (8, "drug class", "Drug", "ATC", "ATC 4th", "C", "A01", ""),
    (9, "branded drug", "Drug", "RxNorm Extension", "Branded Drug", "S", "R9", None),
    (10, "MALE", "Gender", "Gender", "Gender", "S", "G10", None),
    (11, "composite", "Condition/Device", "SNOMED", "Finding", "S", "CD", ""),
    (12, "lab test", "Measurement", "LOINC", "Lab Test", "S", "L12", None),
    (13, "site lab code", "Measurement", "SiteLab", "Lab code", None, "LAB1", ""),
    (14, "deprecated only", "Condition", "ICD10CM", "Code", None, "OLD", "U"),
    (15, "Hispanic", "Ethnicity", "Ethnicity", "Ethnicity", "S", "E15", None),
    (16, "visit", "Visit", "Visit", "Visit", "S", "V16", None),
    (17, "blank reason", "Condition", "SNOMED", "Finding", "S", "S17", " "),
]

RELATIONSHIPS = [
    (1, 2, "Maps to", None),        # null validity counts as valid
    (1, 4, "Maps to", ""),          # reaches another domain
    (1, 5, "Maps to", ""),          # target deprecated
    (2, 1, "Mapped from", ""),      # not a synonym
    (6, 2, "Maps to", "D"),         # deprecated relationship
    (13, 12, "Maps to", ""),
    (8, 9, "ATC - RxNorm", ""),
    (3, 2, "Is a", ""),
    (9, 8, "RxNorm - ATC", None),
]

ANCESTORS = [(2, 2, 0, 0), (2, 3, 1, 1), (3, 3, 0, 0), (8, 9, 1, 1), (9, 9, 0, 0), (4, 4, 0, 0),
             (5, 3, 1, 1), (12, 12, 0, 0), (8, 8, 0, 0)]

PERSONS = [
    # person_id, gender, yob, mob, dob, birth_datetime, race, ethnicity, source, gender source
    (100, 10, 1950, 3, 1, ts(1950, 3, 1), None, 15, "p100", "M"),
    (101, 0, 1980, None, None, None, 0, None, "p101", ""),
    (102, 999, 1850, 5, None, ts(1851, 6, 1), None, 0, "p102", "f"),
    (103, 10, 2031, None, None, None, None, None, "p103", "M"),
    (104, 10, 1990, 7, 1, ts(1990, 8, 1), None, None, "p104", "M"),
    (105, 10, 2000, None, None, None, None, None, "p105", "M"),
    (106, 10, 1970, None, None, None, None, None, "p106", "M"),
    (107, 10, 1960, None, None, None, None, None, "p107", "M"),
]

DEATHS = [(100, dt.date(2020, 1, 1), None, 1, None), (100, dt.date(2019, 5, 1), None, 1, None),
          (100, dt.date(2019, 5, 1), None, 1, None), (106, dt.date(2015, 1, 1), None, 1, None),
          (999, dt.date(2015, 1, 1), None, 1, None)]

VISITS = [
    (1, 100, 16, ts(2018), ts(2018, 1, 3), 1, "IP", 0, None, 16),
    (2, 101, 0, ts(2019), ts(2018, 12, 30), 1, "op ", None, None, None),
    (2, 101, 0, ts(2019), ts(2018, 12, 30), 1, "op ", None, None, None),
]

CONDITIONS = [
    # id, person, concept, start, end, type, status, visit, source value, source concept
    (1, 100, 3, ts(2018), None, 16, None, 1, "C1", 1),
    (2, 101, 2, ts(2019), None, 16, None, 2, "z9", 6),
    (3, 102, 5, ts(2017), None, 16, None, None, "S5", None),
    (4, 103, 0, ts(2016), None, 16, None, 7, None, None),
    (5, 107, 2, ts(2015), None, 16, None, None, "Z9", 6),
    (6, 107, 2, ts(2014), None, 16, None, None, "Z9", 7),
    (7, 100, 2, ts(2021), None, 16, None, 1, "CD", 11),
]

OBSERVATIONS = [
    (1, 104, 4, D, ts(2018), 16, None, "x", None, None, None, "C1", 1),
    (2, 100, 4, D, None, 16, 1.0, "", None, None, 1, "C1", 11),
]

MEASUREMENTS = [
    (1, 100, 12, D, ts(2018), 16, 5.0, None, None, None, None, 1, "LAB1", 13, "mg"),
    (2, 105, 12, D, ts(2019), 16, None, None, None, None, None, None, "LAB1", 13, None),
]

DRUGS = [
    (1, 100, 9, ts(2018), None, 16, None, 0, 1.0, 30, "daily", None, None, "mg", 1, "R9", None),
    (2, 106, 9, ts(2019), None, 16, None, 0, 1.0, 30, "daily", None, None, "mg", None, "R9", None),
]


def tiny_cdm(spark: SparkSession) -> Cdm:
    concept = [(i, n, d, v, c, s, code, D, E, r) for i, n, d, v, c, s, code, r in CONCEPTS]
    rel = [(a, b, r, D, E, inv) for a, b, r, inv in RELATIONSHIPS]
    frames = {
        "concept": spark.createDataFrame(concept, ddl("concept")),
        "concept_relationship": spark.createDataFrame(rel, ddl("concept_relationship")),
        "concept_ancestor": spark.createDataFrame(ANCESTORS, ddl("concept_ancestor")),
        "person": spark.createDataFrame(PERSONS, ddl("person")),
        "death": spark.createDataFrame(DEATHS, ddl("death")),
        "visit_occurrence": spark.createDataFrame(VISITS, ddl("visit_occurrence")),
        "condition_occurrence": spark.createDataFrame(CONDITIONS, ddl("condition_occurrence")),
        "observation": spark.createDataFrame(OBSERVATIONS, ddl("observation")),
        "measurement": spark.createDataFrame(MEASUREMENTS, ddl("measurement")),
        "drug_exposure": spark.createDataFrame(DRUGS, ddl("drug_exposure")),
        "device_exposure": spark.createDataFrame([], ddl("device_exposure")),
        "procedure_occurrence": spark.createDataFrame([], ddl("procedure_occurrence")),
    }
    return Cdm.from_frames(spark, frames)


# Criteria that reach the lab test and the drug above.
LAB, ATC = ("SiteLab", "LAB1"), ("ATC", "A01")


def rows(spark, table, *records):
    """A frame of ``table`` from records naming only the columns that matter."""
    names = [name for name, _ in TABLE_COLUMNS[table]]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], ddl(table))


def lab(person, day, record=None):
    return dict(measurement_id=record or person, person_id=person, measurement_concept_id=12,
                measurement_date=day.date(), measurement_datetime=day)


def drug(record, person, start, end=None, supply=None, concept=9):
    return dict(drug_exposure_id=record, person_id=person, drug_concept_id=concept,
                drug_exposure_start_datetime=start, drug_exposure_end_datetime=end, days_supply=supply)
