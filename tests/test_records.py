"""Extraction and demographics on the tiny instance."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators import people, quality, records
from tiny import tiny_cdm


@pytest.fixture(scope="module")
def cdm(spark):
    return tiny_cdm(spark)


def test_one_output_row_per_record_row(cdm):
    for name, fn in records.EXTRACTORS.items():
        table = {"observations": "observation", "conditions": "condition_occurrence",
                 "procedures": "procedure_occurrence", "medications": "drug_exposure",
                 "measurements": "measurement", "devices": "device_exposure"}[name]
        assert fn(cdm).count() == cdm.table(table).count(), name
    assert records.encounters(cdm).count() == 3


def test_composite_domains_decode_where_contained(cdm):
    cond = {r["condition_start_datetime"].year: r for r in records.conditions(cdm).collect()}
    assert cond[2021]["condition_source_code"] == "CD"
    assert cond[2016]["condition_concept_name"] is None  # concept 0
    assert cond[2017]["condition_concept_name"] is None  # deprecated concept
    obs = [r for r in records.observations(cdm).collect() if r["value_as_number"] == 1.0][0]
    assert obs["observation_source_code"] is None
    assert obs["observation_concept_name"] == "observation reached from a condition code"


def test_encounters_keep_zero_as_a_concept(cdm):
    names = sorted((r.visit_occurrence_id, r.visit_concept, r.discharge_concept)
                   for r in records.encounters(cdm).collect())
    assert names == [(1, "visit", "visit"), (2, "No matching concept", None),
                     (2, "No matching concept", None)]


def test_person_filter(cdm):
    assert records.conditions(cdm, [100, 100, 555]).count() == 2
    empty = records.conditions(cdm, [])
    assert empty.count() == 0
    assert empty.columns == records.conditions(cdm).columns


def test_demographics(cdm):
    rows = {r.person_id: r for r in people.demographics(cdm, None, 2024).collect()}
    assert len(rows) == 8
    assert (rows[100].Gender, rows[100].Race, rows[100].Ethnicity) == ("MALE", "Unknown", "Hispanic")
    assert rows[100].death_date == dt.date(2019, 5, 1) and rows[100].Status == "Deceased"
    assert rows[100].age == 74
    assert rows[101].Gender == "Unknown" and rows[102].Gender == "Unknown"
    assert rows[105].Status == "Alive"


def test_summary_and_breakdown(cdm):
    demo = people.demographics(cdm, None, 2024)
    s = people.summarize_demographics(demo).first()
    ages = sorted(2024 - y for y in (1950, 1980, 1850, 2031, 1990, 2000, 1970, 1960))
    assert s.n == 8
    assert s.median_age == round((ages[3] + ages[4]) / 2, 3)
    b = people.demographic_breakdown(demo).collect()
    for var in ("Status", "Gender", "Race", "Ethnicity"):
        assert sum(r.n for r in b if r.variable == var) == 8
        assert abs(sum(r.proportion for r in b if r.variable == var) - 1) < 1e-9


def test_implausible_births(cdm):
    got = sorted(tuple(r) for r in people.implausible_births(cdm, 2024).collect())
    assert got == [(102, "month_mismatch"), (102, "too_old"), (102, "year_mismatch"),
                   (103, "future"), (104, "month_mismatch")]


def test_death_dedup(cdm):
    rows = {r.person_id: r for r in people.death_dedup(cdm).collect()}
    assert (rows[100].n_rows, rows[100].n_dates, rows[100].conflicting) == (3, 2, True)
    assert rows[106].conflicting is False


def test_validate_flags_repeats_and_fails_on_duplicate_concepts(cdm, spark):
    report = {r.table_name: r for r in quality.validate_cdm(cdm).collect()}
    assert (report["visit_occurrence"].n_rows, report["visit_occurrence"].n_distinct_key,
            report["visit_occurrence"].n_repeated_rows) == (3, 2, 1)
    doubled = cdm.with_table("concept", cdm.table("concept").unionByName(
        cdm.table("concept").where("concept_id = 2")))
    with pytest.raises(quality.DuplicateConceptError):
        quality.validate_cdm(doubled)


def test_orphans_are_quarantined(cdm, spark, tmp_path):
    out = str(tmp_path / "quarantine")
    rows = {r.table_name: (r.n_orphan_rows, r.n_orphan_persons)
            for r in quality.orphan_person_records(cdm, out).collect()}
    assert rows["death"] == (1, 1)
    assert spark.read.parquet(f"{out}/death").count() == 1
