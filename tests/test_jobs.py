"""Whole jobs on the tiny instance: stored dictionary, saved searches, resumable extraction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort, records, vocabulary
from cohortlens.plans import jobs
from cohortlens.sources.cdm import Cdm
from tiny import CONDITIONS, tiny_cdm


@pytest.fixture(scope="module")
def cdm(spark):
    return tiny_cdm(spark)


def test_stored_dictionary_is_reused(cdm, tmp_path):
    path = str(tmp_path / "ontology")
    first = sorted(map(tuple, vocabulary.ontology(cdm, path).collect()))
    # A changed vocabulary is not seen once the dictionary is stored.
    changed = cdm.with_table("concept", cdm.table("concept").where(F.col("concept_id") != 2))
    again = sorted(map(tuple, vocabulary.ontology(changed, path).collect()))
    assert again == first
    assert 2 in {r[0] for r in first}
    assert sorted(map(tuple, vocabulary.ontology(changed).collect())) != first


def test_search_job_names_folders_and_never_overwrites(cdm, spark, tmp_path):
    out = str(tmp_path / "searches")
    folder, persons = jobs.cohort_search_job(cdm, out, "ICD10CM", "C1", "mapped", "or",
                                             "ATC", "A01", "mapped", "or", name="demo")
    assert folder.endswith("/demo")
    assert sorted(os.listdir(folder)) == sorted([
        "query.json", "inclusion_criteria_mapped", "inclusion_concepts", "exclusion_criteria_mapped",
        "exclusion_concepts", "outcome", "patient_list", "manifest"])
    assert sorted(map(tuple, jobs.saved_patients(spark, folder).collect())) == sorted(map(tuple, persons.collect()))
    with pytest.raises(FileNotFoundError):  # as a stopped job would leave it: no manifest
        jobs.saved_patients(spark, f"{folder}/outcome")
    # C1 reaches persons 100, 101, 104, 107 (via synonyms, descendants and the observation);
    # A01 reaches 100 and 106 through the branded drug.
    assert sorted(r.person_id for r in persons.collect()) == [101, 104, 107]
    outcome = spark.read.options(sep="\t", header=True).csv(f"{folder}/outcome").first()
    assert (int(outcome.included), int(outcome.excluded), int(outcome.overlap),
            int(outcome.final)) == (4, 2, 1, 3)
    saved = spark.read.options(sep="\t", header=True).csv(f"{folder}/inclusion_concepts")
    got = sorted((int(r.concept_id), int(r.pt_count) if r.pt_count else None) for r in saved.collect())
    want = sorted((r.concept_id, r.pt_count)
                  for r in cohort.mapped_concepts_with_counts(cdm, [("ICD10CM", "C1")]).collect())
    assert got == want
    second, _ = jobs.cohort_search_job(cdm, out, "ICD10CM", "C1", name="demo")
    assert second != folder and os.path.basename(second) != "demo"
    third, _ = jobs.cohort_search_job(cdm, out, "ICD10CM", "C1")
    assert third not in (folder, second)


def test_extraction_resumes_after_a_stop(cdm, spark, tmp_path, monkeypatch):
    out = str(tmp_path / "extract")
    persons = [100, 101, 106]

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setitem(records.EXTRACTORS, "procedures", stop)
    with pytest.raises(RuntimeError):
        jobs.cohort_extract_job(cdm, persons, out, as_of_year=2024)
    done_before = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out)}
    assert "procedures" not in done_before and "conditions" in done_before
    monkeypatch.undo()

    # The folder belongs to its first cohort and year.
    for others, year in (([999], 2024), ([100, 101], 2024), (persons, 2023)):
        with pytest.raises(ValueError):
            jobs.cohort_extract_job(cdm, others, out, as_of_year=year)
    assert "procedures" not in os.listdir(out)

    counts = {r.dataset: r.n_rows for r in
              jobs.cohort_extract_job(cdm, persons, out, as_of_year=2024).collect()}
    # Finished datasets are untouched.
    for d, runs in done_before.items():
        assert sorted(os.listdir(os.path.join(out, d))) == runs
    assert counts == {"demographics": 3, "encounters": 3, "observations": 1, "conditions": 3,
                      "procedures": 0, "medications": 2, "measurements": 1, "devices": 0}
    empty = jobs.extracted(spark, out, "procedures")
    assert empty.columns == records.procedures(cdm, persons).columns


def test_tables_from_the_catalog(cdm, spark):
    cdm.register_views()
    again = Cdm.from_catalog(spark)
    assert again.present == cdm.present
    for name in cdm.present:
        assert again.table(name).schema == cdm.table(name).schema
        assert again.table(name).count() == cdm.table(name).count()
    report = {r.table_name: (r.present, r.n_rows) for r in again.load_report(warn=False).collect()}
    assert report["device_exposure"] == (True, 0)
    assert report["condition_occurrence"] == (True, len(CONDITIONS))


def test_declared_schema_widens_and_matches_names(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up rows, stored with narrower types and upper-case names.
    pq.write_table(pa.table({
        "PERSON_ID": pa.array([1, 2], pa.int32()),
        "Gender_Concept_Id": pa.array([10, 0], pa.int32()),
        "year_of_birth": pa.array([1950, 1960], pa.int16()),
        "person_source_value": ["a", "b"],
    }), str(tmp_path / "person.parquet"))
    got = Cdm.from_parquet(spark, str(tmp_path), ["person"]).table("person")
    inferred = Cdm.from_parquet(spark, str(tmp_path), ["person"], infer_schema=True).table("person")
    assert got.schema == inferred.schema
    rows = sorted(got.select("person_id", "gender_concept_id", "year_of_birth",
                             "race_concept_id").collect())
    assert [tuple(r) for r in rows] == [(1, 10, 1950, None), (2, 0, 1960, None)]


def test_stored_dictionary_survives_a_stopped_write(cdm, spark, tmp_path):
    path = str(tmp_path / "dictionary")
    # A folder as a stopped write leaves it: some files, no mark of success.
    spark.range(3).write.parquet(f"{path}/run-0")
    (tmp_path / "dictionary" / "run-0" / "_SUCCESS").unlink()
    want = sorted(vocabulary.ontology(cdm).collect())
    assert sorted(vocabulary.ontology(cdm, path).collect()) == want
    changed = cdm.with_table("concept", cdm.table("concept").limit(1))
    assert sorted(vocabulary.ontology(changed, path).collect()) == want


def test_bundle_counts_equal_the_records_of_the_cohort(cdm):
    counts = {r.dataset: r.n_rows for r in records.clinical_row_counts(cdm, [100, 101, 101, -5]).collect()}
    assert set(counts) == set(records.BUNDLE_NAMES)
    assert counts["Condition"] == cdm.table("condition_occurrence").where("person_id in (100, 101)").count()
