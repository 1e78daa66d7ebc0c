"""Streams resume from their checkpoint: files arriving after a stop are counted once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators import cohort
from cohortlens.plans import standard as S
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm
from cohortlens.streaming import cohort as streams


def _arrive(spark, source, table, target, part):
    """Write one half of ``table`` (split on its id's parity) as new files of a folder."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    key = df.columns[0]
    half = df.where((F.col(key) % 2) == part)
    half.repartition(3).write.mode("append").parquet(os.path.join(target, table))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counts_resume_without_double_counting(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    arrived, out = str(tmp_path / "arrived"), str(tmp_path / "out")
    ck = str(tmp_path / "checkpoint")
    _arrive(spark, source, "measurement", arrived, 0)
    streams.concept_counts_stream(spark, arrived, out, ck, max_files_per_trigger=1)
    # A snapshot between runs: later reads start from it and the batches after it.
    streams.compact_concept_counts(spark, out)
    _arrive(spark, source, "measurement", arrived, 1)
    streams.concept_counts_stream(spark, arrived, out, ck, max_files_per_trigger=2)
    # A run with nothing new changes nothing.
    streams.concept_counts_stream(spark, arrived, out, ck)

    m = spark.read.parquet(os.path.join(source, "measurement.parquet"))
    want = (m.where(F.col("measurement_concept_id").isNotNull())
            .groupBy("measurement_concept_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("person_id").alias("n_persons")))
    assert _rows(streams.current_concept_counts(spark, out)) == _rows(want)


def test_first_diagnosis_takes_late_older_rows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    arrived, out = str(tmp_path / "arrived"), str(tmp_path / "out")
    ck = str(tmp_path / "checkpoint")
    _arrive(spark, source, "condition_occurrence", arrived, 1)
    streams.first_diagnosis_stream(spark, arrived, out, ck)
    _arrive(spark, source, "condition_occurrence", arrived, 0)
    streams.first_diagnosis_stream(spark, arrived, out, ck)
    # Compacting after the last batch changes nothing that is read.
    before = _rows(streams.current_first_diagnosis(spark, out))
    assert streams.compact_first_diagnosis(spark, out) is not None
    assert _rows(streams.current_first_diagnosis(spark, out)) == before

    c = spark.read.parquet(os.path.join(source, "condition_occurrence.parquet"))
    want = (c.where(F.col("condition_concept_id").isNotNull()
                    & F.col("condition_start_datetime").isNotNull())
            .groupBy("person_id", "condition_concept_id")
            .agg(F.min("condition_start_datetime").alias("first_start"),
                 F.count(F.lit(1)).alias("n_records")))
    assert _rows(streams.current_first_diagnosis(spark, out)) == _rows(want)


def test_membership_emits_each_person_once(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    arrived, out = str(tmp_path / "arrived"), str(tmp_path / "out")
    ck = str(tmp_path / "checkpoint")
    criteria = (("ICD10CM", "A00.8"), ("SiteLab", "LAB-00000"), ("ATC", "A01A"))
    tables = ["condition_occurrence", "observation", "measurement", "drug_exposure",
              "device_exposure", "procedure_occurrence"]
    cdm = Cdm.from_parquet(spark, source)
    for part in (0, 1):
        for t in tables:
            _arrive(spark, source, t, arrived, part)
        streams.cohort_membership_stream(cdm, arrived, criteria, out, ck)
    emitted = [r.person_id for r in spark.read.parquet(out).select("person_id").collect()]
    assert len(emitted) == len(set(emitted))
    want = cohort.find_patients(cdm, Criteria(criteria))
    assert sorted(emitted) == sorted(r.person_id for r in want.collect())


def test_persons_leave_when_an_excluding_record_arrives(spark, data_dir, tmp_path):
    """Whatever arrives first, and with a stop in between, the cohort ends as the batch search finds it."""
    source = os.path.join(data_dir, "sf0.001")
    cdm = Cdm.from_parquet(spark, source)
    sides = Criteria(S.INCLUDE, "mapped", "or"), Criteria(S.DIRECT[:3], "direct", "or")
    want = _rows(cohort.find_patients(cdm, *sides))
    changes = []
    for first in (0, 1):
        arrived, out, ck = (str(tmp_path / f"{name}{first}") for name in ("arrived", "out", "checkpoint"))
        for part in (first, 1 - first):
            for dom in DOMAINS:
                _arrive(spark, source, dom.table, arrived, part)
            streams.cohort_changes_stream(cdm, arrived, *sides, out, ck, max_files_per_trigger=2)
        assert _rows(streams.current_cohort(spark, out)) == want
        rows = spark.read.parquet(out).groupBy("person_id", "entered").count().collect()
        assert {r["count"] for r in rows} == {1}  # nobody is reported twice
        changes += rows
    assert any(not r.entered for r in changes)


def test_stream_of_a_cohort_that_needs_every_criterion(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    cdm = Cdm.from_parquet(spark, folder)
    streams.cohort_changes_stream(cdm, folder, S.INCLUDE_AND, S.DIRECT_AND, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert _rows(streams.current_cohort(spark, str(tmp_path / "out"))) == _rows(
        cohort.find_patients(cdm, S.INCLUDE_AND, S.DIRECT_AND))
