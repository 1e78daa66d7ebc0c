"""Cohort searches from the person index equal searches over the records; results appear as a whole."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators import cohort
from cohortlens.operators.person_index import (CohortDefinition, add_to_person_index, cohort_bitmaps, cohort_persons,
                                               concept_bitmaps, publish_cohort_library, read_person_index)
from cohortlens.plans import publishing
from cohortlens.plans import standard as S
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm

NOTHING = Criteria((("ICD10CM", "not a code"),))
LIBRARY = [
    CohortDefinition("or", S.INCLUDE_OR), CohortDefinition("OR ", S.INCLUDE_OR),
    CohortDefinition("and", S.INCLUDE_AND, S.EXCLUDE_OR), CohortDefinition("less", S.INCLUDE_OR, S.EXCLUDE_OR),
    CohortDefinition("direct", S.DIRECT_OR, S.EXCLUDE_OR), CohortDefinition("direct all", S.DIRECT_AND, S.INCLUDE_AND),
    CohortDefinition("unknown", NOTHING, S.EXCLUDE_OR), CohortDefinition("less nothing", S.DIRECT_AND, NOTHING),
]


@pytest.fixture(scope="module")
def cdm(spark, data_dir):
    """Tables with nulls, repeated rows and repeated keys."""
    return Cdm.from_parquet(spark, os.path.join(data_dir, "odd"))


def test_library_equals_each_search_alone(spark, cdm, tmp_path):
    add_to_person_index(cdm, f"{tmp_path}/index")
    # The records are not there to read any more.
    blind = Cdm(spark, {t: cdm.table(t) for t in ("concept", "concept_relationship", "concept_ancestor")})
    run = publish_cohort_library(blind, f"{tmp_path}/index", LIBRARY, f"{tmp_path}/library")
    members = publishing.published(spark, run, "members").collect()
    counts = {r.cohort_name: tuple(r)[1:] for r in publishing.published(spark, run, "outcomes").collect()}
    assert len(members) == len(set(members))
    for d in LIBRARY:
        want = {r.person_id for r in cohort.find_patients(cdm, d.include, d.exclude).collect()}
        assert {r.person_id for r in members if r.cohort_name == d.name} == want, d.name
        assert counts[d.name] == tuple(cohort.search_outcome(cdm, d.include, d.exclude).first()), d.name


def test_records_added_later_count(spark, cdm, tmp_path):
    for part in (0, 1):
        half = Cdm(spark, {d.table: cdm.table(d.table).where(F.crc32(F.col(d.record_id).cast("string")) % 2 == part)
                           for d in DOMAINS})
        add_to_person_index(half, str(tmp_path))
    found = cohort_persons(cohort_bitmaps(cdm, read_person_index(cdm, str(tmp_path)), LIBRARY[2:4])).collect()
    for d in LIBRARY[2:4]:
        want = {r.person_id for r in cohort.find_patients(cdm, d.include, d.exclude).collect()}
        assert {r.person_id for r in found if r.cohort_name == d.name} == want


def test_every_person_id_comes_back(spark):
    ids = [-70_000, -32_768, -1, 0, 1, 2, 31, 32, 33, 32_767, 32_768, 32_769, 10 ** 12]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").groupBy(F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("inc"))
    from cohortlens.operators.person_index import WORDS, _word
    kept = rows.select(F.lit("c").alias("cohort_name"), "bucket",
                       F.expr(f"transform(sequence(0, {WORDS - 1}), word -> {_word('inc')})").alias("kept"))
    assert sorted(r.person_id for r in cohort_persons(kept).collect()) == ids


def test_a_stopped_run_leaves_no_result(spark, tmp_path, monkeypatch):
    frames = {name: spark.range(3) for name in ("a", "b", "c")}
    writes = []

    def failing(stop):
        broken = dict(frames)
        broken[stop] = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
        return broken

    for stop in frames:
        with pytest.raises(Exception):
            publishing.publish(spark, str(tmp_path), failing(stop))
        assert publishing.complete_runs(spark, str(tmp_path)) == []
    monkeypatch.setattr(publishing, "complete", lambda *a: writes.append(a))  # stopped just before the manifest
    left = publishing.publish(spark, str(tmp_path), frames)
    assert writes and publishing.complete_runs(spark, str(tmp_path)) == []
    with pytest.raises(FileNotFoundError):
        publishing.published(spark, left, "a")
    monkeypatch.undo()
    run = publishing.publish(spark, str(tmp_path), frames)
    assert publishing.complete_runs(spark, str(tmp_path)) == [run]
    assert publishing.published(spark, run, "b").count() == 3


def test_names_must_differ(cdm):
    with pytest.raises(ValueError):
        cohort_bitmaps(cdm, None, [LIBRARY[0], LIBRARY[0]])


def test_bitmaps_are_made_where_their_records_are_and_not_shuffled(cdm):
    plan = concept_bitmaps(cdm)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_search_passes_over_concepts_that_nobody_asks_for(spark, cdm, tmp_path):
    add_to_person_index(cdm, str(tmp_path))
    plan = cohort_bitmaps(cdm, read_person_index(cdm, str(tmp_path)), LIBRARY[:1])._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"concept_id#\d+L? >= \d+", plan) and re.search(r"concept_id#\d+L? <= \d+", plan)


def test_library_that_finds_nothing_has_zeros(spark, cdm, tmp_path):
    add_to_person_index(cdm, f"{tmp_path}/index")
    run = publish_cohort_library(cdm, f"{tmp_path}/index", [CohortDefinition("none", NOTHING)], f"{tmp_path}/library")
    assert publishing.published(spark, run, "members").count() == 0
    assert [tuple(r) for r in publishing.published(spark, run, "outcomes").collect()] == [("none", 0, 0, 0, 0)]
    assert {tuple(r) for r in publishing.published(spark, run, "manifest").collect()} == {("members", 0), ("outcomes", 1)}
