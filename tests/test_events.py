"""Sequences, new cases, readmissions, drug signals and recovered codes on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators import events
from cohortlens.operators.source_codes import recover_source_concepts
from cohortlens.runtime import scratch_path
from cohortlens.schema import ddl
from cohortlens.sources.cdm import Cdm
from tiny import ATC, CONCEPTS, D, E, LAB, drug, lab, rows, ts


def got(df):
    return sorted(tuple(r) for r in df.collect())


def condition(record, person, concept, start, **more):
    return dict(condition_occurrence_id=record, person_id=person, condition_concept_id=concept,
                condition_start_datetime=start, **more)


def visit(record, person, start, end=None, concept=20):
    return dict(visit_occurrence_id=record, person_id=person, visit_concept_id=concept, visit_start_datetime=start,
                visit_end_datetime=end)


def with_concept(spark, cdm, *more):
    concepts = [(i, n, d, v, c, s, code, D, E, r) for i, n, d, v, c, s, code, r in [*CONCEPTS, *more]]
    return cdm.with_table("concept", spark.createDataFrame(concepts, ddl("concept")))


def test_sequence_counts_pairs_of_days_within_the_limits(spark, base):
    cdm = base.with_table("measurement", rows(
        spark, "measurement", lab(1, ts(2020, 1, 1)), lab(1, ts(2020, 1, 1)), lab(1, ts(2020, 1, 5), 7),
        lab(2, ts(2020, 1, 10)), lab(3, ts(2020, 1, 1)))).with_table("drug_exposure", rows(
            spark, "drug_exposure", drug(1, 1, ts(2020, 1, 6)), drug(2, 1, ts(2020, 1, 11)), drug(3, 2, ts(2020, 1, 9)),
            drug(4, 3, ts(2020, 1, 1)), drug(5, 3, None)))
    day = dt.date(2020, 1, 1)
    assert got(events.find_patients_in_sequence(cdm, [LAB], [ATC], 1, 6)) == [(1, day, day + dt.timedelta(5), 3)]
    assert got(events.find_patients_in_sequence(cdm, [LAB], [ATC], 0, 4)) == [
        (1, day + dt.timedelta(4), day + dt.timedelta(5), 1), (3, day, day, 1)]
    # The same criteria twice: persons with two such days.
    assert got(events.find_patients_in_sequence(cdm, [LAB], [LAB])) == [(1, day, day + dt.timedelta(4), 1)]
    with pytest.raises(ValueError):
        events.find_patients_in_sequence(cdm, [LAB], [ATC], 5, 4)


def test_visits_sharing_days_are_one_stay(spark, base):
    cdm = with_concept(spark, base, (20, "Inpatient Visit", "Visit", "Visit", "Visit", "S", "IP", None))
    cdm = cdm.with_table("visit_occurrence", rows(
        spark, "visit_occurrence", visit(1, 1, ts(2020, 1, 1), ts(2020, 1, 9)), visit(2, 1, ts(2020, 1, 3), ts(2020, 1, 2)),
        visit(3, 1, ts(2020, 1, 9), ts(2020, 1, 10)), visit(3, 1, ts(2020, 1, 9), ts(2020, 1, 10)),
        visit(4, 1, ts(2020, 2, 9)), visit(5, 1, ts(2020, 3, 11)), visit(6, 1, ts(2020, 1, 20), concept=16),
        visit(7, None, ts(2020, 1, 1)))).with_table("death", rows(
            spark, "death", dict(person_id=1, death_date=dt.date(2020, 3, 11)), dict(person_id=1, death_date=dt.date(2021, 1, 1))))
    first, second, third = dt.date(2020, 1, 1), dt.date(2020, 2, 9), dt.date(2020, 3, 11)
    assert got(events.hospital_readmissions(cdm)) == [
        (1, first, dt.date(2020, 1, 10), 3, second, True), (1, second, second, 1, third, False), (1, third, third, 1, None, None)]


def test_persons_are_at_risk_from_washout_to_case(spark, base):
    cdm = base.with_table("person", rows(
        spark, "person", *[dict(person_id=i, gender_concept_id=10, year_of_birth=1990) for i in (1, 1, 2, 3, 4)]))
    cdm = cdm.with_table("condition_occurrence", rows(
        spark, "condition_occurrence", *[condition(i, i, 17, ts(2018, 12, 1)) for i in (1, 2, 3)],
        *[condition(10 + i, i, 17, ts(2020, 1, 2)) for i in (1, 2, 3)])).with_table("measurement", rows(
            # Person 1 becomes a case on the second day of 2020; person 3 is found, but nobody knows when.
            spark, "measurement", lab(1, ts(2020, 1, 2)),
            dict(measurement_id=3, person_id=3, measurement_concept_id=12, measurement_date=dt.date(2019, 1, 1))))
    found = got(events.incidence_rates(cdm, [LAB], washout_days=365))
    assert [r[:6] for r in found] == [(2019, 10, 20, 2, 62, 0), (2020, 10, 30, 2, 4, 1)]
    assert found[1][6] == pytest.approx(365250 / 4)


def test_signals_count_first_beginnings_on_either_side(spark, base):
    cdm = with_concept(spark, base, (21, "made-up ingredient", "Drug", "RxNorm", "Ingredient", "S", "I21", None))
    cdm = cdm.with_table("concept_ancestor", spark.createDataFrame([(21, 9, 1, 1), (21, 21, 0, 0)], ddl("concept_ancestor")))
    cdm = cdm.with_table("drug_exposure", rows(spark, "drug_exposure", *[
        drug(i, i, ts(2020, 1, 1), concept=9) for i in range(1, 7)], drug(9, 1, ts(2021, 1, 1), concept=21)))
    cdm = cdm.with_table("condition_occurrence", rows(
        spark, "condition_occurrence", condition(1, 1, 2, ts(2020, 12, 31)), condition(2, 2, 2, ts(2019, 12, 31)),
        condition(3, 3, 2, ts(2020, 1, 1)), condition(4, 4, 2, ts(2021, 1, 1)), condition(5, 5, 2, ts(2020, 1, 2)),
        condition(6, 5, 2, ts(2020, 6, 1)), condition(7, 5, 0, ts(2020, 1, 2)), condition(8, 6, 3, ts(2020, 1, 3))))
    assert sorted(map(tuple, events.drug_condition_signals(cdm).collect())) == [(21, 2, 2, 1, 2.0), (21, 3, 1, 0, None)]


def test_recovered_codes_fill_only_what_was_missing(spark, base):
    cdm = base.with_table("condition_occurrence", rows(
        spark, "condition_occurrence",
        *[condition(i, 1, concept, ts(2020), condition_source_value=text, condition_source_concept_id=source)
          for i, concept, text, source in [
              (1, 0, " c.1 ", None), (2, 3, "C1", 0), (3, 0, "C1", 6), (4, 0, "z9", 0), (5, None, "..", None),
              (6, 0, None, None), (7, None, "z.9", 7)]]))
    # The only candidate of C1 maps to two valid standard concepts, so no standard concept follows from it.
    path = scratch_path(spark, "recovered")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in recover_source_concepts(cdm, path).collect()}
    assert report == {("Condition", " c.1 "): (1, 1, 1, None), ("Condition", "C1"): (1, 1, 1, None),
                      ("Condition", "z9"): (1, 2, None, None), ("Condition", ".."): (1, 0, None, None)}

    def stored(where):
        filled = Cdm.from_parquet(spark, where).table("condition_occurrence")
        return got(filled.select("condition_occurrence_id", "condition_source_concept_id", "condition_concept_id")
                   .na.fill(-1))

    assert stored(path) == [(1, 1, 0), (2, 1, 3), (3, 6, 0), (4, 0, 0), (5, -1, -1), (6, -1, 0), (7, 7, -1)]
    # With one standard concept, it is filled in too.
    one = cdm.with_table("concept_relationship", spark.createDataFrame([(1, 2, "Maps to", D, E, None)], ddl("concept_relationship")))
    again = scratch_path(spark, "recovered")
    recover_source_concepts(one, again)
    assert stored(again)[:3] == [(1, 1, 2), (2, 1, 3), (3, 6, 0)]
