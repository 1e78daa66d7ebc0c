"""Study designs and the cleaning job on small made-up tables, with hand-worked answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from cohortlens.operators import studies
from cohortlens.operators.cleaning import clean_cdm
from cohortlens.runtime import scratch_path
from cohortlens.schema import TABLE_COLUMNS, ddl
from cohortlens.sources.cdm import Cdm
from tiny import ANCESTORS, ATC, CONCEPTS, D, E, LAB, drug, lab, rows, tiny_cdm, ts

def test_baseline_counts_only_the_days_before_index(spark, base):
    cdm = base.with_table("measurement", rows(spark, "measurement", lab(1, ts(2020, 1, 11)))).with_table(
        "condition_occurrence", rows(spark, "condition_occurrence", *[
            dict(condition_occurrence_id=i, person_id=1, condition_concept_id=c, condition_start_datetime=t)
            for i, c, t in [(1, 2, ts(2020, 1, 10)), (1, 2, ts(2020, 1, 10)), (2, 2, ts(2020, 1, 1)),
                            (3, 3, ts(2020, 1, 11)), (4, 4, ts(2019, 12, 31)), (5, 0, ts(2020, 1, 9))]]))
    got = studies.cohort_baseline_features(cdm, [LAB], lookback_days=10).collect()
    assert [tuple(r) for r in got] == [(1, "Condition", 2, 2, 1)]
    longer = studies.cohort_baseline_features(cdm, [LAB], lookback_days=11).collect()
    assert sorted(tuple(r) for r in longer) == [(1, "Condition", 2, 2, 1), (1, "Condition", 4, 1, 11)]


def test_survival_keeps_persons_at_risk_on_the_day_they_are_last_seen(spark, base):
    start = ts(2020, 1, 1)
    seen = [lab(p, start) for p in range(1, 6)] + [lab(2, ts(2020, 1, 6), 20), lab(3, ts(2020, 1, 21), 30)]
    deaths = [(1, dt.date(2020, 1, 6)), (4, dt.date(2020, 1, 11)), (4, dt.date(2020, 3, 1)),
              (5, dt.date(2019, 12, 1))]
    cdm = base.with_table("measurement", rows(spark, "measurement", *seen)).with_table(
        "death", rows(spark, "death", *[dict(person_id=p, death_date=d) for p, d in deaths]))
    got = sorted(tuple(r) for r in studies.cohort_survival(cdm, [LAB]).collect())
    # Person 5 died before the index day; person 2 is last seen on day 5, when person 1 dies.
    assert got == [(5, 4, 1, 0.75), (10, 2, 1, 0.375)]
    assert studies.cohort_survival(base, [LAB]).collect() == []


@pytest.mark.parametrize("k, expected", [(1, 3), (2, 6), (4, 8)])
def test_controls_are_dealt_evenly_and_used_once(spark, base, k, expected):
    people = [dict(person_id=p, gender_concept_id=10, year_of_birth=1980) for p in range(1, 12)]
    people += [dict(person_id=20, gender_concept_id=0, year_of_birth=1980),
               dict(person_id=21, gender_concept_id=10, year_of_birth=1981)]
    cohort = [lab(p, ts(2020)) for p in (1, 2, 3, 21, 99)]

    def matched(order):
        cdm = base.with_table("person", rows(spark, "person", *order).repartition(3)).with_table(
            "measurement", rows(spark, "measurement", *cohort))
        return sorted(tuple(r) for r in studies.matched_controls(cdm, [LAB], k).collect())

    got = matched(people)
    controls, per_case = [c for c, _ in got], Counter(case for _, case in got)
    assert len(controls) == len(set(controls)) == expected
    assert set(controls) <= set(range(4, 12)) and set(per_case) == {1, 2, 3}
    assert max(per_case.values()) <= k and max(per_case.values()) - min(per_case.values()) <= 1
    assert matched(people[::-1]) == got


def test_matched_controls_needs_a_positive_k(base):
    with pytest.raises(ValueError):
        studies.matched_controls(base, [LAB], 0)


def test_eras_join_exposures_up_to_the_gap(spark, base):
    concepts = CONCEPTS + [(30, "ingredient", "Drug", "RxNorm", "Ingredient", "S", "R30", None)]
    cdm = base.with_table("concept", spark.createDataFrame(
        [(i, n, d, v, c, s, code, D, E, r) for i, n, d, v, c, s, code, r in concepts], ddl("concept")))
    cdm = cdm.with_table("concept_ancestor", spark.createDataFrame(
        ANCESTORS + [(30, 9, 1, 1), (30, 30, 0, 0)], ddl("concept_ancestor")))
    cdm = cdm.with_table("drug_exposure", rows(
        spark, "drug_exposure",
        drug(1, 1, ts(2020, 1, 1), end=ts(2020, 3, 1)),
        drug(1, 1, ts(2020, 1, 1), end=ts(2020, 3, 1)),
        drug(2, 1, ts(2020, 1, 5), supply=2),                      # inside the first
        drug(3, 1, ts(2020, 3, 31), end=ts(2020, 1, 1), supply=0, concept=30),  # 30 days after the first ends
        drug(4, 1, ts(2020, 5, 1)),                                # 31 days later: a new era
        drug(5, 1, ts(2020, 5, 1), concept=12)))                   # under no ingredient
    path = scratch_path(spark, "eras")
    got = sorted(tuple(r) for r in studies.drug_eras(cdm, 30, path).collect())
    assert got == [(1, 30, dt.date(2020, 1, 1), dt.date(2020, 3, 31), 3),
                   (1, 30, dt.date(2020, 5, 1), dt.date(2020, 5, 1), 1)]


def test_pathways_follow_first_starts_after_index(spark, base):
    cdm = base.with_table("measurement", rows(
        spark, "measurement", *[lab(p, ts(2020, 1, 10)) for p in (1, 2, 3, 4)])).with_table(
        "drug_exposure", rows(spark, "drug_exposure", drug(1, 1, ts(2020, 1, 10)), drug(2, 2, ts(2020, 1, 9)),
                              drug(3, 3, ts(2020, 1, 9)), drug(4, 3, ts(2020, 2, 1)), drug(5, 9, ts(2021))))
    got = studies.treatment_pathways(cdm, [LAB], {"b": [ATC], "a": [ATC], "none": [("ATC", "X")]})
    assert sorted(tuple(r) for r in got.collect()) == [("", 2), ("a+b", 2)]
    with pytest.raises(ValueError):
        studies.treatment_pathways(cdm, [LAB], {})


def test_cleaning_accounts_for_every_row_and_is_stable(spark, base):
    visits = [dict(visit_occurrence_id=i, person_id=p, visit_source_value=v) for i, p, v in [
        (1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 1, None), (2, 1, "a"), (3, 7, "a"), (3, 7, "a"),
        (4, 7, "a"), (4, 1, "a")]]
    cdm = base.with_table("person", rows(spark, "person", dict(person_id=1))).with_table(
        "visit_occurrence", rows(spark, "visit_occurrence", *visits))
    path = scratch_path(spark, "cleaned")
    report = {r.table_name: tuple(r)[1:] for r in clean_cdm(cdm, path).collect()}
    assert len(report) == 8
    assert report["visit_occurrence"] == (9, 2, 2, 2, 3)
    assert report["death"] == (0, 0, 0, 0, 0)
    removed = spark.read.parquet(f"{path}/quarantine/visit_occurrence")
    assert Counter(r.reason for r in removed.collect()) == {"orphan": 2, "conflict": 2}

    cleaned = Cdm.from_parquet(spark, f"{path}/clean")
    assert len(cleaned.present) == 12
    assert spark.read.parquet(f"{path}/clean/visit_occurrence").dtypes == cdm.table("visit_occurrence").dtypes
    again = clean_cdm(cleaned, scratch_path(spark, "cleaned"))
    assert all(r.n_in == r.n_clean for r in again.collect())


def test_cleaning_judges_rows_without_id_or_person(spark, base):
    visits = [dict(visit_occurrence_id=i, person_id=p, visit_source_value=v) for i, p, v in [
        (None, 1, "a"), (None, 1, "a"), (None, 1, "b"), (None, None, "a"), (1, None, "a"), (2, None, None),
        (2, None, None), (3, 1, None)]]
    persons = [dict(person_id=1), dict(person_id=1), dict(person_id=2)]
    cdm = base.with_table("person", rows(spark, "person", *persons)).with_table(
        "visit_occurrence", rows(spark, "visit_occurrence", *visits))
    path = scratch_path(spark, "cleaned")
    report = {r.table_name: tuple(r)[1:] for r in clean_cdm(cdm, path).collect()}
    assert report["visit_occurrence"] == (8, 2, 3, 1, 2)

    def written(part, *more):
        found = spark.read.parquet(f"{path}/{part}/visit_occurrence")
        return Counter(tuple(r) for r in found.select("visit_occurrence_id", "person_id", "visit_source_value", *more).collect())

    assert written("clean") == Counter([(None, 1, "b"), (3, 1, None)])
    assert written("quarantine", "reason") == Counter([
        (None, 1, "a", "conflict"), (None, None, "a", "orphan"), (1, None, "a", "orphan"), (2, None, None, "orphan")])


def test_cleaning_reads_each_row_three_times_at_most(spark, base):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    visits = rows(spark, "visit_occurrence", *[dict(visit_occurrence_id=i // 2 if i < 4 else i, person_id=i % 3)
                                               for i in range(20)]).collect()
    # Rows are counted whenever they are read.
    counted = spark.createDataFrame(spark.sparkContext.parallelize(visits, 2).map(seen), ddl("visit_occurrence"))
    cdm = base.with_table("person", rows(spark, "person", dict(person_id=0), dict(person_id=1))).with_table(
        "visit_occurrence", counted)
    report = {r.table_name: tuple(r)[1:] for r in clean_cdm(cdm, scratch_path(spark, "cleaned")).collect()}
    assert report["visit_occurrence"][0] == 20
    assert read.value <= 3 * 20


def test_clean_copy_keeps_columns_that_the_model_does_not_know(spark, data_dir):
    delivered, out = scratch_path(spark, "delivered"), scratch_path(spark, "clean")
    for table in TABLE_COLUMNS:
        rows_ = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        if table == "death":
            rows_ = rows_.selectExpr("*", "cast(person_id as int) as batch_no").withColumnRenamed("death_date", "Death_Date")
        rows_.write.parquet(f"{delivered}/{table}")
    clean_cdm(Cdm.from_parquet(spark, delivered, as_delivered=True), out)
    for table in TABLE_COLUMNS:
        kinds = [spark.read.parquet(f"{where}/{table}").dtypes for where in (delivered, f"{out}/clean")]
        assert kinds[0] == kinds[1]
