"""Results without a SQL statement, checked against brute force, exact counts or round trips."""

from __future__ import annotations

import os
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.functions.stats import exact_median
from cohortlens.operators import approx, cohort, profiling, quality, records
from cohortlens.sources import cdm as cdm_module
from cohortlens.sources.cdm import Cdm


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Cdm.from_parquet(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Cdm.from_parquet(spark, os.path.join(data_dir, "odd"))


def test_exact_median_equals_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(20_000)]      # one group, many ties
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]    # mean of middle two
    rows += [("odd", 3.0), ("odd", -1.0), ("odd", 8.0)]
    rows += [("nulls", None), ("nulls", None)]                               # no value: null median
    rows += [(None, 5.0), (None, 7.0)]                                       # a null key is a group
    rows += [("tie", 9_999_999.0)] * 5_000 + [("tie", 1.0), ("tie", 2.0)]     # median inside a tie
    rows += [("split", 1.0)] * 3 + [("split", 2.0)] * 3                      # middle pair differs
    df = spark.createDataFrame(rows, "k string, v double")
    # A coarse sketch makes the bracket wide, so the ranking step does real work.
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", accuracy=50).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        want[k] = statistics.median(vals) if vals else None
    assert got == want


def test_approx_person_counts_are_within_five_percent(small):
    exact = {(r.domain_id, r.concept_id): r.n_persons
             for r in profiling.concept_prevalence(small).collect()}
    est = {(r.domain_id, r.concept_id): r.approx_n_persons
           for r in approx.approx_concept_person_counts(small).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_approx_cohort_size_is_within_five_percent(small):
    include = [("ICD10CM", "A00.8"), ("SiteLab", "LAB-00000"), ("ATC", "A01A")]
    exact = cohort.find_patients(small, Criteria(tuple(include))).count()
    est = approx.approx_cohort_size(small, include).first().approx_persons
    assert abs(est - exact) <= 0.05 * exact


def test_approx_percentiles_are_within_the_rank_error(small):
    m = small.table("measurement").where(F.col("value_as_number").isNotNull())
    values: dict[int, list[float]] = {}
    for r in m.select("measurement_concept_id", "value_as_number").collect():
        values.setdefault(r[0], []).append(r[1])
    out = approx.approx_measurement_percentiles(small, accuracy=10_000).collect()
    assert {r.measurement_concept_id for r in out} == set(values)
    for r in out:
        vals = sorted(values[r.measurement_concept_id])
        n = len(vals)
        assert r.n_values == n
        for p, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            # The returned value must sit at a rank within n/accuracy (plus one) of p * n.
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = p * n
            slack = n / 10_000 + 1
            assert lo - slack <= target <= hi + slack


def test_condition_dedup_round_trip(odd):
    src = odd.table("condition_occurrence")
    out = quality.condition_dedup(odd)
    ids = [r[0] for r in out.select("condition_occurrence_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in src.select("condition_occurrence_id").distinct().collect()}
    # Every delivered row is one of the rows sent, unchanged.
    cond = [out[c].eqNullSafe(src[c]) for c in src.columns]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    assert out.join(src, on, "left_anti").count() == 0
    # An id whose rows are all identical keeps exactly that row.
    same = (src.groupBy("condition_occurrence_id")
            .agg(F.count_distinct(F.struct(*src.columns)).alias("v")).where("v = 1"))
    expected = src.join(same, "condition_occurrence_id", "left_semi").distinct()
    got = out.join(same, "condition_occurrence_id", "left_semi")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()),
                                                                 key=str)


def test_results_are_the_same_without_broadcasts(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    include = Criteria((("ICD10CM", "A00.8"), ("SiteLab", "LAB-00000"), ("ATC", "A01A")))
    every = Criteria((("ICD9Proc", "00.04"), ("SiteLab", "LAB-00002"), ("ATC", "A01")),
                     rule="and")

    def run():
        c = Cdm.from_parquet(spark, folder)
        return (sorted(r[0] for r in cohort.find_patients(c, include).collect()),
                sorted(r[0] for r in cohort.find_patients(c, every).collect()),
                sorted(map(tuple, profiling.concept_hierarchy_rollup(c).collect())),
                records.measurements(c).count())

    with_broadcast = run()
    monkeypatch.setattr(cdm_module, "BROADCAST_MAX_BYTES", 0)
    c = Cdm.from_parquet(spark, folder)
    assert not c.vocabulary_broadcastable()
    assert run() == with_broadcast


def test_repeated_rows_found_through_hashes_equal_direct_counts(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "odd")

    def run():
        c = Cdm.from_parquet(spark, folder)
        return (sorted(map(tuple, quality.validate_cdm(c).collect())),
                sorted(map(tuple, quality.duplicate_record_ids(c).collect())))

    direct = run()
    c = Cdm.from_parquet(spark, folder)
    assert {row[0]: row[3] for row in direct[0]} == {
        name: c.table(name).count() - c.table(name).distinct().count() for name in c.present}
    # Repeated keys too many to broadcast: the rows are filtered by a join.
    monkeypatch.setattr(cdm_module, "BROADCAST_MAX_BYTES", 0)
    assert run() == direct


def test_condition_dedup_is_the_same_without_broadcasts(odd, monkeypatch):
    split = sorted(map(tuple, quality.condition_dedup(odd).collect()), key=str)
    monkeypatch.setattr(cdm_module, "BROADCAST_MAX_BYTES", 0)
    grouped = sorted(map(tuple, quality.condition_dedup(odd).collect()), key=str)
    assert split == grouped


def test_rollup_deals_records_into_more_parts_as_they_grow(small, monkeypatch):
    whole = sorted(map(tuple, profiling.concept_hierarchy_rollup(small).collect()))
    monkeypatch.setattr(profiling, "RECORDS_PER_PART", 200)
    parts = profiling.record_concepts(small).where("concept_id is not null").count() // 200 + 1
    rollup = profiling.concept_hierarchy_rollup(small)
    plan = rollup._jdf.queryExecution().executedPlan().toString()
    assert parts > 1 and re.search(rf"hashpartitioning\(person_id#\d+L?, {parts}\)", plan)
    assert sorted(map(tuple, rollup.collect())) == whole
