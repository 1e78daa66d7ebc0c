"""Tables laid out by person: extractions leave the records where they are and give the same rows."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from cohortlens.operators import records, timeline
from cohortlens.operators.approx import add_cohort_summaries, approx_cohort_overlap
from cohortlens.operators.cohort import cohort_overlap
from cohortlens.plans import standard as S
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def cdm(spark, data_dir):
    return Cdm.from_parquet(spark, os.path.join(data_dir, "sf0.001"))


def _moved(df) -> list[str]:
    """What the plan's shuffles read, each as the text of the plan below it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines, found = plan.splitlines(), []
    for i, line in enumerate(lines):
        if re.search(r"\bExchange hashpartitioning", line):
            depth = len(re.match(r"[\s:+\-|]*", line).group())
            below = []
            for later in lines[i + 1:]:
                if len(re.match(r"[\s:+\-|]*", later).group()) <= depth:
                    break
                below.append(later)
            found.append("\n".join(below))
    return found


def test_a_large_cohort_is_extracted_without_moving_records(spark, cdm, tmp_path, monkeypatch):
    name = f"by_person_{uuid.uuid4().hex[:8]}"
    laid = timeline.lay_out_by_person(cdm, name, str(tmp_path), buckets=8)
    persons = cdm.table("person").where("person_id % 2 = 0").select("person_id")
    monkeypatch.setattr(Cdm, "small_if_counted", lambda self, df, row_bytes: df)  # as for a cohort too large to broadcast
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for extract, table in ((records.measurements, "measurement"), (records.encounters, "visit_occurrence")):
            found = extract(laid, persons)
            assert not [below for below in _moved(found) if table in below]
            assert [below for below in _moved(extract(cdm, persons)) if table in below]  # so the plans are told apart
            assert sorted(map(str, found.collect())) == sorted(map(str, extract(cdm, persons).collect()))
        timeline.store_timelines(cdm, f"{name}.histories", f"{tmp_path}/histories", 8)
        read = timeline.stored_timelines(spark, f"{name}.histories", persons)
        assert not [below for below in _moved(read) if "histories" in below]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    alone = timeline.timeline(cdm, persons)
    assert sorted(map(str, read.select(alone.columns).collect())) == sorted(map(str, alone.collect()))


def test_summaries_of_parts_merge(spark, cdm, tmp_path):
    for part in (0, 1, 2):
        third = Cdm(spark, {t: cdm.table(t) for t in ("concept", "concept_relationship", "concept_ancestor")} | {
            d.table: cdm.table(d.table).where(F.crc32(F.col(d.record_id).cast("string")) % 3 == part) for d in DOMAINS})
        add_cohort_summaries(third, S.OVERLAP | {"nobody": (("ATC", "unknown"),), "no one": (("ATC", "unknown"),)}, str(tmp_path))
    exact = {(r.name_a, r.name_b): (r.n_both, r.n_a - r.n_both, r.n_b - r.n_both) for r in cohort_overlap(cdm, S.OVERLAP).collect()}
    got = {(r.name_a, r.name_b): tuple(r)[2:] for r in approx_cohort_overlap(cdm, str(tmp_path)).collect()}
    assert len(got) == 15 and got["no one", "nobody"] == (0, 0, 0)
    for pair, (both, only_a, only_b) in exact.items():
        assert all(abs(x - y) <= 0.05 * (both + only_a + only_b) for x, y in zip(got[pair], (both, only_a, only_b)))
