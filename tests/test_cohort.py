"""Cohort-search rules on the tiny hand-made instance, with hand-derived answers."""

from __future__ import annotations

import pytest

from cohortlens.functions.criteria import Criteria
from cohortlens.operators import cohort, records, vocabulary
from tiny import tiny_cdm

C1 = ("ICD10CM", "C1")
LAB = ("SiteLab", "LAB1")
ATC = ("ATC", "A01")


@pytest.fixture(scope="module")
def cdm(spark):
    return tiny_cdm(spark)


def persons(df):
    return sorted(r.person_id for r in df.collect())


def test_mapped_or_reaches_synonyms_descendants_and_other_domains(cdm):
    # C1 -> standard 2 (relationship with null validity) and 4 (an observation
    # concept); 2 has descendant 3; the deprecated target 5 is not a seed.
    assert persons(cohort.find_patients(cdm, [C1])) == [100, 101, 104, 107]


def test_and_counts_a_criterion_only_in_its_own_domain(cdm):
    assert persons(cohort.find_patients(cdm, [C1], rule="and")) == [100, 101, 107]
    assert persons(cohort.find_patients(cdm, [C1, LAB], rule="and")) == [100]
    assert persons(cohort.find_patients(cdm, [C1, LAB], rule="or")) == [100, 101, 104, 105, 107]


def test_and_ignores_unmapped_pairs_but_never_meets_other_domains(cdm):
    assert persons(cohort.find_patients(cdm, [C1, ("ATC", "NOPE")], rule="and")) == [100, 101, 107]
    assert persons(cohort.find_patients(cdm, [C1, ("Gender", "G10")], rule="and")) == []


def test_direct_searches_recorded_source_concepts_in_the_own_domain(cdm):
    # Observation row 1 also records source concept 1, but concept 1 is a
    # condition, so only the condition table is searched.
    assert persons(cohort.find_patients(cdm, [C1], strategy="direct")) == [100]


def test_code_in_two_vocabularies_keyed_by_pair(cdm):
    both = [("ICD10CM", "Z9"), ("ICD9CM", "Z9")]
    assert persons(cohort.find_patients(cdm, both, strategy="direct", rule="and")) == [107]
    assert persons(cohort.find_patients(cdm, both, strategy="direct", rule="or")) == [101, 107]
    # Mapped: the only relationship of Z9 is deprecated and ICD10CM is not a
    # standard vocabulary, so nothing is searchable.
    assert persons(cohort.find_patients(cdm, [("ICD10CM", "Z9")])) == []


def test_classification_codes_stay_seeds(cdm):
    assert persons(cohort.find_patients(cdm, [ATC])) == [100, 106]


def test_exclusion(cdm):
    assert persons(cohort.find_patients(cdm, [C1], [ATC])) == [101, 104, 107]
    assert persons(cohort.find_patients(cdm, [C1], [C1])) == []
    assert persons(cohort.find_patients(cdm, [C1], [("ATC", "NOPE")])) == [100, 101, 104, 107]
    mixed = cohort.find_patients(cdm, Criteria((C1,), "mapped", "or"),
                                 Criteria((("ICD10CM", "Z9"),), "direct", "or"))
    assert persons(mixed) == [100, 104]


def test_laws(cdm):
    for crit in ([C1], [C1, LAB], [C1, LAB, ATC]):
        any_ = set(persons(cohort.find_patients(cdm, crit)))
        all_ = set(persons(cohort.find_patients(cdm, crit, rule="and")))
        assert all_ <= any_
    assert set(persons(cohort.find_patients(cdm, [C1]))) <= set(
        persons(cohort.find_patients(cdm, [C1, ATC])))


def test_search_outcome(cdm):
    row = cohort.search_outcome(cdm, [C1], [ATC]).first().asDict()
    assert row == {"included": 4, "excluded": 2, "overlap": 1, "final": 3}
    row = cohort.search_outcome(cdm, [C1], [("ATC", "NOPE")]).first().asDict()
    assert row == {"included": 4, "excluded": 0, "overlap": 0, "final": 4}


def test_concept_counts_and_sizes(cdm):
    counts = {(r.domain_id, r.concept_id): r.pt_count for r in cohort.concept_counts(cdm, [C1]).collect()}
    assert counts == {("Condition", 3): 1, ("Condition", 2): 3, ("Observation", 4): 2}
    sizes = {r.domain_id: (r.n_persons, r.n_records)
             for r in cohort.cohort_size_by_domain(cdm, [C1]).collect()}
    assert sizes == {"Condition": (3, 5), "Observation": (2, 2), "Measurement": (0, 0),
                     "Drug": (0, 0), "Device": (0, 0), "Procedure": (0, 0)}


def test_index_date(cdm):
    rows = {r.person_id: (r.index_datetime.year, r.n_hits)
            for r in cohort.cohort_index_date(cdm, [C1]).collect()}
    assert rows == {100: (2018, 3), 101: (2019, 1), 104: (2018, 1), 107: (2014, 2)}


def test_overlap(cdm):
    rows = {(r.name_a, r.name_b): (r.n_a, r.n_b, r.n_both) for r in
            cohort.cohort_overlap(cdm, {"c": [C1], "d": [ATC], "e": [C1]}).collect()}
    assert rows == {("c", "d"): (4, 2, 1), ("c", "e"): (4, 4, 4), ("d", "e"): (2, 4, 1)}


def test_vocabulary_steps(cdm):
    syn = sorted(tuple(r) for r in vocabulary.expand_synonyms(cdm, [C1]).collect())
    assert syn == [(1, 2, "Maps to"), (1, 4, "Maps to"), (1, 5, "Maps to")]
    desc = sorted(tuple(r) for r in vocabulary.expand_descendants(cdm, [C1]).collect())
    assert desc == [(2, 2), (2, 3), (4, 4), (5, 3)]
    unmapped = sorted(tuple(r) for r in vocabulary.unmapped_criteria(
        cdm, [C1, ("ICD10CM", "OLD"), ("icd10cm", "C1"), ("SNOMED", "S17")]).collect())
    assert unmapped == [("ICD10CM", "OLD"), ("SNOMED", "S17"), ("icd10cm", "C1")]


def test_sides_with_different_rules_in_one_pass(cdm):
    c1_all = Criteria((C1,), "mapped", "and")          # 100, 101, 107
    atc_all = Criteria((ATC,), "mapped", "and")        # 100, 106 (the branded drug is a Drug)
    nothing_all = Criteria((("ATC", "NOPE"),), "mapped", "and")
    assert persons(cohort.find_patients(cdm, c1_all, atc_all)) == [101, 107]
    assert persons(cohort.find_patients(cdm, Criteria((C1, LAB), "mapped", "and"), [ATC])) == []
    # An 'and' exclusion that maps nothing removes no one.
    assert persons(cohort.find_patients(cdm, [C1], nothing_all)) == [100, 101, 104, 107]
    row = cohort.search_outcome(cdm, c1_all, atc_all).first().asDict()
    assert row == {"included": 3, "excluded": 2, "overlap": 1, "final": 2}
    row = cohort.search_outcome(cdm, [C1]).first().asDict()
    assert row == {"included": 4, "excluded": 0, "overlap": 0, "final": 4}


def test_overlap_of_many_cohorts(cdm):
    named = {f"c{i:02}": [C1] if i % 2 else [ATC] for i in range(70)}
    few = {(r.name_a, r.name_b): (r.n_a, r.n_b, r.n_both) for r in
           cohort.cohort_overlap(cdm, {"c00": [ATC], "c01": [C1]}).collect()}
    many = {(r.name_a, r.name_b): (r.n_a, r.n_b, r.n_both) for r in
            cohort.cohort_overlap(cdm, named).collect()}
    assert len(many) == 70 * 69 // 2
    assert many["c00", "c69"] == many["c00", "c01"] == few["c00", "c01"]


def test_extraction_for_a_searched_cohort_does_not_shuffle_records(cdm):
    found = cohort.find_patients(cdm, [C1])
    plan = records.measurements(cdm, found)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "strategy=broadcast" in plan
    # The search was run once: the ids are read back, not searched again.
    assert "concept_ancestor" not in plan


def test_overlap_with_a_cohort_that_maps_nothing(cdm):
    rows = {(r.name_a, r.name_b): (r.n_a, r.n_b, r.n_both) for r in
            cohort.cohort_overlap(cdm, {"c": [C1], "z": [("ATC", "NOPE")]}).collect()}
    assert rows == {("c", "z"): (4, 0, 0)}


def test_follow_up_ends_at_death_or_last_record(cdm):
    rows = {r.person_id: (str(r.follow_up_end), r.follow_up_days)
            for r in cohort.cohort_follow_up(cdm, [C1]).collect()}
    # 100: index 2018-01-01, last record 2021, earliest of two death dates 2019-05-01.
    # 101: index and last record on 2019-01-01 (its visit ends before it starts).
    # 104: a single observation.  107: index 2014-01-01, last record 2015-01-01.
    assert rows == {100: ("2019-05-01", 485), 101: ("2019-01-01", 0), 104: ("2018-01-01", 0),
                    107: ("2015-01-01", 365)}


def test_characterization_against_the_population(cdm):
    # Cohort: 100, 101, 104, 107 of the 8 persons.  Concept 5 is held by 102 only,
    # outside the cohort, so it has no row.
    rows = {(r.domain_id, r.concept_id): (r.n_cohort_persons, r.n_persons, r.cohort_proportion,
                                          r.population_proportion, r.enrichment)
            for r in cohort.cohort_characterization(cdm, cohort.find_patients(cdm, [C1])).collect()}
    assert rows == {
        ("Condition", 2): (3, 3, 0.75, 0.375, 2.0),
        ("Condition", 3): (1, 1, 0.25, 0.125, 2.0),
        ("Observation", 4): (2, 2, 0.5, 0.25, 2.0),
        ("Measurement", 12): (1, 2, 0.25, 0.25, 1.0),
        ("Drug", 9): (1, 2, 0.25, 0.25, 1.0),
    }


def test_overlapping_codes_hit_each_record_once(cdm):
    once = cohort.side_hits(cdm, [Criteria((C1,))]).count()
    assert cohort.side_hits(cdm, [Criteria((C1, C1, (" " + C1[0], C1[1])))]).count() == once


def test_concept_counts_keep_the_strategy_of_the_criteria(cdm):
    direct = Criteria((C1,), "direct")
    assert sorted(cohort.concept_counts(cdm, direct).collect()) == sorted(
        cohort.concept_counts(cdm, [C1], "direct").collect())


def test_dictionaries_stay_broadcast_beside_a_large_vocabulary(cdm, monkeypatch):
    from cohortlens.operators import people
    from cohortlens.sources import cdm as source

    want = sorted(people.demographics(cdm, None, 2024).collect(), key=str)
    rows, _ = cdm.concept_size()
    monkeypatch.setattr(cdm, "_concept_size", (rows, source.BROADCAST_MAX_BYTES + 1))
    got = people.demographics(cdm, None, 2024)
    assert "gender_concept_id" not in " ".join(
        line for line in got._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line)
    assert sorted(got.collect(), key=str) == want
