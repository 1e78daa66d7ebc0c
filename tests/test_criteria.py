"""Unpacking typed criteria and checking strategy and rule."""

from __future__ import annotations

import pytest

from cohortlens.functions.criteria import Criteria, criteria_from_text, normalise_pairs


def test_commas_separate_groups_semicolons_separate_codes():
    assert criteria_from_text("ATC, ICD10CM", "A01A, K50;K51") == [
        ("ATC", "A01A"), ("ICD10CM", "K50"), ("ICD10CM", "K51")]


def test_single_vocabulary_applies_to_every_group():
    assert criteria_from_text("ICD10CM", "I10, I20.1") == [("ICD10CM", "I10"), ("ICD10CM", "I20.1")]


def test_padding_trimmed_repeats_dropped_case_kept():
    assert normalise_pairs([(" ATC ", " A01A"), ("ATC", "A01A"), ("atc", "A01A"), ("", "X")]) == [
        ("ATC", "A01A"), ("atc", "A01A")]


def test_mismatched_groups_rejected():
    with pytest.raises(ValueError):
        criteria_from_text("ATC, ICD10CM, LOINC", "A01A, K50")


@pytest.mark.parametrize("strategy, rule", [("Mapped", "OR"), ("DIRECT", "And")])
def test_strategy_and_rule_are_case_insensitive(strategy, rule):
    c = Criteria((("ATC", "A01A"),), strategy, rule)
    assert (c.strategy, c.rule) == (strategy.lower(), rule.lower())


@pytest.mark.parametrize("strategy, rule", [("fuzzy", "or"), ("mapped", "xor")])
def test_unknown_strategy_or_rule_is_an_error(strategy, rule):
    with pytest.raises(ValueError):
        Criteria((("ATC", "A01A"),), strategy, rule)


def test_single_code_serves_every_vocabulary():
    assert criteria_from_text("ICD10CM, ICD9CM,", "Z9") == [("ICD10CM", "Z9"), ("ICD9CM", "Z9")]
