"""Retired concepts lead to their current successors, whatever the replacements look like."""

from __future__ import annotations

import datetime as dt
import random

from cohortlens.operators.successors import retired_concept_successors
from cohortlens.schema import ddl
from cohortlens.sources.cdm import Cdm

D = dt.date(2000, 1, 1)


def _cdm(spark, retired, current, links):
    """A made-up vocabulary; the links are (from, to) or (from, to, relationship, invalid reason)."""
    concepts = [(i, f"concept {i}", "Condition", "SNOMED", "Finding", "S", str(i), D, D, reason)
                for ids, reason in ((retired, "U"), (current, "")) for i in ids]
    rel = [(a, b, *(rest or ["Concept replaced by"])[:1], D, D, (rest or [None, None])[1]) for a, b, *rest in links]
    return Cdm.from_frames(spark, {"concept": spark.createDataFrame(concepts, ddl("concept")),
                                   "concept_relationship": spark.createDataFrame(rel, ddl("concept_relationship"))})


def _found(cdm):
    return {(r.retired_concept_id, r.concept_id): (r.outcome, r.n_links) for r in retired_concept_successors(cdm).collect()}


def test_chains_forks_cycles_and_ends(spark):
    chain = [(i, i + 1) for i in range(1, 41)]  # 1 to 40 are retired, 41 is current
    more = [(50, 51), (51, 52), (52, 50), (53, 50), (54, 51), (54, 90),  # a cycle, one that leads in, one that also leads out
            (60, 61), (70, 70), (71, 999), (72, 90, "Maps to", "D"), (73, 90, "Is a", None), (74, 90), (74, 41), (74, 40)]
    got = _found(_cdm(spark, [*range(1, 41), *range(50, 55), 60, 61, *range(70, 75)], [41, 90], chain + more))
    want = {(i, 41): ("replaced", 41 - i) for i in range(1, 41)}
    want |= {(i, None): ("cycle", None) for i in (50, 51, 52, 53)} | {(i, None): ("none", None) for i in (60, 61, 70, 71, 72, 73)}
    assert got == want | {(54, 90): ("replaced", 1), (74, 90): ("replaced", 1), (74, 41): ("replaced", 1)}


def test_random_replacements_equal_a_walk(spark):
    rng = random.Random(4)
    retired, current = range(60), range(100, 110)
    links = {(rng.choice(retired), rng.choice([*retired, *current[:3]])) for _ in range(75)}
    want = {}
    for start in retired:
        at, distance, seen, n = {start}, {}, {start: 0}, 0
        edges = set()
        while at:
            n += 1
            step = {(a, b) for a, b in links if a in at and a != b}
            edges |= step
            at = {b for _, b in step if b not in seen}
            seen |= {b: n for b in at}
            at -= set(current)
        distance = {b: n for b, n in seen.items() if b in current}
        alive = {a for a, _ in edges}
        while (fewer := {a for a in alive if any(x == a and y in alive for x, y in edges)}) != alive:
            alive = fewer  # what is left in the end leads on for ever
        want |= {(start, b): ("replaced", n) for b, n in distance.items()} or {
            (start, None): ("cycle" if alive else "none", None)}
    assert _found(_cdm(spark, retired, current, links)) == want
