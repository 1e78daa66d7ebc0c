"""Ancestor pairs kept current between releases, and vocabularies delivered as text."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortlens.operators.closure_update import advance_closure, changed_pairs, store_closure
from cohortlens.operators.hierarchy import CLOSURE_DDL, HierarchyCycleError
from cohortlens.plans.publishing import published
from cohortlens.schema import ddl
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.delimited import load_delimited

DAYS = [dt.date(2000 + k, 1, 1) for k in range(4)]


def _pairs(links: set) -> dict:
    """(ancestor, descendant) -> fewest and most links, over every path."""
    found, paths = {}, {(p, c, 1) for c, p in links}
    while paths:
        for a, d, n in paths:
            low, high = found.get((a, d), (n, n))
            found[a, d] = min(low, n), max(high, n)
        paths = {(p, d, n + 1) for a, d, n in paths for c, p in links if c == a}
    return found


def _rows(df) -> dict:
    rows = df.collect()
    found = {(r.ancestor_concept_id, r.descendant_concept_id): (r.min_levels_of_separation, r.max_levels_of_separation) for r in rows}
    assert len(found) == len(rows)
    return found


def test_stored_pairs_follow_random_releases(spark, tmp_path):
    rng, links = random.Random(11), []
    for _ in range(60):  # a link is in force for some of the days; made-up ids, parents smaller than children
        parent, child = sorted(rng.sample(range(28), 2))
        first, last = sorted(rng.choices(range(4), k=2))
        links.append((child, parent, "Is a", DAYS[first], DAYS[last], None))
    cdm = Cdm.from_frames(spark, {"concept_relationship": spark.createDataFrame(links, ddl("concept_relationship"))})
    want = [_pairs({(c, p) for c, p, _, a, b, _ in links if a <= day <= b}) for day in DAYS]
    held = store_closure(cdm, DAYS[0], str(tmp_path))
    assert _rows(published(spark, held, "pairs")) == want[0]
    for k in (1, 3):
        before = _rows(published(spark, held, "pairs"))
        old_day = DAYS[0 if k == 1 else 1]
        held = advance_closure(cdm, held, old_day, DAYS[k], str(tmp_path))
        assert _rows(published(spark, held, "pairs")) == want[k]
        for r in published(spark, held, "changes").collect():
            pair = r.ancestor_concept_id, r.descendant_concept_id
            now = (r.min_levels_of_separation, r.max_levels_of_separation)
            assert {"added": pair not in before and now == want[k][pair], "removed": pair not in want[k] and now == (None, None),
                    "levels": pair in before and now == want[k].get(pair) != before[pair]}[r.change]
            before.pop(pair, None)
        assert all(want[k][pair] == levels for pair, levels in before.items())


def test_only_affected_pairs_are_worked_out_and_cycles_are_reported(spark):
    def links(rows):
        return spark.createDataFrame(rows, "child long, parent long")

    chain = [(k + 1, k) for k in range(8)] + [(101, 100), (102, 101)]
    pairs = spark.createDataFrame([(*pair, *levels) for pair, levels in _pairs(set(chain)).items()], CLOSURE_DDL)
    old, new = changed_pairs(spark, pairs, links(chain), links(chain + [(103, 102)]))
    assert old.count() == 0 and sorted(_rows(new)) == [(100, 103), (101, 103), (102, 103)]
    with pytest.raises(HierarchyCycleError):
        changed_pairs(spark, pairs, links(chain), links(chain + [(0, 5)]))


def test_text_is_loaded_whole_or_set_aside(spark, tmp_path):
    names = ['a "quoted" name', "tab\there", "two\nlines", "back\\slash \\", " padded ", "Ünïcode", '"', "x,y;z"]
    records = ["\t".join(['"%d"' % k, '"' + name.replace('"', '""') + '"', "Drug", "V", "C", "", f"c{k}", "2000-01-01", "2099-12-31",
                          ""]) for k, name in enumerate(names)]
    damaged = ["90x\tn\tDrug\tV\tC\t\tc\t2000-01-01\t2099-12-31\t", "91\tn\tDrug\tV\tC\t\tc\t2000-01-01\tunknown\t",
               "92\tn\tDrug\tV\tC\t\tc\t2000-01-01\t2099-12-31", "93\tn\tDrug\tV\tC\t\tc\t2000-01-01\t2099-12-31\t\tmore"]
    header = "\t".join(name for name, *_ in (c.split() for c in ddl("concept").split(", ")))
    for part, lines in enumerate((records[::2] + damaged[:2], records[1::2] + damaged[2:])):
        (tmp_path / "text").mkdir(exist_ok=True)
        (tmp_path / "text" / f"{part}.tsv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    run = load_delimited(spark, f"{tmp_path}/text", "concept", f"{tmp_path}/out")
    loaded = {r.concept_id: r for r in published(spark, run, "loaded").collect()}
    assert {k: r.concept_name for k, r in loaded.items()} == dict(enumerate(names))
    assert {(r.standard_concept, r.invalid_reason, r.valid_end_date) for r in loaded.values()} == {(None, None, dt.date(2099, 12, 31))}
    rejected = {r.record.rstrip("\n"): r.reason for r in published(spark, run, "rejected").collect()}
    assert rejected == dict(zip(damaged, ["not readable: concept_id", "not readable: valid_end_date", *["wrong number of fields"] * 2]))
    assert tuple(published(spark, run, "counts").first()) == (12, 8, 4)
