"""Cohort search: persons meeting inclusion and not exclusion criteria.

Plan shape, whatever the criteria: the expanded concept sets of all sides of
a definition (inclusion, exclusion, or several cohorts; bounded by the
vocabulary) are tagged by side and broadcast together to one scan of each
record table that reads only ``person_id`` and the concept columns, so the
record tables are read once and never shuffled by concept (one lab concept
can hold a tenth of all rows).  The only shuffle is one aggregation by
``person_id``, combined map-side, that decides every side for every person:
a hit for an *or* side, the count of distinct criteria met for an *and*
side (relational division against the count of mapped pairs).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators.people import earliest_death
from cohortlens.operators.profiling import record_concepts, record_spans
from cohortlens.operators.records import persons_frame
from cohortlens.operators.vocabulary import (CriteriaLike, map_criteria, ontology,
                                             search_concept_rows, search_concepts_direct)
from cohortlens.runtime import lineage_dir
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import PERSON_ID_BYTES, Cdm

PERSON_DDL = "person_id bigint"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _empty(cdm: Cdm, ddl: str) -> DataFrame:
    return cdm.spark.createDataFrame([], ddl)


def _n_mapped_pairs(cdm: Cdm, criteria: Criteria) -> DataFrame:
    """One row, ``_n``: the distinct criteria pairs that map to a valid concept."""
    return (map_criteria(cdm, criteria).select("vocabularies", "codes").distinct()
            .agg(F.count(F.lit(1)).alias("_n")))


def side_concepts(cdm: Cdm, side: int, crit: Criteria) -> DataFrame:
    """What one side looks for: (_side, domain_id, _kind, _match, vocabularies, codes).

    ``_kind`` says which record column is matched ('mapped': the standard
    concept, 'direct': the recorded source concept).  For an *and* side
    each row keeps its criterion, and a mapped criterion reaches only the
    table of its own domain; for an *or* side the criterion is null.
    """
    if crit.strategy == "mapped":
        cs = search_concept_rows(cdm, crit)
        if crit.rule == "and":
            cs = cs.where(F.col("criterion_domain") == F.col("domain_id"))
    else:
        cs = search_concepts_direct(cdm, crit)
    if crit.rule == "and":
        keep = [F.col("vocabularies"), F.col("codes")]
    else:
        keep = [F.lit(None).cast("string").alias("vocabularies"),
                F.lit(None).cast("string").alias("codes")]
    return cs.select(F.lit(side).alias("_side"), "domain_id", F.lit(crit.strategy).alias("_kind"),
                     F.col("concept_id").alias("_match"), *keep)


def side_hits(cdm: Cdm, sides: list[Criteria], extra: Iterable[str] = ()) -> DataFrame:
    """Record rows hitting any of several criteria sides, in one scan of each record table.

    Columns: _side (position in ``sides``), domain_id (of the table),
    person_id, concept_id (the record's ``<p>_concept_id``), start (the
    record's start time), matched_concept_id (the searched concept the
    record matched: its standard concept for a mapped side, its source
    concept for a direct side), vocabularies and codes (the criterion met,
    for an *and* side; null otherwise), plus ``extra`` record columns.  A record
    hits a mapped side when its ``<p>_concept_id`` is in the side's expanded
    set for the table's domain (cross-domain reach included), and a direct
    side when its ``<p>_source_concept_id`` is a mapped criteria concept of
    the table's domain.  Rows repeat as records do, once per side and
    criterion met.

    The concept sets of all sides (bounded by the vocabulary) are unioned and
    broadcast once; the six narrow scans are unioned and joined once to them,
    so however many sides there are, each record table is read once and never
    shuffled by concept.
    """
    extra = list(extra)
    # The set is small and the records are many: a repeated row here would repeat every record it matches.
    wanted = _union_all([side_concepts(cdm, i, c) for i, c in enumerate(sides)]).distinct()
    kinds = sorted({c.strategy for c in sides})
    parts = []
    for dom in DOMAINS:
        column = {"mapped": dom.concept_column, "direct": dom.source_concept_column}
        parts.append(cdm.table(dom.table).select(
            F.lit(dom.name).alias("domain_id"), "person_id",
            F.col(dom.concept_column).alias("concept_id"),
            F.col(dom.start_column).alias("start"), *extra,
            *[F.col(column[k]).alias(f"_m_{k}") for k in kinds]))
    records = _union_all(parts)
    base = ["domain_id", "person_id", "concept_id", "start", *extra]
    if len(kinds) == 1:
        records = records.select(*base, F.lit(kinds[0]).alias("_kind"),
                                 F.col(f"_m_{kinds[0]}").alias("_match"))
    else:
        # Both strategies in play: each record is offered once per strategy.
        pairs = F.array(*[F.struct(F.lit(k).alias("_kind"), F.col(f"_m_{k}").alias("_match"))
                          for k in kinds])
        records = records.select(*base, F.explode(pairs).alias("_km")).select(
            *base, "_km._kind", "_km._match")
    records = records.where(F.col("_match").isNotNull())
    # A set row: a side, a domain name, a kind, a concept id and a criterion.
    return records.join(cdm.small(wanted, 128), ["domain_id", "_kind", "_match"]).select(
        "_side", "domain_id", "person_id", "concept_id", "start",
        F.col("_match").alias("matched_concept_id"), "vocabularies", "codes", *extra)


def hits(cdm: Cdm, criteria: CriteriaLike, strategy: str | None = None,
         by_criterion: bool = False, extra: Iterable[str] = ()) -> DataFrame:
    """Record rows that hit the criteria, across the six record tables.

    Columns: domain_id (of the table), person_id, concept_id (the record's
    ``<p>_concept_id``), start (the record's start time), plus
    (vocabularies, codes) when ``by_criterion``, where each mapped hit counts
    only in the table of the criterion's own domain, as the *and* rule
    requires.  See :func:`side_hits` for the matching rules.
    """
    crit = Criteria.of(criteria, strategy or "mapped")
    side = Criteria(crit.pairs, strategy or crit.strategy, "and" if by_criterion else "or")
    keep = ["vocabularies", "codes"] if by_criterion else []
    return side_hits(cdm, [side], extra).select(
        "domain_id", "person_id", "concept_id", "start", *keep, *list(extra))


def membership(cdm: Cdm, sides: list[Criteria]) -> DataFrame:
    """Per person with a hit on any side: whether the person meets each side.

    Columns: person_id, then one boolean ``met_<i>`` per side.  An *or* side
    is met by one hit; an *and* side when the distinct criteria met equal the
    distinct mapped pairs of the side (never when none maps).  All sides come
    from one pass over the records and one aggregation by person_id, combined
    map-side, so a person with a huge share of the records costs one partial
    row per task.
    """
    return membership_of(cdm, side_hits(cdm, sides), sides)


def membership_of(cdm: Cdm, h: DataFrame, sides: list[Criteria]) -> DataFrame:
    """:func:`membership` from hits already made by :func:`side_hits`.

    ``sides`` must be the first sides of the list the hits were made for;
    hits of further sides are ignored.
    """
    aggs = []
    for i, crit in enumerate(sides):
        on_side = F.col("_side") == F.lit(i)
        if crit.rule == "or":
            aggs.append(F.bool_or(on_side).alias(f"_hit{i}"))
        else:
            aggs.append(F.count_distinct(F.when(on_side, F.struct("vocabularies", "codes")))
                        .alias(f"_hit{i}"))
    per = h.where(F.col("_side") < F.lit(len(sides))).groupBy("person_id").agg(*aggs)
    met = []
    for i, crit in enumerate(sides):
        if crit.rule == "or":
            met.append(F.col(f"_hit{i}").alias(f"met_{i}"))
        else:
            n = _n_mapped_pairs(cdm, crit).scalar()
            met.append(((n > 0) & (F.col(f"_hit{i}") == n)).alias(f"met_{i}"))
    return per.select("person_id", *met)


def find_patients_side(cdm: Cdm, criteria: Criteria) -> DataFrame:
    """Distinct persons meeting one side of a cohort definition.

    When no pair maps the concept set is empty, and adaptive execution
    replaces the join with an empty relation before any record is read.
    """
    if not criteria.pairs:
        return _empty(cdm, PERSON_DDL)
    return membership(cdm, [criteria]).where("met_0").select("person_id")


def _sides(include: CriteriaLike, exclude: CriteriaLike | None, strategy: str,
           rule: str) -> list[Criteria]:
    sides = [Criteria.of(include, strategy, rule)]
    if exclude is not None:
        sides.append(Criteria.of(exclude, strategy, rule))
    return sides


def find_patients(cdm: Cdm, include: CriteriaLike, exclude: CriteriaLike | None = None,
                  strategy: str = "mapped", rule: str = "or") -> DataFrame:
    """Distinct persons meeting ``include`` and not ``exclude``.

    Each side is a :class:`Criteria` with its own strategy and rule (plain
    pairs use ``strategy`` and ``rule``).  Pairs that name no valid concept
    are ignored; when no inclusion pair maps, nothing is searched and the
    result is empty; when no exclusion pair maps, exclusion removes no one.
    Both sides are decided in one pass over the records (:func:`membership`).
    """
    sides = _sides(include, exclude, strategy, rule)
    if not sides[0].pairs:
        return _empty(cdm, PERSON_DDL)
    keep = F.col("met_0")
    if len(sides) > 1:
        keep = keep & ~F.col("met_1")
    return membership(cdm, sides).where(keep).select("person_id")


def search_outcome(cdm: Cdm, include: CriteriaLike, exclude: CriteriaLike | None = None,
                   strategy: str = "mapped", rule: str = "or") -> DataFrame:
    """One row: included, excluded, overlap and final person counts, from one pass."""
    sides = _sides(include, exclude, strategy, rule)
    m = membership(cdm, sides)
    a = F.col("met_0").cast("bigint")
    b = F.col("met_1").cast("bigint") if len(sides) > 1 else F.lit(0).cast("bigint")
    out = m.agg(F.sum(a).alias("included"), F.sum(b).alias("excluded"),
                F.sum(a * b).alias("overlap"))
    out = out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ["included", "excluded", "overlap"]])
    return out.withColumn("final", F.col("included") - F.col("overlap"))


def concept_counts(cdm: Cdm, criteria: CriteriaLike, strategy: str | None = None) -> DataFrame:
    """Distinct persons per (table domain, record concept) among the hitting records.

    ``strategy`` overrides that of the criteria; plain pairs are mapped.
    """
    return (hits(cdm, criteria, strategy).groupBy("domain_id", "concept_id")
            .agg(F.countDistinct("person_id").alias("pt_count")))


def mapped_concepts_with_counts(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Every concept of the mapped search set with its attributes and person count."""
    crit = Criteria.of(criteria, "mapped")
    concepts = search_concept_rows(cdm, crit).select("concept_id").distinct()
    attrs = concepts.join(cdm.small(ontology(cdm)), "concept_id")
    counts = concept_counts(cdm, crit, "mapped")
    return attrs.join(counts.drop("domain_id"), "concept_id", "left").select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id", "concept_class_id",
        "concept_code", "pt_count")


def cohort_size_by_domain(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Six rows: distinct persons and hitting records per domain table."""
    crit = Criteria.of(criteria, "mapped", "or")
    domains = cdm.spark.createDataFrame([(d.name,) for d in DOMAINS], "domain_id string")
    agg = hits(cdm, crit).groupBy("domain_id").agg(
        F.countDistinct("person_id").alias("n_persons"),
        F.count(F.lit(1)).alias("n_records"))
    return F.broadcast(domains).join(agg, "domain_id", "left").select(
        "domain_id",
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def cohort_index_date(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Per person of a mapped or-search: earliest matching record time and hit count."""
    crit = Criteria.of(criteria, "mapped", "or")
    return hits(cdm, crit).groupBy("person_id").agg(
        F.min("start").alias("index_datetime"), F.count(F.lit(1)).alias("n_hits"))


def cohort_incidence_by_year(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Persons whose first matching record falls in each calendar year."""
    idx = cohort_index_date(cdm, criteria).where(F.col("index_datetime").isNotNull())
    return idx.groupBy(F.year("index_datetime").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_persons"))


def cohort_follow_up(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Per person of a mapped or-search: index time, end of follow-up and its length.

    The end of follow-up is the earlier of the day the person is last seen (in
    visits or any record) and the earliest death date; follow_up_days counts
    days from the index day to that end, null without an index time or when the
    index record is dated after the end (as after a recorded death).  The
    index times are written once to the shared checkpoint folder; their
    persons, broadcast when counted small, cut the records down before these
    are aggregated.
    """
    lineage_dir(cdm.spark)
    index = cohort_index_date(cdm, criteria).select("person_id", "index_datetime").checkpoint()
    members = cdm.small_if_counted(index.select("person_id"), PERSON_ID_BYTES)
    spans = record_spans(cdm, members).select("person_id", "last_seen")
    out = (index.join(spans, "person_id", "left")
           .join(earliest_death(cdm), "person_id", "left"))
    end = F.least(F.to_date("last_seen"), F.col("death_date"))
    days = F.datediff(end, F.to_date("index_datetime")).cast("int")
    return out.select(
        "person_id", "index_datetime", "last_seen", "death_date",
        end.alias("follow_up_end"),
        F.when(days >= 0, days).alias("follow_up_days"))


def cohort_characterization(cdm: Cdm, persons: DataFrame) -> DataFrame:
    """Standard concepts recorded for a cohort, against the whole population.

    Per (table domain, standard concept other than 0) that at least one
    cohort person has: distinct cohort persons and distinct persons overall
    with a record of it, each as a share of its population (the cohort's
    distinct persons; the person table's distinct persons), and the ratio of
    the two shares (enrichment).  Persons who are not in the person table count
    nowhere.  Records are reduced to distinct (domain,
    concept, person) rows before anything else, so a hot concept or a busy
    person costs one row per pair; the denominators are scalar subqueries.
    The cohort's person ids are written once to the shared checkpoint folder
    (this runs the cohort search), so the join and the cohort size read them
    instead of searching twice; counted small, they are broadcast.
    """
    known = cdm.small_if_counted(cdm.table("person").select("person_id"), PERSON_ID_BYTES)
    members = persons_frame(cdm, persons).join(known, "person_id", "left_semi")
    c = F.col("concept_id")
    pairs = (record_concepts(cdm).where(c.isNotNull() & (c != 0)).join(known, "person_id", "left_semi")
             .select("domain_id", "concept_id", "person_id").distinct())
    flagged = pairs.join(members.withColumn("_in", F.lit(1)), "person_id", "left")
    counts = flagged.groupBy("domain_id", "concept_id").agg(
        F.count(F.col("_in")).alias("n_cohort_persons"),
        F.count(F.lit(1)).alias("n_persons")).where(F.col("n_cohort_persons") > 0)
    cohort_size = members.agg(F.count(F.lit(1))).scalar()
    population = cdm.table("person").agg(F.countDistinct("person_id")).scalar()
    share_in = F.col("n_cohort_persons") / cohort_size
    share_all = F.col("n_persons") / population
    return counts.select(
        "domain_id", "concept_id", "n_cohort_persons", "n_persons",
        share_in.alias("cohort_proportion"), share_all.alias("population_proportion"),
        (share_in / share_all).alias("enrichment"))


def cohort_overlap(cdm: Cdm, cohorts: dict[str, CriteriaLike]) -> DataFrame:
    """Pairwise overlap of named mapped or-cohorts.

    One pass over the records decides every cohort for every person
    (:func:`membership`); persons are counted per set of cohorts they are in,
    and pair sizes are read off those counts, so no per-person pairs are made.
    """
    names = sorted(cohorts)
    if len(names) < 2:
        raise ValueError("cohort_overlap needs two or more named criteria sets")
    sides = [Criteria.of(cohorts[name], "mapped", "or") for name in names]
    m = membership(cdm, sides)
    held = F.array_compact(F.array(*[F.when(F.col(f"met_{i}"), F.lit(name))
                                     for i, name in enumerate(names)]))
    sets = m.select(held.alias("_held")).where(F.size("_held") > 0).groupBy("_held").agg(
        F.count(F.lit(1)).alias("_n"))
    pairs = [(a, b) for a in names for b in names if a < b]
    pair_col = F.array(*[F.struct(F.lit(a).alias("name_a"), F.lit(b).alias("name_b")) for a, b in pairs])
    exploded = sets.select("_held", "_n", F.explode(pair_col).alias("p")).select("_held", "_n", "p.*")
    in_a = F.array_contains("_held", F.col("name_a")).cast("bigint")
    in_b = F.array_contains("_held", F.col("name_b")).cast("bigint")
    agg = exploded.groupBy("name_a", "name_b").agg(
        F.sum(in_a * F.col("_n")).alias("n_a"),
        F.sum(in_b * F.col("_n")).alias("n_b"),
        F.sum(in_a * in_b * F.col("_n")).alias("n_both"))
    all_pairs = cdm.spark.createDataFrame(pairs, "name_a string, name_b string")
    return F.broadcast(all_pairs).join(agg, ["name_a", "name_b"], "left").select(
        "name_a", "name_b",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_a", "n_b", "n_both"]])


def cohort_records_per_domain(cdm: Cdm, persons: DataFrame) -> DataFrame:
    """Per cohort person and domain (six record tables and visits): row counts.

    The cohort's ids are written once and, when their counted size fits,
    broadcast to the scans, so only the cohort's records are counted and the
    tables are not shuffled to find them; otherwise the filter is a join on
    person_id, which leaves the rows partitioned for the count.  Counting is
    combined map-side, so a person with a huge share of the records costs
    one partial row per task.
    """
    sources: list[tuple[str, str]] = [(d.name, d.table) for d in DOMAINS]
    sources.append(("Visit", "visit_occurrence"))
    members = persons_frame(cdm, persons)
    rows = _union_all([
        cdm.table(table).select("person_id", F.lit(name).alias("domain_id"))
        for name, table in sources
    ]).join(members, "person_id", "left_semi")
    return rows.groupBy("person_id", "domain_id").agg(F.count(F.lit(1)).alias("n_records"))
