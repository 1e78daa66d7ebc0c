"""Cohort searches answered from an index of persons, without reading the records.

The index holds, for each concept of each record table, the persons who have it as
standard or as recorded source concept: a bitmap for every 32,768 person ids.  It is
built in one pass over the records and later records are added as further runs.  A
whole library of cohort definitions is then decided together by combining bitmaps:
*or* over the concepts of a criterion, *and* over the criteria of a side, and the
exclusion side taken away from the inclusion side.  What is read and shuffled depends
on the concepts and persons, not on how many records there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.criteria import Criteria
from cohortlens.operators.vocabulary import map_criteria, search_concepts_direct, search_concepts_mapped
from cohortlens.plans.publishing import complete_runs, publish, published
from cohortlens.runtime import lineage_dir
from cohortlens.schema import DOMAINS
from cohortlens.sources.cdm import Cdm

# Persons of one bitmap, and the 32-bit words it is taken apart into.
PERSONS_PER_BITMAP, WORDS = 32_768, 1_024
BITMAP_KEY = ("domain_id", "kind", "concept_id", "bucket")
# Broadcast size of one searched concept of one cohort, its names included.
WANTED_ROW_BYTES = 200


@dataclass(frozen=True)
class CohortDefinition:
    """A named cohort: persons who meet ``include`` and not ``exclude``.  Names are kept as given."""

    name: str
    include: Criteria
    exclude: Criteria | None = None


def concept_bitmaps(cdm: Cdm) -> DataFrame:
    """(domain_id, kind, concept_id, bucket, persons): who has each concept, ``kind`` 'mapped' or 'direct'.

    The concept that stands for none is left out.
    """
    parts = []
    for dom in DOMAINS:
        held = F.array(F.struct(F.lit("mapped").alias("kind"), F.col(dom.concept_column).alias("concept_id")),
                       F.struct(F.lit("direct").alias("kind"), F.col(dom.source_concept_column).alias("concept_id")))
        parts.append(cdm.table(dom.table).select(F.lit(dom.name).alias("domain_id"), "person_id", F.explode(held).alias("held")))
    has = (reduce(DataFrame.unionByName, parts)
           .select("domain_id", "held.*", F.bitmap_bucket_number("person_id").alias("bucket"),
                   F.bitmap_bit_position("person_id").alias("position"))
           .where("concept_id <> 0 and position is not null"))
    # Records are brought together before bitmaps are made: each bitmap is then made once, in its place in the
    # order of the index, and never shuffled.  A part of one in every task would be many times larger.
    return (has.repartitionByRange(*BITMAP_KEY).groupBy(*BITMAP_KEY)
            .agg(F.bitmap_construct_agg("position").alias("persons")))


def add_to_person_index(cdm: Cdm, path: str) -> str:
    """Index the records of ``cdm`` as a new run under ``path``; all its runs together are the index."""
    return publish(cdm.spark, path, {"persons": concept_bitmaps(cdm).sortWithinPartitions(*BITMAP_KEY)})


def read_person_index(cdm: Cdm, path: str) -> DataFrame:
    """All complete runs of the index at ``path``; a concept's persons may be spread over several rows."""
    runs = complete_runs(cdm.spark, path)
    if not runs:
        raise FileNotFoundError(f"no person index at {path}")
    return reduce(DataFrame.unionByName, [published(cdm.spark, run, "persons") for run in runs])


def _criteria_rows(cdm: Cdm, definitions: list[CohortDefinition]) -> DataFrame:
    rows = [(d.name, side, crit.rule, crit.strategy, *pair) for d in definitions
            for side, crit in enumerate([d.include, d.exclude]) if crit is not None for pair in crit.pairs]
    return cdm.spark.createDataFrame(
        rows, "cohort_name string, side int, rule string, kind string, vocabularies string, codes string")


def _searched(cdm: Cdm, definitions: list[CohortDefinition]) -> tuple[DataFrame, DataFrame]:
    """What every side looks for, and how many criteria each must meet.  All criteria are expanded together."""
    asked = _criteria_rows(cdm, definitions)
    pairs = {kind: tuple(p for d in definitions for c in (d.include, d.exclude) if c is not None and c.strategy == kind
                         for p in c.pairs) for kind in ("mapped", "direct")}
    found = search_concepts_mapped(cdm, pairs["mapped"]).withColumn("kind", F.lit("mapped")).unionByName(
        search_concepts_direct(cdm, pairs["direct"]).withColumn("kind", F.lit("direct"))
        .withColumn("criterion_domain", F.col("domain_id")))
    every = F.col("rule") == "and"
    criterion = [F.when(every, F.col(c)).alias(c) for c in ("vocabularies", "codes")]
    wanted = (asked.join(found, ["kind", "vocabularies", "codes"])
              .where(~every | (F.col("criterion_domain") == F.col("domain_id")))
              .select("cohort_name", "side", *criterion, "kind", "domain_id", "concept_id").distinct())
    known = map_criteria(cdm, pairs["mapped"] + pairs["direct"]).select("vocabularies", "codes").distinct()
    needed = asked.join(known, ["vocabularies", "codes"]).groupBy("cohort_name", "side").agg(
        F.max(F.when(every, F.lit(0)).otherwise(1)).alias("any"), F.count(F.lit(1)).alias("pairs")).select(
        "cohort_name", "side", F.when(F.col("any") == 1, 1).otherwise(F.col("pairs")).alias("needed"))
    return wanted, needed


def _within(wanted: DataFrame) -> Column:
    """A plain condition that all wanted concepts meet: the index is sorted, so its readers can pass over the rest."""
    # One row for each domain and kind.
    spans = wanted.groupBy("domain_id", "kind").agg(F.min("concept_id").alias("low"), F.max("concept_id").alias("high"))
    return reduce(Column.__or__, [
        (F.col("domain_id") == s.domain_id) & (F.col("kind") == s.kind) & F.col("concept_id").between(s.low, s.high)
        for s in spans.collect()], F.lit(False))


def _word(bitmap: str) -> str:
    """SQL for the 32 persons of a bitmap from 32 * word on, as a number."""
    return f"cast(conv(hex(substring({bitmap}, 4 * word + 1, 4)), 16, 10) as bigint)"


def cohort_bitmaps(cdm: Cdm, index: DataFrame, definitions: Iterable[CohortDefinition]) -> DataFrame:
    """(cohort_name, bucket, included, excluded, kept): per bitmap how many persons each side has, and the words of
    those who are included and not excluded."""
    definitions = list(definitions)
    if len({d.name for d in definitions}) < len(definitions):
        raise ValueError("cohort names must be distinct")
    lineage_dir(cdm.spark)
    wanted, needed = _searched(cdm, definitions)
    wanted = wanted.checkpoint()
    met = (index.where(_within(wanted))
           .join(cdm.small_if_counted(wanted, WANTED_ROW_BYTES), ["domain_id", "kind", "concept_id"])
           .groupBy("cohort_name", "side", "vocabularies", "codes", "bucket").agg(F.bitmap_or_agg("persons").alias("persons")))
    sides = (met.groupBy("cohort_name", "side", "bucket")
             .agg(F.bitmap_and_agg("persons").alias("persons"), F.count(F.lit(1)).alias("met"))
             .join(F.broadcast(needed), ["cohort_name", "side"]).where(F.col("met") == F.col("needed")))
    both = sides.groupBy("cohort_name", "bucket").agg(*[
        F.max(F.when(F.col("side") == side, F.col("persons"))).alias(name) for side, name in enumerate(("inc", "exc"))])
    kept = F.expr(f"transform(sequence(0, {WORDS - 1}), word -> coalesce({_word('inc')}, 0L) & ~coalesce({_word('exc')}, 0L))")
    return both.select("cohort_name", "bucket", *[F.coalesce(F.bitmap_count(side), F.lit(0)).alias(name) for side, name in
                                                  (("inc", "included"), ("exc", "excluded"))], kept.alias("kept"))


def _person_id(bucket: Column, position: Column) -> Column:
    """The id that has this position in this bitmap; ids up to 0 count downwards."""
    return F.when(bucket > 0, (bucket - 1) * PERSONS_PER_BITMAP + position + 1).otherwise(
        bucket * PERSONS_PER_BITMAP - position)


def cohort_persons(bitmaps: DataFrame) -> DataFrame:
    """(cohort_name, person_id) of all persons kept in :func:`cohort_bitmaps`."""
    words = bitmaps.select("cohort_name", "bucket", F.posexplode("kept").alias("word", "held")).where("held <> 0")
    # Bytes of a word are in order, the bits of each byte run from the lowest.
    bits = F.expr("filter(sequence(0, 31), bit -> (shiftright(held, 8 * (3 - bit div 8) + bit % 8) & 1) = 1)")
    return words.select("cohort_name", "bucket", "word", F.explode(bits).alias("bit")).select(
        "cohort_name", _person_id(F.col("bucket"), 32 * F.col("word") + F.col("bit")).cast("bigint").alias("person_id"))


def cohort_outcomes(cdm: Cdm, bitmaps: DataFrame, definitions: Iterable[CohortDefinition]) -> DataFrame:
    """Per cohort the persons included, excluded, in both, and left; zeros for a cohort that finds nobody."""
    final = F.expr("aggregate(kept, 0L, (n, held) -> n + bit_count(held))")
    counts = bitmaps.groupBy("cohort_name").agg(F.sum("included").alias("included"), F.sum("excluded").alias("excluded"),
                                                F.sum(final).alias("final"))
    names = cdm.spark.createDataFrame([(d.name,) for d in definitions], "cohort_name string")
    whole = names.join(counts, "cohort_name", "left").select(
        "cohort_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("included", "excluded", "final")])
    return whole.select("cohort_name", "included", "excluded", (F.col("included") - F.col("final")).alias("overlap"), "final")


def publish_cohort_library(cdm: Cdm, index_path: str, definitions: Iterable[CohortDefinition], path: str) -> str:
    """Decide all ``definitions`` from the index and publish a run under ``path``; return its folder.

    Datasets: ``members`` (cohort_name, person_id) and ``outcomes`` (the four counts per cohort).  Each cohort has
    the persons that :func:`~cohortlens.operators.cohort.find_patients` finds for it alone; one whose inclusion
    criteria name no valid concept has none.
    """
    definitions = list(definitions)
    # The bitmaps are few and feed both datasets.
    decided = cohort_bitmaps(cdm, read_person_index(cdm, index_path), definitions)
    held = publish(cdm.spark, f"{path.rstrip('/')}/bitmaps", {"cohorts": decided})
    bitmaps = published(cdm.spark, held, "cohorts")
    return publish(cdm.spark, path, {"members": cohort_persons(bitmaps), "outcomes": cohort_outcomes(cdm, bitmaps, definitions)})
