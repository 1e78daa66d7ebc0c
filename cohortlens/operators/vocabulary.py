"""The concept dictionary and the expansion of criteria through it.

All frames here have one row per concept (or per criterion and concept), so
their size is bounded by the vocabulary, which does not grow with the number
of persons.  That bound is what allows them to be broadcast to the scans of
the record tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid
from cohortlens.functions.criteria import Criteria
from cohortlens.schema import CLINICAL_DOMAIN_NAMES, DOMAINS
from cohortlens.runtime import committed_runs, new_run_path
from cohortlens.sources.cdm import Cdm

ONTOLOGY_COLUMNS = ["concept_id", "concept_name", "domain_id", "vocabulary_id",
                    "concept_class_id", "concept_code"]

# Relationship types whose target is a standard equivalent of the source
# concept: 'Maps to', and any type containing '- RxNorm' or '- SNOMED'.
SYNONYM_EXACT = "Maps to"
SYNONYM_CONTAINS = ("- RxNorm", "- SNOMED")

CriteriaLike = Criteria | Iterable[tuple[str, str]]


def ontology(cdm: Cdm, cache_path: str | None = None) -> DataFrame:
    """All valid concepts (invalid_reason null or '') with six columns, unchanged.

    With ``cache_path`` the dictionary is written there once as Parquet and
    read back on later calls instead of being rebuilt.  A copy that a stopped
    run left unfinished is passed over and built anew.
    """
    spark = cdm.spark
    if cache_path and (runs := committed_runs(spark, cache_path)):
        return spark.read.parquet(runs[0]).select(*ONTOLOGY_COLUMNS)
    built = cdm.table("concept").where(is_valid()).select(*ONTOLOGY_COLUMNS)
    if not cache_path:
        return built
    run = new_run_path(cache_path)
    built.write.parquet(run)
    return spark.read.parquet(run).select(*ONTOLOGY_COLUMNS)


def ontology_summary(cdm: Cdm) -> DataFrame:
    """One row: valid concepts and distinct domains, vocabularies and classes."""
    return ontology(cdm).agg(
        F.count(F.lit(1)).alias("n_concepts"),
        F.countDistinct("domain_id").alias("n_domains"),
        F.countDistinct("vocabulary_id").alias("n_vocabularies"),
        F.countDistinct("concept_class_id").alias("n_classes"),
    )


def data_types(cdm: Cdm) -> DataFrame:
    """Distinct (domain, vocabulary) pairs of the six clinical domains, sorted."""
    return (ontology(cdm).where(F.col("domain_id").isin(CLINICAL_DOMAIN_NAMES))
            .select("domain_id", "vocabulary_id").distinct()
            .orderBy("domain_id", "vocabulary_id"))


def criteria_frame(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """The criteria pairs as a small frame, made once per pair list and Cdm.

    Every use of the same pairs in a plan then reads the same relation, so
    Spark shares the exchanges (broadcasts) built on it instead of repeating
    them.
    """
    pairs = Criteria.of(criteria).pairs
    key = ("criteria", pairs)
    frame = cdm.memo.get(key)
    if frame is None:
        frame = cdm.memo[key] = Criteria.of(criteria).to_frame(cdm.spark)
    return frame


def map_criteria(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Each (vocabulary, code) pair joined to the valid concepts it names exactly."""
    crit = F.broadcast(criteria_frame(cdm, criteria))
    onto = ontology(cdm)
    return crit.join(
        onto, (crit.vocabularies == onto.vocabulary_id) & (crit.codes == onto.concept_code)
    ).select("codes", "vocabularies", "concept_id", "concept_name", "domain_id",
             "vocabulary_id", "concept_class_id")


def unmapped_criteria(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """The pairs that name no valid concept, so the user sees dropped terms."""
    crit = criteria_frame(cdm, criteria)
    mapped = map_criteria(cdm, criteria).select("vocabularies", "codes")
    return crit.join(mapped, ["vocabularies", "codes"], "left_anti").select(
        "vocabularies", "codes")


def synonym_relationships(cdm: Cdm) -> DataFrame:
    """Valid relationship rows that lead to a standard equivalent."""
    rel = F.col("relationship_id")
    qualifies = reduce(lambda a, b: a | b,
                       [rel == F.lit(SYNONYM_EXACT)] + [rel.contains(s) for s in SYNONYM_CONTAINS])
    return (cdm.table("concept_relationship").where(is_valid() & qualifies)
            .select("concept_id_1", "concept_id_2", "relationship_id"))


def expand_synonyms(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Distinct synonym relationships whose source is a mapped criteria concept."""
    seeds = map_criteria(cdm, criteria).select(F.col("concept_id").alias("concept_id_1")).distinct()
    return synonym_relationships(cdm).join(F.broadcast(seeds), "concept_id_1", "left_semi").distinct()


def _seeds(cdm: Cdm, criteria: CriteriaLike, valid_targets: bool) -> DataFrame:
    """(vocabularies, codes, criterion_domain, seed): mapped concepts and their synonyms."""
    mapped = map_criteria(cdm, criteria).select(
        "vocabularies", "codes", F.col("domain_id").alias("criterion_domain"),
        F.col("concept_id").alias("seed"))
    syn = synonym_relationships(cdm).select("concept_id_1", F.col("concept_id_2").alias("seed"))
    if valid_targets:
        syn = syn.join(ontology(cdm).select(F.col("concept_id").alias("seed")), "seed", "left_semi")
    via = F.broadcast(mapped.withColumnRenamed("seed", "concept_id_1")).join(syn, "concept_id_1")
    # Repeats are left in: every user de-duplicates once, at its end.
    return mapped.unionByName(via.drop("concept_id_1"))


def expand_descendants(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Stored ancestor pairs whose ancestor is a seed and whose descendant is valid."""
    seeds = _seeds(cdm, criteria, valid_targets=False).select(
        F.col("seed").alias("ancestor_concept_id")).distinct()
    anc = cdm.table("concept_ancestor").select("ancestor_concept_id", "descendant_concept_id")
    valid = ontology(cdm).select(F.col("concept_id").alias("descendant_concept_id"))
    return (anc.join(cdm.small(seeds), "ancestor_concept_id", "left_semi")
            .join(cdm.small(valid), "descendant_concept_id", "left_semi")
            .select("ancestor_concept_id", "descendant_concept_id").distinct())


def explore_concepts(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Every valid descendant of the seeds, with its dictionary attributes.

    One row per stored (ancestor, descendant) pair; a descendant under two
    seeds gives two rows.
    """
    pairs = expand_descendants(cdm, criteria)
    attrs = ontology(cdm).withColumnRenamed("concept_id", "descendant_concept_id")
    return pairs.join(cdm.small(attrs), "descendant_concept_id").select(
        "descendant_concept_id", "ancestor_concept_id", "concept_name", "domain_id",
        "vocabulary_id", "concept_class_id", "concept_code")


def standard_vocabulary_filter(domain_col: str = "domain_id",
                               vocab_col: str = "vocabulary_id") -> Column:
    """Domain is one of the six and the vocabulary contains a standard one of it."""
    d, v = F.col(domain_col), F.col(vocab_col)
    per_domain = [
        (d == F.lit(dom.name)) & reduce(lambda a, b: a | b,
                                        [v.contains(s) for s in dom.standard_vocabularies])
        for dom in DOMAINS
    ]
    return reduce(lambda a, b: a | b, per_domain)


def search_concept_rows(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """The rows of :func:`search_concepts_mapped`, with repeats.

    For callers that keep only some of the columns and de-duplicate those
    once themselves.
    """
    seeds = _seeds(cdm, criteria, valid_targets=True)
    anc = cdm.table("concept_ancestor").select(
        F.col("ancestor_concept_id").alias("seed"), F.col("descendant_concept_id").alias("concept_id"))
    below = anc.join(cdm.small(seeds), "seed").drop("seed")
    reached = seeds.withColumnRenamed("seed", "concept_id").unionByName(below)
    attrs = ontology(cdm).where(standard_vocabulary_filter()).select("concept_id", "domain_id")
    return reached.join(cdm.small(attrs), "concept_id").select(
        "vocabularies", "codes", "criterion_domain", "domain_id", "concept_id")


def search_concepts_mapped(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Searchable standard concepts per criterion, through synonyms and descendants.

    Rows: (vocabularies, codes, criterion_domain, domain_id, concept_id), one per
    criterion, mapped-concept domain and reached concept.  ``domain_id`` is the
    reached concept's own domain, which decides the table it is searched in.
    """
    return search_concept_rows(cdm, criteria).distinct()


def search_concepts_direct(cdm: Cdm, criteria: CriteriaLike) -> DataFrame:
    """Mapped criteria concepts of the six domains, each routed to its own domain."""
    return (map_criteria(cdm, criteria)
            .where(F.col("domain_id").isin(CLINICAL_DOMAIN_NAMES))
            .select("vocabularies", "codes", "domain_id", "concept_id").distinct())


def code_collisions(cdm: Cdm) -> DataFrame:
    """Codes found in two or more vocabularies among valid concepts."""
    return (ontology(cdm).groupBy("concept_code")
            .agg(F.array_sort(F.collect_set("vocabulary_id")).alias("vocabularies"))
            .withColumn("n_vocabularies", F.size("vocabularies").cast("bigint"))
            .where(F.col("n_vocabularies") >= 2)
            .select("concept_code", "n_vocabularies", "vocabularies"))
