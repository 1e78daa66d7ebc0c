"""Data-quality checks on the loaded tables, before cohort work relies on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_valid, record_date
from cohortlens.operators.people import DEATH_ROW_BYTES, earliest_death
from cohortlens.runtime import committed_runs, lineage_dir, new_run_path
from cohortlens.schema import DOMAINS, REQUIRED_TABLES, TABLE_KEYS
from cohortlens.sources.cdm import PERSON_ID_BYTES, Cdm


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class DuplicateConceptError(ValueError):
    """The concept table holds a concept_id twice; decoding would multiply rows."""


# Broadcast size of one repeated key value (an id or a row hash), hash-table share included.
KEY_BYTES = 24


def rows_with_repeated_key(cdm: Cdm, df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` value is on two or more rows (null counts as a value).

    The repeated values are found from the key column alone, a narrow
    aggregation combined map-side, and written to the shared checkpoint
    folder.  When they fit the broadcast budget the rows are filtered
    map-side and whole rows never move; otherwise the filter is a join on the
    key, which leaves the rows partitioned by it for any grouping that
    follows.
    """
    lineage_dir(cdm.spark)
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select(F.col(key).alias("_key")).checkpoint())
    side = cdm.small_if_counted(repeated, KEY_BYTES)
    return df.join(side, df[key].eqNullSafe(side["_key"]), "left_semi")


def validate_cdm(cdm: Cdm, fail_on_duplicate_concepts: bool = True) -> DataFrame:
    """Per present table: rows, distinct non-null keys and exact repeated rows.

    Rows and distinct keys of all tables come from one job.  Repeated rows
    are found without moving whole rows where possible: a 64-bit hash of each
    row is aggregated first, a row whose hash no other row shares has no copy,
    and only the rows sharing a hash are compared whole (see
    :func:`rows_with_repeated_key`), so the count stays exact.  The report is
    returned as a small DataFrame.  A concept_id held twice raises
    :class:`DuplicateConceptError`.
    """
    present = [name for name in REQUIRED_TABLES if cdm.has(name)]
    if not present:
        return cdm.spark.createDataFrame([], VALIDATION_DDL)
    # countDistinct over the key columns skips rows with a null key; over a
    # struct of all columns it counts whole rows with nulls equal.
    sizes = {r["table_name"]: (r["n_rows"], r["n_distinct_key"]) for r in _union_all([
        cdm.table(name).agg(F.count(F.lit(1)).alias("n_rows"),
                            F.countDistinct(*[F.col(k) for k in TABLE_KEYS[name]])
                            .alias("n_distinct_key"))
        .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_key")
        for name in present]).collect()}
    repeated = []
    for name in present:
        df = cdm.table(name)
        whole = [F.col(c) for c in df.columns]
        df = rows_with_repeated_key(cdm, df.withColumn("_hash", F.xxhash64(*whole)), "_hash")
        repeated.append(df.agg((F.count(F.lit(1)) - F.countDistinct(F.struct(*whole)))
                               .alias("n_repeated_rows")).select(F.lit(name).alias("table_name"),
                                                                 "n_repeated_rows"))
    copies = {r["table_name"]: r["n_repeated_rows"] for r in _union_all(repeated).collect()}
    rows = [(name, sizes[name][0], sizes[name][1], copies[name]) for name in present]
    if fail_on_duplicate_concepts and "concept" in sizes:
        n_rows, n_keys = sizes["concept"]
        if n_keys != n_rows:
            raise DuplicateConceptError(
                f"concept holds {n_rows} rows but {n_keys} distinct concept_id values; "
                "decoding joins would multiply rows")
    return cdm.spark.createDataFrame(rows, VALIDATION_DDL)


VALIDATION_DDL = "table_name string, n_rows bigint, n_distinct_key bigint, n_repeated_rows bigint"


PERSON_TABLES = ["death", "visit_occurrence"] + [d.table for d in DOMAINS]


def known_persons(cdm: Cdm) -> DataFrame:
    """The person ids of the person table, broadcast when their counted size fits."""
    return cdm.small_if_counted(cdm.table("person").select("person_id"), PERSON_ID_BYTES)


def orphan_rows(cdm: Cdm, table: str, persons: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` whose person_id matches no person, unchanged."""
    persons = persons if persons is not None else known_persons(cdm)
    return cdm.table(table).join(persons, "person_id", "left_anti")


def orphan_person_records(cdm: Cdm, quarantine_path: str | None = None) -> DataFrame:
    """Per checked table: orphan rows and their distinct persons (zero rows included).

    With ``quarantine_path`` the orphan rows of each table are written,
    unchanged, to a new folder ``<quarantine_path>/<table>``; the path must
    not exist yet.
    """
    parts = []
    persons = known_persons(cdm)
    for table in PERSON_TABLES:
        orphans = orphan_rows(cdm, table, persons)
        if quarantine_path:
            target = f"{quarantine_path.rstrip('/')}/{table}"
            orphans.write.mode("errorifexists").parquet(target)
            # Counted from the written table, so the anti-join runs once.
            orphans = cdm.spark.read.parquet(target)
        parts.append(orphans.agg(
            F.count(F.lit(1)).alias("n_orphan_rows"),
            F.countDistinct("person_id").alias("n_orphan_persons"))
            .select(F.lit(table).alias("table_name"), "n_orphan_rows", "n_orphan_persons"))
    return _union_all(parts)


def records_after_death(cdm: Cdm) -> DataFrame:
    """Clinical records dated after the person's earliest death date."""
    deaths = earliest_death(cdm)
    parts = []
    for dom in DOMAINS:
        rec = cdm.table(dom.table).select(
            F.lit(dom.table).alias("table_name"),
            F.col(dom.record_id).alias("record_id"),
            record_date(dom.start_column, dom.date_fallback).alias("record_date"),
            "person_id")
        parts.append(rec)
    # Deaths are few (one row per deceased person): broadcast when their
    # counted size fits, so the record tables are not shuffled; otherwise a
    # join on person_id with the records filtered to those with a date.
    recs = _union_all(parts).where(F.col("record_date").isNotNull())
    joined = recs.join(cdm.small_if_counted(deaths, DEATH_ROW_BYTES), "person_id")
    return (joined.where(F.col("record_date") > F.col("death_date"))
            .select("table_name", "record_id", "record_date", "person_id", "death_date")
            .dropDuplicates(["table_name", "record_id", "record_date"]))


def visit_date_inversions(cdm: Cdm) -> DataFrame:
    """Visits whose end is strictly before their start, with the gap in hours."""
    v = cdm.table("visit_occurrence")
    start, end = F.col("visit_start_datetime"), F.col("visit_end_datetime")
    return (v.where(end.isNotNull() & (end < start))
            .select("visit_occurrence_id", "visit_start_datetime", "visit_end_datetime",
                    "person_id",
                    (F.timestamp_diff("MICROSECOND", end, start) / F.lit(3_600_000_000.0))
                    .alias("gap_hours"))
            .dropDuplicates(["visit_occurrence_id", "visit_start_datetime", "visit_end_datetime"]))


def duplicate_record_ids(cdm: Cdm) -> DataFrame:
    """Record ids on two or more rows, with the number of distinct versions.

    Only the rows of repeated ids are grouped by whole row (see
    :func:`rows_with_repeated_key`); exact copies collapse map-side.
    """
    tables = [(d.table, d.record_id) for d in DOMAINS] + [("visit_occurrence",
                                                            "visit_occurrence_id")]
    parts = []
    for table, id_col in tables:
        df = rows_with_repeated_key(cdm, cdm.table(table), id_col)
        per_version = df.groupBy(F.col(id_col).alias("record_id"), *[F.col(c) for c in df.columns
                                                                      if c != id_col]).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(per_version.groupBy("record_id").agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"))
            .select(F.lit(table).alias("table_name"), "record_id", "n_rows", "n_versions"))
    return _union_all(parts)


def _keep_one_row(df: DataFrame, key: str) -> DataFrame:
    """One whole row per ``key``: the greatest by its column values (deterministic)."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def condition_dedup(cdm: Cdm, output_path: str | None = None) -> DataFrame:
    """One row per condition_occurrence_id: exact copies merged, one whole row kept.

    Where the rows of an id differ, the row kept is the greatest by its
    column values, so the choice is deterministic.  Ids on one row pass
    through untouched: the repeated ids are found from the id column alone
    and only their rows are grouped.  While those ids fit the broadcast
    budget, the table is not shuffled to tell the two apart.  With
    ``output_path`` the result is written as a new run folder under it,
    which replaces earlier runs as the current table (see
    :func:`current_table`); earlier runs are left in place, never deleted.
    """
    key = "condition_occurrence_id"
    df = cdm.table("condition_occurrence")
    lineage_dir(cdm.spark)
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select(F.col(key).alias("_key")).checkpoint())
    side = cdm.small_if_counted(repeated, KEY_BYTES)
    on = df[key].eqNullSafe(side["_key"])
    single = df.join(side, on, "left_anti")
    out = single.unionByName(_keep_one_row(df.join(side, on, "left_semi"), key))
    if output_path:
        target = new_run_path(output_path)
        out.write.mode("errorifexists").parquet(target)
        return cdm.spark.read.parquet(target)
    return out


def current_table(spark, output_path: str) -> DataFrame:
    """The latest committed run written under ``output_path``."""
    runs = committed_runs(spark, output_path)
    if not runs:
        raise FileNotFoundError(f"no committed run under {output_path}")
    return spark.read.parquet(runs[-1])


def unmapped_source_values(cdm: Cdm) -> DataFrame:
    """Per (domain, source value) of records without a standard concept: counts."""
    parts = []
    for dom in DOMAINS:
        c = F.col(dom.concept_column)
        parts.append(cdm.table(dom.table).where(c.isNull() | (c == 0)).select(
            F.lit(dom.name).alias("domain_id"), F.col(dom.source_value_column).alias("source_value"),
            "person_id"))
    return _union_all(parts).groupBy("domain_id", "source_value").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("person_id").alias("n_persons"))


def _records_with_concept(cdm: Cdm) -> DataFrame:
    parts = []
    for dom in DOMAINS:
        c = F.col(dom.concept_column)
        parts.append(cdm.table(dom.table).where(c.isNotNull() & (c != 0)).select(
            F.lit(dom.name).alias("domain_id"), c.alias("concept_id"), "person_id"))
    return _union_all(parts)


def invalid_concept_references(cdm: Cdm) -> DataFrame:
    """Per (domain, concept): records whose concept is absent from or deprecated in concept."""
    recs = _records_with_concept(cdm)
    counts = recs.groupBy("domain_id", "concept_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("person_id").alias("n_persons"))
    status = cdm.table("concept").select("concept_id", is_valid().alias("_valid"))
    joined = counts.join(cdm.small(status), "concept_id", "left")
    reason = (F.when(F.col("_valid").isNull(), F.lit("absent"))
              .when(~F.col("_valid"), F.lit("deprecated")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("domain_id", "concept_id", "reason", "n_records", "n_persons"))


def cross_domain_records(cdm: Cdm) -> DataFrame:
    """Per (table domain, concept domain): records filed outside their concept's domain."""
    recs = _records_with_concept(cdm)
    per_concept = recs.groupBy("domain_id", "concept_id", "person_id").agg(
        F.count(F.lit(1)).alias("_n"))
    valid = cdm.table("concept").where(is_valid()).select(
        "concept_id", F.col("domain_id").alias("concept_domain"))
    joined = per_concept.join(cdm.small(valid), "concept_id")
    crossed = joined.where(~F.col("concept_domain").contains(F.col("domain_id")))
    return crossed.groupBy(F.col("domain_id").alias("table_domain"), "concept_domain").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.countDistinct("person_id").alias("n_persons"))


def dangling_visit_references(cdm: Cdm) -> DataFrame:
    """Per record table: rows pointing to a missing visit or another person's visit.

    Rows without a visit are counted directly and never enter the joins: a
    shuffled join sends every null key to one task, and about a tenth of the
    rows carry none.
    """
    visits = cdm.table("visit_occurrence").select(
        F.col("visit_occurrence_id").alias("_vid"), F.col("person_id").alias("_vpid"))
    visit_ids = visits.select("_vid").distinct()
    visit_pairs = visits.distinct()
    parts = []
    for dom in DOMAINS:
        rec = cdm.table(dom.table).select("person_id", "visit_occurrence_id")
        vid = F.col("visit_occurrence_id")
        # Pre-aggregate per (person, visit) so repeats and busy persons become
        # one row each before the joins to visits.
        per_pair = rec.where(vid.isNotNull()).groupBy("person_id", "visit_occurrence_id").agg(
            F.count(F.lit(1)).alias("_n"))
        with_id = per_pair.join(visit_ids, vid == F.col("_vid"), "left")
        with_pair = with_id.join(
            visit_pairs.withColumnRenamed("_vid", "_pvid"),
            (vid == F.col("_pvid")) & (F.col("person_id") == F.col("_vpid")),
            "left").select("_vid", "_pvid", "_n", F.lit(False).alias("_no_visit"))
        no_visit = rec.where(vid.isNull()).select(
            F.lit(None).cast("bigint").alias("_vid"), F.lit(None).cast("bigint").alias("_pvid"),
            F.lit(1).cast("bigint").alias("_n"), F.lit(True).alias("_no_visit"))
        rows = with_pair.unionByName(no_visit)
        n, none = F.col("_n"), F.col("_no_visit")
        counted = rows.agg(
            F.sum(F.when(~none & F.col("_vid").isNull(), n)).alias("n_missing"),
            F.sum(F.when(~none & F.col("_vid").isNotNull() & F.col("_pvid").isNull(), n))
            .alias("n_other_person"),
            F.sum(F.when(none, n)).alias("n_null_visit"))
        parts.append(counted.select(
            F.lit(dom.table).alias("table_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_missing", "n_other_person", "n_null_visit")]))
    return _union_all(parts)
