"""Turn a delivered database into a clean one, with every removed row accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quality import KEY_BYTES, PERSON_TABLES, known_persons
from cohortlens.runtime import lineage_dir, write_counted
from cohortlens.schema import TABLE_KEYS
from cohortlens.sources.cdm import Cdm

UNCHECKED_TABLES = ["person", "concept", "concept_relationship", "concept_ancestor"]
REASONS = ("orphan", "conflict")
REPORT_DDL = ("table_name string, n_in bigint, n_copies bigint, n_orphans bigint, n_conflicts bigint, "
              "n_clean bigint")


def _judged(rows: DataFrame, columns: list[str], key: str, has_id: bool) -> DataFrame:
    """Distinct ``rows`` with ``_copies``, how many more of each there were, and ``_reason``, null for those kept.

    ``_known`` says whose person is known.  Of several such rows under one id the
    greatest by its column values is kept.
    """
    judged = rows.withColumn("_kept", F.lit(False))
    if has_id:
        # The row to keep joins its equals as one more, so that rows are dealt out by all their columns and
        # an id on very many rows is no task's burden.
        greatest = rows.where("_known").groupBy(key).agg(F.max(F.struct(*columns)).alias("_row"))
        judged = judged.unionByName(greatest.select("_row.*", F.lit(True).alias("_known"),
                                                    F.lit(True).alias("_kept")))
    reason = F.when(F.col("_known").isNull(), "orphan").when(F.lit(has_id) & ~F.col("_kept"), "conflict")
    return judged.groupBy(*columns, "_known").agg(
        (F.count_if(~F.col("_kept")) - 1).alias("_copies"), F.bool_or("_kept").alias("_kept")).select(
        *columns, "_copies", reason.alias("_reason"))


def clean_cdm(cdm: Cdm, path: str) -> DataFrame:
    """Write a clean copy of the tables under ``path`` and report what was removed.

    Deaths, visits and the six record tables are checked, in this order: of
    exactly equal rows one stays; rows whose person is not in the person table
    are quarantined as orphans; of rows that still share their table's own id
    one stays whole and the others are quarantined as conflicts.  Deaths have
    no id of their own, so they have no conflicts.  ``<path>/clean/<table>``
    holds the clean tables, the person and vocabulary tables unchanged beside
    them, and can be loaded like any delivered folder;
    ``<path>/quarantine/<table>`` holds the quarantined rows with a column
    ``reason``.  Neither may exist yet.  Tables loaded ``as_delivered`` keep all
    their columns and types.

    Returns one row per checked table: n_in = n_copies + n_orphans +
    n_conflicts + n_clean.  Each table is scanned three times: its ids alone, to
    find those on two or more rows; then all columns, to set aside the rows of
    these ids and of unknown persons; and once more to write the rest.
    """
    spark, path = cdm.spark, path.rstrip("/")
    lineage_dir(spark)
    # Each id once, so that looking persons up never repeats a row.
    persons = known_persons(cdm).distinct().withColumn("_known", F.lit(True)).checkpoint()
    persons = cdm.small_if_counted(persons, KEY_BYTES)
    report = []
    for table in PERSON_TABLES:
        df, key = cdm.table(table), TABLE_KEYS[table][0]
        ids = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
               .select(F.col(key).alias("_key"), F.lit(True).alias("_repeated")).checkpoint())
        ids = cdm.small_if_counted(ids, KEY_BYTES)
        repeated = df[key].eqNullSafe(ids["_key"])
        aside = (df.join(ids, repeated, "left").join(persons, "person_id", "left")
                 .where("_repeated or _known is null").select(*df.columns, "_repeated", "_known").checkpoint())
        judged = _judged(aside.where("_repeated").drop("_repeated"), df.columns, key,
                         has_id=key != "person_id").checkpoint()

        single = df.join(ids, repeated, "left_anti").join(persons, "person_id", "left_semi")
        kept = judged.where("_reason is null")
        clean = write_counted(single.select(*df.columns).unionByName(kept.select(*df.columns)),
                              f"{path}/clean/{table}", F.count(F.lit(1)).alias("clean"))
        orphans = aside.where("_repeated is null").select(*df.columns, F.lit("orphan").alias("reason"))
        removed = judged.where("_reason is not null").select(*df.columns, F.col("_reason").alias("reason"))
        quarantined = write_counted(orphans.unionByName(removed), f"{path}/quarantine/{table}",
                                    *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
        copies = judged.agg(F.coalesce(F.sum("_copies"), F.lit(0))).first()[0]
        outcomes = (copies, *[quarantined[r] for r in REASONS], clean["clean"])
        report.append((table, sum(outcomes), *outcomes))
    for table in UNCHECKED_TABLES:
        cdm.table(table).write.parquet(f"{path}/clean/{table}")
    return spark.createDataFrame(report, REPORT_DDL)
