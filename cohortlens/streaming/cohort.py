"""Structured Streaming jobs over record tables that arrive as files.

The record tables are read with ``readStream`` (new files of a table folder
are new rows); the vocabulary is static.  Progress lives in a checkpoint
folder, so a stopped job restarted with the same checkpoint and output
continues without losing or repeating rows.

* Cohort membership: each record stream is joined to the broadcast concept
  set (a stream-static join), the six streams are unioned and de-duplicated
  on person_id in the state store; new persons are appended to a Parquet
  file sink, which is exactly-once with its checkpoint.
* Cohort with exclusion: the criteria each person has met are kept as state;
  entering and leaving the cohort are appended as changes.
* Running counts: streaming aggregations in update mode.  Each micro-batch
  writes the keys it changed, with their current totals, to a run folder
  named after the batch; a batch replayed after a stop finds its committed
  folder and writes nothing.  The current result is, per key, the row of the
  latest batch.  State is keyed by concept, or by (concept, person), and is
  spread over the state-store partitions, so no key's history sits in one
  task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.criteria import Criteria
from cohortlens.operators.cohort import side_concepts
from cohortlens.operators.vocabulary import CriteriaLike, map_criteria, search_concept_rows
from cohortlens.runtime import is_directory, lineage_dir, list_children, path_exists
from cohortlens.schema import DOMAIN_BY_NAME, DOMAINS, TABLE_COLUMNS
from cohortlens.sources.cdm import Cdm


def table_stream(spark: SparkSession, location: str, table: str, columns: list[str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``<location>/<table>`` (a folder) or ``<table>.parquet``.

    Only ``columns`` are read, with their declared types.
    """
    types = dict(TABLE_COLUMNS[table])
    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = location.rstrip("/")
    for candidate in (f"{base}/{table}", f"{base}/{table}.parquet"):
        if is_directory(spark, candidate):
            return reader.parquet(candidate)
    single = f"{base}/{table}.parquet"
    if path_exists(spark, single):
        # A single file: a one-file glob, with the folder as base path.
        return reader.option("basePath", base).parquet(f"{single[:-1]}[{single[-1]}]")
    raise FileNotFoundError(f"no stream source for {table} under {location}")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def cohort_membership_stream(cdm: Cdm, location: str, criteria: CriteriaLike, output_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str | None = None, wait: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each person to ``output_path`` once, when a first matching record arrives."""
    spark = cdm.spark
    lineage_dir(spark)
    crit = Criteria.of(criteria, "mapped", "or")
    # The concept set is computed once and kept in the checkpoint folder, so
    # micro-batches join to stored rows instead of re-deriving the expansion.
    concepts = (search_concept_rows(cdm, crit)
                .select("domain_id", F.col("concept_id").alias("_match")).distinct().checkpoint())
    parts = [
        table_stream(spark, location, dom.table, ["person_id", dom.concept_column],
                     max_files_per_trigger)
        .select(F.lit(dom.name).alias("domain_id"), "person_id",
                F.col(dom.concept_column).alias("_match"))
        for dom in DOMAINS
    ]
    records = reduce(lambda a, b: a.unionByName(b), parts)
    persons = (records.join(cdm.small(concepts, 48), ["domain_id", "_match"]).select("person_id")
               .dropDuplicates(["person_id"]))
    writer = (persons.withColumn("found_at", F.current_timestamp())
              .writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return _run(_trigger(writer, available_now, interval).start(), wait)


def cohort_members(spark: SparkSession, output_path: str) -> DataFrame:
    """The persons a membership stream has emitted so far."""
    if not path_exists(spark, f"{output_path.rstrip('/')}/_spark_metadata"):
        return spark.createDataFrame([], "person_id bigint")
    return spark.read.parquet(output_path).select("person_id").distinct()


# ------------------------------------------------------------------- exclusion
def _membership_changes(included: set[int], excluded: set[int] | None):
    """Follow one person: report True on entering the cohort and False on leaving it."""
    def follow(key, batches, state):
        import pandas as pd

        met, member = state.get if state.exists else ([], False)
        met = set(met).union(*[batch["criterion"].unique().tolist() for batch in batches])
        inside = included <= met and not (excluded is not None and excluded <= met)
        state.update((sorted(met), inside))
        if inside != member:
            yield pd.DataFrame({"person_id": [key[0]], "entered": [inside]})
    return follow


def cohort_changes_stream(cdm: Cdm, location: str, include: CriteriaLike, exclude: CriteriaLike | None,
                          output_path: str, checkpoint_path: str, available_now: bool = True,
                          interval: str | None = None, wait: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append (person_id, entered) to ``output_path`` whenever a person enters or leaves the cohort.

    A person enters once the inclusion side is met, unless the exclusion side is met already, and leaves when it is
    met later; records are never withdrawn, so nobody returns.  The state of a person is the short list of criteria
    met so far.  It and the output are committed with the micro-batch: after a stop no change is lost or repeated.
    """
    spark = cdm.spark
    lineage_dir(spark)
    sides = [Criteria.of(include)] + ([] if exclude is None else [Criteria.of(exclude)])
    # Each criterion gets a number; an *or* side has one for all its pairs.
    numbers = [(side, *(pair if crit.rule == "and" else (None, None)), number) for side, crit in enumerate(sides)
               for number, pair in enumerate(crit.pairs if crit.rule == "and" else [None], 1000 * side)]
    numbered = spark.createDataFrame(numbers, "side int, v string, c string, criterion int")
    concepts = reduce(DataFrame.unionByName, [side_concepts(cdm, i, c) for i, c in enumerate(sides)])
    concepts = (concepts.join(F.broadcast(numbered), (F.col("_side") == F.col("side")) & F.col("vocabularies").eqNullSafe(
        F.col("v")) & F.col("codes").eqNullSafe(F.col("c")))
        .select("domain_id", "_kind", "_match", "criterion").distinct().checkpoint())
    needed = []
    for side, crit in enumerate(sides):
        known = {(r.vocabularies, r.codes) for r in map_criteria(cdm, crit).select("vocabularies", "codes").distinct().collect()}
        of_side = {n for s, v, c, n in numbers if s == side and (v is None or (v, c) in known)}
        needed.append(of_side or {-1})  # no known criterion: never met
    parts = []
    for dom in DOMAINS:
        kinds = F.array(*[F.struct(F.lit(kind).alias("_kind"), F.col(column).alias("_match")) for kind, column in (
            ("mapped", dom.concept_column), ("direct", dom.source_concept_column)) if kind in {c.strategy for c in sides}])
        parts.append(table_stream(spark, location, dom.table, ["person_id", dom.concept_column, dom.source_concept_column],
                                  max_files_per_trigger)
                     .select(F.lit(dom.name).alias("domain_id"), "person_id", F.explode(kinds).alias("held"))
                     .select("domain_id", "person_id", "held.*"))
    hits = reduce(DataFrame.unionByName, parts).join(cdm.small(concepts, 64), ["domain_id", "_kind", "_match"])
    changes = hits.select("person_id", "criterion").groupBy("person_id").applyInPandasWithState(
        _membership_changes(needed[0], needed[1] if len(sides) > 1 else None), "person_id long, entered boolean",
        "met array<int>, member boolean", "append", "NoTimeout")
    writer = (changes.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return _run(_trigger(writer, available_now, interval).start(), wait)


def current_cohort(spark: SparkSession, output_path: str) -> DataFrame:
    """The persons who have entered and not left, by the changes that :func:`cohort_changes_stream` has written."""
    if not path_exists(spark, f"{output_path.rstrip('/')}/_spark_metadata"):
        return spark.createDataFrame([], "person_id bigint")
    return spark.read.schema("person_id bigint, entered boolean").parquet(output_path).groupBy("person_id").agg(
        F.bool_and("entered").alias("inside")).where("inside").select("person_id")


# --------------------------------------------------------------- batch updates
def _batch_writer(output_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch once to ``run-b<id>-<uuid>``."""
    base = output_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prefix = f"run-b{batch_id:012d}-"
        done = [n for n in list_children(spark, base) if n.startswith(prefix)
                and path_exists(spark, f"{base}/{n}/_SUCCESS")]
        if done:
            return
        target = f"{base}/{prefix}{uuid.uuid4().hex[:8]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode(
            "errorifexists").parquet(target)

    return write


def _committed(spark: SparkSession, base: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, folder) of committed folders ``<prefix><batch id>-<id>`` under ``base``."""
    found = []
    for name in list_children(spark, base):
        if name.startswith(prefix) and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            found.append((int(name[len(prefix):len(prefix) + 12]), f"{base}/{name}"))
    return sorted(found)


def _latest_rows(spark: SparkSession, output_path: str,
                 keys: list[str]) -> tuple[DataFrame, int] | None:
    """Per key the latest row (with its ``_batch``), and the last batch id read.

    Reads the newest committed snapshot, if any, and only the batches
    written after it.
    """
    base = output_path.rstrip("/")
    snaps = _committed(spark, base, "snap-b")
    upto = snaps[-1][0] if snaps else -1
    runs = [(b, p) for b, p in _committed(spark, base, "run-b") if b > upto]
    paths = ([snaps[-1][1]] if snaps else []) + [p for _, p in runs]
    if not paths:
        return None
    last = max([upto] + [b for b, _ in runs])
    df = spark.read.parquet(*paths)
    values = [c for c in df.columns if c not in keys and c != "_batch"]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "_v._batch"), last


def latest_updates(spark: SparkSession, output_path: str, keys: list[str], ddl: str) -> DataFrame:
    """Per key, the values written by the latest batch under ``output_path``."""
    found = _latest_rows(spark, output_path, keys)
    if found is None:
        return spark.createDataFrame([], ddl)
    return found[0].drop("_batch")


def compact_updates(spark: SparkSession, output_path: str, keys: list[str]) -> str | None:
    """Write the current row per key as a snapshot; later reads start from it.

    A long-running stream leaves one folder per micro-batch; after compaction
    readers read the snapshot and only the batches written after it.  Older
    folders are left in place.  Returns the snapshot folder (None when
    nothing has been written yet).
    """
    found = _latest_rows(spark, output_path, keys)
    if found is None:
        return None
    rows, last = found
    target = f"{output_path.rstrip('/')}/snap-b{last:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(target)
    return target


def _update_stream(df: DataFrame, output_path: str, checkpoint_path: str, available_now: bool,
                   interval: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(_batch_writer(output_path))
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start()


def concept_counts_stream(spark: SparkSession, location: str, output_path: str,
                          checkpoint_path: str, available_now: bool = True,
                          interval: str | None = None, wait: bool = True,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Running records and distinct persons per lab concept over the measurement stream.

    Two streaming queries share the source: one counts rows per concept; the
    other de-duplicates (concept, person) in the state store and counts the
    first sightings per concept.
    """
    base = output_path.rstrip("/")
    ck = checkpoint_path.rstrip("/")

    def source() -> DataFrame:
        return table_stream(spark, location, "measurement",
                            ["person_id", "measurement_concept_id"], max_files_per_trigger
                            ).where(F.col("measurement_concept_id").isNotNull())

    records = source().groupBy("measurement_concept_id").agg(F.count(F.lit(1)).alias("n_records"))
    persons = (source().dropDuplicates(["measurement_concept_id", "person_id"])
               .groupBy("measurement_concept_id").agg(F.count(F.lit(1)).alias("n_persons")))
    queries = [
        _update_stream(records, f"{base}/records", f"{ck}/records", available_now, interval),
        _update_stream(persons, f"{base}/persons", f"{ck}/persons", available_now, interval),
    ]
    for q in queries:
        _run(q, wait)
    return queries


def compact_concept_counts(spark: SparkSession, output_path: str) -> None:
    """Snapshot the running lab counts (see :func:`compact_updates`)."""
    base = output_path.rstrip("/")
    for part in ("records", "persons"):
        compact_updates(spark, f"{base}/{part}", ["measurement_concept_id"])


def current_concept_counts(spark: SparkSession, output_path: str) -> DataFrame:
    base = output_path.rstrip("/")
    rec = latest_updates(spark, f"{base}/records", ["measurement_concept_id"],
                         "measurement_concept_id bigint, n_records bigint")
    per = latest_updates(spark, f"{base}/persons", ["measurement_concept_id"],
                         "measurement_concept_id bigint, n_persons bigint")
    return rec.join(per, "measurement_concept_id", "left").select(
        "measurement_concept_id", "n_records",
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"))


def first_diagnosis_stream(spark: SparkSession, location: str, output_path: str,
                           checkpoint_path: str, available_now: bool = True,
                           interval: str | None = None, wait: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Earliest start and record count per (person, condition) over the condition stream.

    No watermark: a late row older than the current first start still
    replaces it, and no arrival is dropped.
    """
    dom = DOMAIN_BY_NAME["Condition"]
    s = (table_stream(spark, location, dom.table,
                      ["person_id", dom.concept_column, dom.start_column], max_files_per_trigger)
         .where(F.col(dom.concept_column).isNotNull() & F.col(dom.start_column).isNotNull()))
    agg = s.groupBy("person_id", dom.concept_column).agg(
        F.min(dom.start_column).alias("first_start"), F.count(F.lit(1)).alias("n_records"))
    return _run(_update_stream(agg, output_path, checkpoint_path, available_now, interval), wait)


def compact_first_diagnosis(spark: SparkSession, output_path: str) -> str | None:
    """Snapshot the first diagnoses (see :func:`compact_updates`)."""
    return compact_updates(spark, output_path, ["person_id", "condition_concept_id"])


def current_first_diagnosis(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_updates(
        spark, output_path, ["person_id", "condition_concept_id"],
        "person_id bigint, condition_concept_id bigint, first_start timestamp_ntz, n_records bigint")
