"""Secret scans with a ledger of content-addressed texts.

Every text is known by its SHA-256.  A scan looks only at pairs of text and rule
version that the ledger does not hold yet, adds them to it, and joins the
findings back to every document that carries the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.llm.tables import broadcast_if_small, documents_of, stored
from cohortlens.runtime import committed_runs, new_run_path, scratch_path


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The look-behind only saves time: a run of hexadecimal digits is always matched from its start.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
)
BASE = ("assign", "access", "hex")


def _matches(text: Column, rule: Rule) -> Column:
    """Each match with the length of the text before it since the last one."""
    p = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("long"),
        F.transform(F.regexp_extract_all(text, p, F.lit(rule.group)), F.length).alias("value"))
    return lengths


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (blob, kind, start, stop) in ``texts`` (blob, text, todo): positions in code points, end
    exclusive.  Only the rules named in ``todo`` run."""
    # A text that cannot hold a long enough match is passed over by one search.
    scans = F.array(*[F.when(F.array_contains("todo", r.name) & F.col("text").rlike(_long_enough(r)),
                             F.struct(F.lit(i).alias("rule"), _matches(F.col("text"), r).alias("matches")))
                      for i, r in enumerate(rules)])
    hits = texts.select("blob", F.explode(scans).alias("scan")).where("scan is not null").select("blob", "scan.*")
    # A row repeated in full brings its text more than once; the running sum must see each match once.
    hits = hits.dropDuplicates(["blob", "rule"]).select(
        "blob", "rule", F.posexplode("matches").alias("nth", "m")).where("m.long is not null")
    upto = W.partitionBy("blob", "rule").orderBy("nth")
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule") + 1)
    return (hits.withColumn("stop", F.sum(F.col("m.gap") + F.col("m.long")).over(upto))
            .where(F.col("m.value") >= least)
            .select("blob", kind.alias("kind"), (F.col("stop") - F.col("m.long")).alias("start"), "stop"))


def _long_enough(rule: Rule) -> str:
    if rule.kind in ("access", "hex"):
        return rule.pattern[:-1] + f"{{{rule.least - (4 if rule.kind == 'access' else 0)},}}"
    return rule.pattern


def scan_documents(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                   path: str = "doc_id") -> DataFrame:
    """Secrets in every text of ``documents``, by the column ``path``; scans only what ``ledger`` lacks.

    ``documents`` may hold several versions of a path.  The result has one row
    for each input row: path, blob (binary SHA-256 of the text) and findings
    (kind, start, stop), sorted by start and then by the order of the rules.
    A null text counts as empty; a null path is kept; an empty table gives no row.
    ``ledger`` is a folder on shared storage; a run that stopped half-way leaves
    nothing in it.
    """
    spark, text = documents.sparkSession, F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    paths = stored(documents.select(F.col(path).alias("path"), blob.alias("blob")), "secret-paths")
    names = F.array(*[F.lit(r.name) for r in rules])
    todo = paths.groupBy("blob").agg(F.min("path").alias("holder")).withColumn("todo", names)
    runs = committed_runs(spark, ledger)
    if runs:
        seen = (spark.read.parquet(*runs).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_set("scanned"))).alias("seen")))
        todo = (todo.join(seen, "blob", "left")
                .withColumn("todo", F.array_except("todo", F.coalesce("seen", F.array().cast("array<string>"))))
                .drop("seen").where(F.size("todo") > 0))
    todo = stored(todo, "secret-todo")
    texts = (documents.select(F.col(path).alias("path"), text.alias("text"), blob.alias("sha"))
             .join(broadcast_if_small(todo), F.col("path").eqNullSafe(F.col("holder")) & (F.col("sha") == F.col("blob")))
             .select("blob", "text", "todo"))
    found = scan_texts(texts, rules).groupBy("blob").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("findings"))
    run = new_run_path(ledger)
    (todo.join(found, "blob", "left").select("blob", F.col("todo").alias("scanned"), "findings")
     .write.parquet(run))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    known = F.transform(F.flatten(F.collect_list("findings")), lambda f: F.struct(
        f["start"].alias("start"), F.array_position(kinds, f["kind"]).alias("turn"), f["stop"].alias("stop"),
        f["kind"].alias("kind")))
    current = F.filter("findings", lambda f: F.array_contains(kinds, f["kind"]))
    findings = (spark.read.parquet(*runs, run).where("findings is not null").withColumn("findings", current)
                .groupBy("blob").agg(F.array_sort(F.array_distinct(known)).alias("findings")))
    return (paths.join(broadcast_if_small(stored(findings, "secret-findings")), "blob", "left")
            .select("path", "blob", F.coalesce("findings", F.expr(
                "cast(array() as array<struct<start:bigint,turn:bigint,stop:bigint,kind:string>>)")).alias("findings")))


def _of_kind(kind: str) -> Column:
    return F.filter("findings", lambda f: f["kind"] == kind)


def spans_text(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, a digest of the plain kinds, and all spans."""
    found = scan_documents(documents_of(spark, folder), scratch_path(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE))
    return found.select(
        F.col("path").alias("doc_id"),
        *[F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("findings")).alias("spans"))
