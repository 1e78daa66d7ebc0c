"""Loading the data-model tables: Parquet folders, catalog tables, JDBC databases.

A :class:`Cdm` holds one lazy DataFrame per table, each cast to the declared
types of :mod:`cohortlens.schema`, and only with the declared columns, so
that scans read no more than the jobs use.  Nothing is collected: the tables
stay on the cluster and every operator builds on them lazily.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schema import REQUIRED_TABLES, TABLE_COLUMNS, TABLE_KEYS, ddl

LOAD_REPORT_DDL = "table_name string, present boolean, n_rows bigint, has_rows boolean"

# The vocabulary does not grow with the number of persons.  Frames bounded by
# it (dictionaries, expanded concept sets) are shipped whole to every executor
# for decoding and concept-set joins while the whole concept table, measured
# on the data, fits this budget.  Above it the joins fall back to shuffles
# (with adaptive skew splitting) instead of broadcasts.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Broadcast size of one person id, hash-table share included.
PERSON_ID_BYTES = 24
# Per concept row, besides its strings: two ids, two dates and the share of
# the broadcast hash table's own structure.
FIXED_BYTES_PER_CONCEPT = 64
CONCEPT_STRING_COLUMNS = ("concept_name", "domain_id", "vocabulary_id", "concept_class_id",
                          "standard_concept", "concept_code", "invalid_reason")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their types.

    Column names are matched without regard to case; a declared column the
    source lacks is returned as typed nulls.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, kind in TABLE_COLUMNS[table]:
        actual = by_lower.get(name)
        if actual is None:
            cols.append(F.lit(None).cast(kind).alias(name))
        else:
            cols.append(F.col(f"`{actual}`").cast(kind).alias(name))
    return df.select(*cols)


class Cdm:
    """The tables of one data-model instance as lazy, typed DataFrames."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 expected: Iterable[str] = REQUIRED_TABLES,
                 loaders: dict[str, Callable[[], DataFrame | None]] | None = None):
        self.spark = spark
        self._tables = dict(tables)
        self.expected = list(expected)
        # Tables not yet resolved: name -> function returning the DataFrame,
        # or None when the table is absent.  Resolved on first use.
        self._loaders = dict(loaders or {})
        self._concept_size: tuple[int, int] | None = None
        # Small frames built once per Cdm (criteria pairs), keyed by their content.
        self.memo: dict = {}

    def _resolve(self, name: str) -> None:
        loader = self._loaders.pop(name, None)
        if loader is not None:
            df = loader()
            if df is not None:
                self._tables[name] = df

    def _resolve_all(self) -> None:
        for name in list(self._loaders):
            self._resolve(name)

    # ------------------------------------------------------------------ loading
    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Cdm":
        """Wrap DataFrames already in hand (cast to the declared layout)."""
        return cls(spark, {name: conform(df, name) for name, df in frames.items()})

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str,
                     tables: Iterable[str] = REQUIRED_TABLES, infer_schema: bool = False,
                     as_delivered: bool = False) -> "Cdm":
        """Read ``<path>/<table>.parquet`` (or ``<path>/<table>``) for each table.

        Each table is located when it is first used.  By default it is read
        with its declared schema, which spares the footer-reading job Spark
        runs to infer a schema; columns are matched without regard to case,
        absent ones read as nulls, and narrower numeric types in the files are
        widened on read.  ``infer_schema`` reads the files' own schema instead
        and casts it, for files holding other types.  ``as_delivered`` keeps
        the files' own columns and types, for jobs that hand tables on.
        """
        base = path.rstrip("/")

        def loader(name: str) -> Callable[[], DataFrame | None]:
            def load() -> DataFrame | None:
                reader = spark.read if infer_schema or as_delivered else spark.read.schema(ddl(name))
                for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
                    try:
                        found = reader.parquet(candidate)
                        return found if as_delivered else conform(found, name)
                    except AnalysisException:
                        continue
                return None
            return load

        tables = list(tables)
        return cls(spark, {}, tables, {name: loader(name) for name in tables})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None,
                     tables: Iterable[str] = REQUIRED_TABLES) -> "Cdm":
        """Read tables registered in the session catalog (Hive, Unity, views)."""
        found: dict[str, DataFrame] = {}
        for name in tables:
            qualified = f"{database}.{name}" if database else name
            if spark.catalog.tableExists(qualified):
                found[name] = conform(spark.table(qualified), name)
        return cls(spark, found, tables)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, schema: str | None = None,
                  properties: dict[str, str] | None = None, num_partitions: int = 8,
                  tables: Iterable[str] = REQUIRED_TABLES) -> "Cdm":
        """Read tables from a relational database over JDBC.

        Table names are tried as given, in upper and in lower case, because
        databases differ in the case they store unquoted names in.  Only the
        declared columns are selected (Spark pushes the projection into the
        query it sends).  Each table is read in ``num_partitions`` parallel
        slices on its numeric identifying column, with bounds taken from the
        database.
        """
        props = dict(properties or {})
        found: dict[str, DataFrame] = {}
        for name in tables:
            for candidate in dict.fromkeys((name, name.upper(), name.lower())):
                qualified = f"{schema}.{candidate}" if schema else candidate
                try:
                    probe = spark.read.jdbc(url, qualified, properties=props)
                    columns = probe.columns
                except Exception:  # the database says the table does not exist
                    continue
                df = probe
                key = TABLE_KEYS[name][0]
                actual_key = next((c for c in columns if c.lower() == key), None)
                if actual_key is not None and num_partitions > 1:
                    # Bounds of the key, computed by the database (aggregate
                    # push-down) in whatever SQL dialect it speaks.
                    bounds = (spark.read.option("pushDownAggregate", "true")
                              .jdbc(url, qualified, properties=props)
                              .agg(F.min(actual_key), F.max(actual_key)).first())
                    if bounds is not None and bounds[0] is not None and bounds[1] is not None:
                        df = spark.read.jdbc(
                            url, qualified, column=actual_key, lowerBound=int(bounds[0]),
                            upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                            properties=props)
                found[name] = conform(df, name)
                break
        return cls(spark, found, tables)

    # ----------------------------------------------------------------- access
    @property
    def present(self) -> list[str]:
        self._resolve_all()
        return [t for t in self.expected if t in self._tables] + [
            t for t in self._tables if t not in self.expected]

    def has(self, name: str) -> bool:
        self._resolve(name)
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        self._resolve(name)
        try:
            return self._tables[name]
        except KeyError:
            raise KeyError(f"table {name!r} is not loaded; present: {self.present}") from None

    def with_table(self, name: str, df: DataFrame) -> "Cdm":
        """A copy with one table replaced (cast to its declared layout)."""
        self._resolve_all()
        tables = dict(self._tables)
        tables[name] = conform(df, name)
        return Cdm(self.spark, tables, self.expected)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register each loaded table as a temporary view, for SQL and later jobs."""
        self._resolve_all()
        names = []
        for name, df in self._tables.items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    # ------------------------------------------------------------ broadcasting
    def concept_size(self) -> tuple[int, int]:
        """(rows, estimated bytes) of the concept table, from one aggregation per Cdm."""
        if self._concept_size is None:
            text = sum(F.coalesce(F.length(c), F.lit(0)) for c in CONCEPT_STRING_COLUMNS)
            row = self.table("concept").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(text).alias("chars")).first()
            n, chars = int(row["n"]), int(row["chars"] or 0)
            # Strings are held as UTF-8; a character is counted as up to two bytes.
            self._concept_size = (n, n * FIXED_BYTES_PER_CONCEPT + 2 * chars)
        return self._concept_size

    def concept_rows(self) -> int:
        return self.concept_size()[0]

    def vocabulary_broadcastable(self) -> bool:
        return self.concept_size()[1] <= BROADCAST_MAX_BYTES

    def small(self, df: DataFrame, row_bytes: int | None = None) -> DataFrame:
        """Broadcast ``df`` when it is bounded by the vocabulary and that is small.

        Use only for frames whose rows are concepts (dictionaries, expanded
        concept sets), whose size is bounded by the concept table.  When the
        whole vocabulary is over the budget, the frame itself is measured, by
        ``row_bytes`` per row or by its own columns, and still broadcast if it
        fits: the few genders stay a broadcast beside any vocabulary.
        """
        return F.broadcast(df) if self.fits(df, row_bytes) else df

    def fits(self, df: DataFrame, row_bytes: int | None = None) -> bool:
        """Whether a frame of concepts fits the broadcast budget."""
        if self.vocabulary_broadcastable():
            return True
        if row_bytes is not None:
            return self.counted_fits(df, row_bytes)
        text = [F.coalesce(F.length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
        n, chars = df.agg(F.count(F.lit(1)), F.sum(sum(text, F.lit(0)))).first()
        return n * FIXED_BYTES_PER_CONCEPT + 2 * (chars or 0) <= BROADCAST_MAX_BYTES

    def small_if_counted(self, df: DataFrame, row_bytes: int) -> DataFrame:
        """Broadcast ``df`` only if its counted rows of ``row_bytes`` fit the budget.

        For frames with no size bound known in advance: those derived from the
        vocabulary that can be many times its size (the ancestor closure), and
        per-person frames that grow with the data but are much smaller than the
        record tables (one death date per deceased person, the person ids).
        Otherwise the join is shuffled.
        """
        return F.broadcast(df) if self.counted_fits(df, row_bytes) else df

    def counted_fits(self, df: DataFrame, row_bytes: int) -> bool:
        """Whether ``df``, counted, fits the broadcast budget at ``row_bytes`` per row."""
        return df.count() * row_bytes <= BROADCAST_MAX_BYTES

    # ----------------------------------------------------------------- report
    def load_report(self, warn: bool = True) -> DataFrame:
        """One row per expected table: present, n_rows (all rows), has_rows.

        Counting is one Spark job over all present tables.  Absent and empty
        tables raise a warning each.
        """
        self._resolve_all()
        counted = [
            self._tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows")
            for name in self.expected if name in self._tables
        ]
        counts: dict[str, int] = {}
        if counted:
            union = counted[0]
            for part in counted[1:]:
                union = union.unionByName(part)
            counts = {r["table_name"]: r["n_rows"] for r in union.collect()}
        rows = []
        for name in self.expected:
            n = counts.get(name)
            present = name in self._tables
            rows.append((name, present, n if present else None, bool(present and n)))
            if warn and not present:
                warnings.warn(f"required table {name} is absent", stacklevel=2)
            elif warn and not n:
                warnings.warn(f"required table {name} has no rows", stacklevel=2)
        return self.spark.createDataFrame(rows, LOAD_REPORT_DDL)
