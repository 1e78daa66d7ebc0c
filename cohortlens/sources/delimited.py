"""Tables delivered as delimited text: every readable record loaded as it is, every other set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.publishing import publish, published
from cohortlens.schema import TABLE_COLUMNS, ddl

# Quotes within quoted fields are doubled; backslashes, delimiters, line breaks and spaces there are text.
FORMAT = {"header": "true", "sep": "\t", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd"}


def load_delimited(spark: SparkSession, source: str, table: str, path: str, options: dict[str, str] | None = None) -> str:
    """Load the delimited files at ``source`` as ``table`` and publish a run under ``path``; return its folder.

    Datasets: ``loaded``, the records in the table's declared layout; ``rejected``, (record, reason) with each
    unreadable record as delivered; ``counts``, one row of delivered, loaded and rejected.  A record is rejected whole
    when a field is not of its column's type or the number of fields differs.  Empty fields are null.  Records may
    span lines, so a file is read by one task: large deliveries should come as several files.
    """
    names = [name for name, _ in TABLE_COLUMNS[table]]
    read = (spark.read.options(**FORMAT | (options or {})).option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("enforceSchema", "true").option("columnNameOfCorruptRecord", "_record")
            .schema(f"{ddl(table)}, _record string").csv(source))
    # Read once: a reader that is asked for some columns only does not look at the others.
    held = published(spark, publish(spark, f"{path.rstrip('/')}/delivered", {"records": read}), "records")
    ids = [n for n, kind in TABLE_COLUMNS[table] if kind != "string"]
    unread = F.concat_ws(", ", *[F.when(F.col(n).isNull(), F.lit(n)) for n in ids])
    rejected = held.where("_record is not null").select(
        F.col("_record").alias("record"),
        F.when(unread == "", "wrong number of fields").otherwise(F.concat(F.lit("not readable: "), unread)).alias("reason"))
    counts = held.agg(F.count("*").alias("delivered"), F.count_if(F.col("_record").isNull()).alias("loaded"),
                      F.count("_record").alias("rejected"))
    return publish(spark, path, {"loaded": held.where("_record is null").select(*names), "rejected": rejected, "counts": counts})
