"""Sharding: jump consistent hashing of stable keys, with gapless slots inside each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents_of

# Rows of a shard are numbered piece by piece; a piece holds about 1/4096 of them.
PIECES = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of ``key`` among ``shards``, without any table of shards.

    From shard b a key jumps to floor((b + 1) / u), u being a fraction that only
    the key and b decide, until the jump would leave the range.  One more shard
    therefore takes 1 / (shards + 1) of the keys and moves no other.  Keys that
    are null all go to one shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    if shards == 1:
        return F.lit(0)

    def jump(at: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(2 ** 31))
        to = F.floor((at + 1) / u).cast("long")
        return F.when(to < shards, to).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards - 1)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """All ``rows`` with their ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    ``slot`` follows a hash of the key, so a shard is also in shuffled order.
    Repeated keys share a shard and get slots of their own; an input column
    named ``shard`` or ``slot`` is replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    comparable = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]

    def placed(df: DataFrame, *columns: Column) -> DataFrame:
        k = F.col(f"`{key}`")
        return df.select(*columns, jump_shard(k, shards).alias("at"),
                         F.pmod(F.xxhash64(k, F.lit("piece")), F.lit(PIECES)).alias("piece"))

    counts = placed(rows).groupBy("at", "piece").count()
    before = W.partitionBy("at").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    # At most shards * PIECES rows, whatever the size of the input.
    firsts = counts.select("at", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    if shards * PIECES <= 1_000_000:
        firsts = F.broadcast(firsts)
    order = W.partitionBy("at", "piece").orderBy("turn", "tie")
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    numbered = placed(rows, row, F.xxhash64(F.col(f"`{key}`")).alias("turn"), F.xxhash64(*comparable).alias("tie"))
    return (numbered.withColumn("nth", F.row_number().over(order)).join(firsts, ["at", "piece"])
            .select("row.*", F.col("at").alias("shard"), (F.col("first") + F.col("nth") - 1).alias("slot")))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document in a shard by its id, with its size in bytes, its checksum and where one more
    shard would put it."""
    text = F.coalesce("text", F.lit(""))
    sizes = documents_of(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sizes, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
