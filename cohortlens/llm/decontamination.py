"""Benchmark decontamination: find every benchmark window that a document repeats word for word.

A prefix-filtered set join.  A window can only occur where its rarest shingle
occurs, so documents are joined on that shingle alone; its place in the window
then bounds where the window would start and end, and only there are the words
compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents_of, stored

# Digits, letters and everything beyond ASCII make words; A-Z count as a-z.  This is what lies between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 3
# Windows broadcast at once; a larger benchmark is searched in several passes.
WINDOWS_PER_PASS = 200_000


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, GAP, -1), "")


def _key(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows (array of words) of all items, each with the ids of its items as text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (items.select("item", "words", "length", F.explode(starts).alias("at"))
            .groupBy(F.expr("slice(words, at, length)").alias("window")).agg(F.collect_set("item").alias("items")))


def _positions(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Every shingle of every document by its key; ``at`` is -1 in one more row per document."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    keys = [_key(F.col("words"), F.col("at"), n) for n in lengths]
    if len(keys) > 1:
        return rows.select("*", F.explode(F.array(*keys)).alias("key"))
    return rows.withColumn("key", keys[0] if keys else F.lit(0).cast("long"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document its words, those inside a benchmark window, and the items whose windows occur.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  The result has doc_id, n_words, n_hit, n_items, items (sorted ids as
    text), contaminated, and text_hash, which with doc_id names the document.
    Documents and items without text have no words and match nothing; an item
    without an id counts as a hit but is not listed; rows repeated in full give
    one row; an empty benchmark leaves every document clean.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    counted, lengths = windows.count(), [r[0] for r in windows.select(
        F.least(F.size("window"), F.lit(SHINGLE)).alias("n")).distinct().orderBy("n").collect()]
    passes = max(1, -(-counted // WINDOWS_PER_PASS))
    positions = _positions(documents, lengths)

    # How common is each shingle of the benchmark in the documents?
    length = F.least(F.size("window"), F.lit(SHINGLE))
    keys = F.lit(None).cast("long")
    for n in lengths:
        keys = F.when(F.col("length") == n, _key(F.col("window"), F.col("offset"), n)).otherwise(keys)
    shingles = (windows.select("*", length.alias("length"), F.xxhash64("window").alias("id"))
                .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("length"))))
                .withColumn("key", keys))
    parts = [shingles.where(F.pmod("id", F.lit(passes)) == i) if passes > 1 else shingles for i in range(passes)]
    counts = reduce(DataFrame.unionByName, [
        positions.where("at >= 0").join(F.broadcast(part.select("key").distinct()), "key").groupBy("key").count()
        for part in parts]).groupBy("key").agg(F.max("count").alias("count"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "key")).alias("rarest")
    prefixes = stored(shingles.join(counts, "key", "left").groupBy("id", "window", "items").agg(rarest)
                      .select("id", "window", "items", "rarest.offset", "rarest.key"), "benchmark-prefixes")

    # One more row, without a window, meets the extra row of each document and so keeps it in the result.
    marker = _key(F.array().cast("array<string>"), F.lit(-1), lengths[0]) if lengths else F.lit(0).cast("long")
    start = F.col("at") - F.col("offset")
    occurs = ((start >= 0) & (start + F.size("window") <= F.size("words"))
              & (F.slice("words", start + 1, F.size("window")) == F.col("window")))
    found = []
    for i in range(passes):
        part = prefixes.where(F.pmod("id", F.lit(passes)) == i) if passes > 1 else prefixes
        part = part.select("window", "items", "offset", F.col("key").alias("rare"))
        if i == 0:
            part = part.unionByName(documents.sparkSession.range(1).select(
                F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast("array<string>").alias("items"),
                F.lit(0).alias("offset"), marker.alias("rare")))
        one_each = (F.col("at") == -1) & F.col("window").isNull()
        key = F.when(F.col("at") == -1, marker).otherwise(F.col("key"))
        found.append(positions.join(F.broadcast(part), (key == F.col("rare")) & (one_each | ((F.col("at") >= 0) & occurs)))
                     .select("doc_id", "text_hash", F.size("words").alias("n_words"), "items",
                             F.when(F.col("at") >= 0, F.struct(start.alias("start"),
                                                               (start + F.size("window")).alias("stop"))).alias("hit")))
    grouped = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["stop"], hit["stop"]).alias("stop"),
            (done["n"] + F.greatest(F.lit(0), hit["stop"] - F.greatest(done["stop"], hit["start"]))).alias("n")),
        lambda done: done["n"])
    return grouped.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"),
                          F.size("items").cast("long").alias("n_items"), "items",
                          (F.size("hits") > 0).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that repeat a benchmark window."""
    bad = stored(benchmark_overlap(documents, benchmark, window).where("contaminated")
                 .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "contaminated")
    return documents.join(bad, F.col("doc_id").eqNullSafe(F.col("_id"))
                          & (F.xxhash64("text") == F.col("_hash")), "left_anti")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark items, how many of their words, and a digest of the items."""
    found = benchmark_overlap(documents_of(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
