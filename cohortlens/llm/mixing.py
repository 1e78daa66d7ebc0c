"""Mixing sources to target weights by balanced sampling with the cube method.

A document whose source is to be taken p times over is taken floor(p) times for
certain; the rest is a probability.  The cube method moves these probabilities
along directions that change neither the number of words nor the number of
documents, until each is 0 or 1.  Blocks of documents are settled in parallel,
each leaving at most two open; the leftovers meet in new blocks until two per
source remain, which land where the words come nearest to the target.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.llm.tables import broadcast_if_small, documents_of, stored

BLOCK = 2000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in the order of their names, null last, weigh ``weights``, repeating,
    and share ``share`` of all sizes.  No target exceeds ``most`` times its
    source; the excess goes to the others by weight.
    """
    everything = W.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    by_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    table = totals.select("source", "source_size", by_turn.alias("weight"),
                          (F.col("source_size") * most).alias("cap"),
                          (F.sum("source_size").over(everything) * share).alias("all"))
    # Raising one common level, a source is full at cap / weight.  It is capped when the words that all
    # sources take at that level still fit the total.
    table = table.withColumn("full_at", F.col("cap") / F.col("weight"))
    upto = everything.orderBy("full_at").rangeBetween(W.unboundedPreceding, W.currentRow)
    taken = (F.sum("cap").over(upto)
             + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(upto)))
    table = table.withColumn("capped", taken <= F.col("all"))
    level = ((F.col("all") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything))
             / F.nullif(F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0)))
    return table.select("source", "source_size",
                        F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def settle(chances: list[float], sizes: list[float], rng: random.Random) -> None:
    """Move ``chances`` to 0 or 1 in place, keeping their sum and their sum weighted by size, until at most
    two are open."""
    waiting = iter([i for i, p in enumerate(chances) if 0 < p < 1])
    trio: list[int] = []
    while True:
        trio = [i for i in trio if 0 < chances[i] < 1]
        while len(trio) < 3 and (i := next(waiting, None)) is not None:
            trio.append(i)
        if len(trio) < 3:
            return
        a, b, c = (sizes[i] for i in trio)
        way = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - chances[i]) / w if w > 0 else -chances[i] / w for i, w in zip(trio, way) if w)
        down = min(chances[i] / w if w > 0 else (chances[i] - 1) / w for i, w in zip(trio, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for i, w in zip(trio, way):
            moved = chances[i] + step * w
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def land(chances: list[float], sizes: list[float]) -> None:
    """Round the open chances, two at most, so that the words come nearest to what they promise."""
    left = [i for i, p in enumerate(chances) if 0 < p < 1]
    due = sum(chances[i] * sizes[i] for i in left)
    ways = [[way >> k & 1 for k in range(len(left))] for way in range(2 ** len(left))]
    best = min(ways, key=lambda way: abs(due - sum(x * sizes[i] for x, i in zip(way, left))))
    for i, x in zip(left, best):
        chances[i] = float(x)


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    """One block of one source; a source that has come down to a single block lands."""
    block = block.sort_values(["turn", "size"], ignore_index=True)
    chances, sizes = block["chance"].tolist(), (block["size"] * block["repeats"]).astype(float).tolist()
    settle(chances, sizes, random.Random(int(block["turn"].iloc[0])))
    if block["blocks"].iloc[0] == 1:
        land(chances, sizes)
    return block.assign(chance=chances)


def units_of(documents: DataFrame) -> DataFrame:
    """What is sampled: each distinct (doc_id, source, text) with its number of words and of repeated rows."""
    return (documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                             word_count(F.col("text")).alias("size"))
            .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("repeats")))


def allot(units: DataFrame, **mix) -> DataFrame:
    """``units`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    ``mix`` goes to :func:`source_targets`.  The same input gives the same
    answer, however it is partitioned.
    """
    totals = stored(units.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
                                                F.count("*").alias("units")), "mix-sources")
    targets = source_targets(totals, **mix).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    # A rate within a rounding error of a whole number is that number.
    targets = targets.withColumn("rate", F.when(F.abs(F.col("rate") - F.round("rate")) < 1e-9, F.round("rate"))
                                 .otherwise(F.col("rate"))).withColumnRenamed("source", "of")
    start = (units.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of", "units")
             .withColumn("chance", F.col("rate") - F.floor("rate"))
             .withColumn("turn", F.xxhash64("doc_id", "text_hash")))
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    largest = totals.agg(F.max("units")).first()[0] or 0
    parts, rows = [start.where(~is_open)], start.where(is_open).join(
        broadcast_if_small(totals.select(F.col("source").alias("of"), F.ceil(F.col("units") / BLOCK).alias("blocks"))),
        F.col("source").eqNullSafe(F.col("of"))).drop("of")
    blocks, level = -(-largest // BLOCK), 0
    while blocks:
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("turn", F.lit(level)), F.col("blocks")))
        settled = stored(dealt.groupBy("source", "block").applyInPandas(_settle_block, dealt.schema).drop("block"),
                         "mix-settled")
        parts.append(settled.where(~is_open).drop("blocks"))
        # Two at most are left of each block.
        rows = settled.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        blocks, level = 0 if blocks == 1 else -(-2 * blocks // BLOCK), level + 1
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "text_hash", "size", "repeats", "source_size", "target",
                         (F.floor("rate") + F.col("chance")).cast("long").alias("copies"))


def mix_documents(documents: DataFrame, **mix) -> DataFrame:
    """``documents`` as the mix takes them: a document taken twice is there twice, one not taken is gone.

    Needs the columns doc_id, source and text; any of them may be null, and a
    null source is a source of its own.  Rows repeated in full are taken
    together.  A document without words has size 0 and follows its source's
    rate.  An empty table stays empty.
    """
    copies = allot(stored(units_of(documents), "mix-units"), **mix).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"), "copies")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("_id"))
                      & F.col("row.source").eqNullSafe(F.col("_source"))
                      & (F.xxhash64("row.text") == F.col("_hash")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with the target of its source."""
    return allot(stored(units_of(documents_of(spark, folder)), "mix-units")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
