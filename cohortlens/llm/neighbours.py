"""Exact nearest neighbours by cosine: a block matrix join with quantised products.

Vectors are packed into tiles and every tile of queries meets every tile of
candidates.  Both are rounded to 8-bit integers, whose products come with a bound
on the rounding error.  A pair that the bound rules out of the nearest is dropped;
the others are computed again from the original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

# Vectors of a tile, and tiles of candidates that one task takes together.
TILE, GROUP_ROWS = 2048, 16_384
_TILE_SCHEMA = "size int, ids binary, vectors binary"


def usable(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) of the vectors that can be compared: finite throughout and not zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of vectors of one size each."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def tile(size: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(size)))
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                           pa.array([rows.tobytes()], pa.binary())], ["size", "ids", "vectors"])

    for batch in batches:
        ids, column = batch.column("id").to_numpy(zero_copy_only=False), batch.column("v")
        sizes = np.diff(column.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            rows = column.take(pa.array(same)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            for at in range(0, len(same), TILE):
                waiting.setdefault(size, []).append((ids[same[at:at + TILE]], rows[at:at + TILE]))
                if sum(len(x[0]) for x in waiting[size]) >= TILE:
                    yield tile(size)
    for size in list(waiting):
        yield tile(size)


def _unpack(ids: bytes, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, size)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length 1 as 8-bit integers, the step of each row, and the length of what rounding took."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / step).astype(np.int8)
    return codes, step[:, 0], np.linalg.norm(unit - codes * step, axis=1)


def _integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit rows: up to 1024 terms stay whole numbers in single precision."""
    parts = [a[:, k:k + 1024].astype(np.float32) @ b[:, k:k + 1024].astype(np.float32).T
             for k in range(0, a.shape[1], 1024)]
    return parts[0] if len(parts) == 1 else np.sum(parts, axis=0, dtype=np.float64)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, cosine) of each query's ``k`` nearest rows, and perhaps some more, without itself."""
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    order = np.lexsort((ids, *rows.T[::-1]))
    same = np.concatenate([[False], (rows[order][1:] == rows[order][:-1]).all(axis=1)])
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    keep = order[run <= k]
    ids, rows = ids[keep], rows[keep]
    q, q_step, q_lost = quantised(queries / np.linalg.norm(queries, axis=1, keepdims=True))
    c, c_step, c_lost = quantised(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    near = _integer_products(q, c) * np.outer(q_step, c_step)
    # |u.v - u'.v'| <= |u - u'| |v'| + |v - v'| |u| with |u| = 1 and |v'| <= 1 + |v - v'|.
    error = np.outer(q_lost, 1 + c_lost) + c_lost + 1e-6
    least = np.where(query_ids[:, None] == ids, -np.inf, near - error)
    bar = np.partition(least, -k, axis=1)[:, -k][:, None] if len(ids) > k else np.full((len(q), 1), -np.inf)
    a, b = np.nonzero((near + error >= bar) & (query_ids[:, None] != ids))
    return query_ids[a], ids[b], _cosines(queries[a], rows[b])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, queries = _unpack(row["q_ids"], row["q_vectors"], row["size"])
                ids, rows = _unpack(row["ids"], row["vectors"], row["size"])
                for at in range(0, len(q_ids), 512):
                    q, i, score = nearest_in_tile(q_ids[at:at + 512], queries[at:at + 512], ids, rows, k)
                    order = np.lexsort((i, -score, q))
                    turn = np.arange(len(q)) - np.searchsorted(q[order], q[order])
                    best = order[turn < k]
                    yield pa.RecordBatch.from_arrays([pa.array(q[best]), pa.array(i[best]), pa.array(score[best])],
                                                     ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates of largest cosine to each query.

    Both tables have (id, v) as :func:`usable` gives them.  Ties go to the
    smaller id.  A row is never its own neighbour, nor is any row of the same id.
    Vectors of different sizes are not compared.  A query without candidates has
    no row, one with fewer than ``k`` has all of them.
    """
    spark = candidates.sparkSession
    tiles = stored(candidates.dropDuplicates().mapInArrow(_pack, _TILE_SCHEMA), "vector-tiles")
    asked = stored(queries.dropDuplicates().repartition(-(-max(1, queries.count()) // TILE), "id")
                   .mapInArrow(_pack, _TILE_SCHEMA), "query-tiles")
    # Each tile of queries goes once to every group of candidate tiles, so no task holds more than a tile of each.
    groups = max(spark.sparkContext.defaultParallelism, -(-candidates.count() // GROUP_ROWS))
    left = tiles.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    right = asked.select("size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                         F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"))
    found = left.join(right, ["size", "part"]).mapInArrow(_search(k), "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # An id that has several vectors counts with its nearest.
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_neighbours(vectors.where(F.col("id") % 50 == 0), vectors, 5)
