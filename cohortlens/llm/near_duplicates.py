"""N-gram Jaccard join: groups of documents that share most of their word shingles.

Two sets that are similar enough differ in few shingles.  Shingles are hashed
into segments, more of them for larger sets; with few differences some segment
must be the same in both, or differ by one shingle.  So each set is indexed
under its segments and, for segments of the second kind, also under each
segment less one shingle.  How many segments are of which kind follows from the
expected cost of the index and of false candidates.  Candidates are compared
exactly, on the hashed shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.shingles import mixed, shingle_sets
from cohortlens.llm.tables import broadcast_if_small, documents_of, stored

# Largest set size of the first band, and by how much each band's is larger than the last one's.
FIRST_BAND, BAND_GROWTH = 6, 1.5
# Assumed chance that a shingle of a document also occurs in an unrelated one.
SHARED = 0.01
# Turns in which documents are compared with one other of their segment before all others are, and how many
# members of a segment are compared pair by pair.
TURNS, FEW = 3, 8


def differences(a: int, b: int, percent: int) -> int:
    """In how many shingles sets of sizes ``a`` and ``b`` may differ and still be linked."""
    return (100 - percent) * (a + b) // (100 + percent)


class Band(NamedTuple):
    number: int
    largest: int
    doubled: int  # segments also indexed less one shingle
    plain: int


@cache
def band_of(size: int, percent: int, documents: int) -> Band:
    """The band of sets of ``size`` and how its segments are allotted."""
    number, largest = 0, FIRST_BAND
    while largest < size:
        number, largest = number + 1, int(largest * BAND_GROWTH)
    allowed, typical = differences(largest, largest, percent), largest / BAND_GROWTH ** 0.5

    def cost(doubled: int) -> float:
        plain = max(0, allowed + 1 - 2 * doubled)
        held = typical / (doubled + 1.25 * plain)
        return (doubled * (held + 1) + plain) + documents * (doubled * (held + 1) * SHARED ** max(held - 1, 1)
                                                             + plain * SHARED ** max(held, 1))

    doubled = min(range((allowed + 1) // 2 + 1), key=cost)
    # A quarter more plain segments than needed, so that each set can leave out its emptiest.
    return Band(number, largest, doubled, int(np.ceil(1.25 * max(0, allowed + 1 - 2 * doubled))))


def signatures(shingles: np.ndarray, percent: int, documents: int) -> np.ndarray:
    """Keys such that two different, linked sets always share one."""
    size, keys = len(shingles), []
    partner = 100 * size // percent
    home = band_of(size, percent, documents)
    for band in {home, band_of(partner, percent, documents)}:
        allowed = differences(size, min(partner, band.largest), percent)
        if not allowed:
            continue
        segments = band.doubled + band.plain
        salt = mixed(np.arange(segments, dtype=np.uint64) + np.uint64((band.number + 1) << 32))
        at = ((shingles >> np.uint64(8)) % np.uint64(segments)).astype(np.int64)
        parts = mixed(shingles + np.uint64(band.number))
        sums = salt.copy()
        np.add.at(sums, at, parts)
        if band.doubled:
            inside = at < band.doubled
            keys += [sums[:band.doubled], sums[at[inside]] - parts[inside]]
        if (take := allowed + 1 - 2 * band.doubled) > 0:
            # Fullest first, in one order for all sets: the segments that differ cannot fill this prefix.
            held = np.bincount(at, minlength=segments)[band.doubled:]
            keys.append(sums[band.doubled:][np.lexsort((sums[band.doubled:], -held))[:take]])
    return np.unique(mixed(np.concatenate(keys))) if keys else np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _set_key(shingles: np.ndarray) -> int:
    """One number for equal sets; null is for the empty set."""
    return int(mixed(mixed(shingles ^ np.uint64(77)).sum(keepdims=True)).view(np.int64)[0])


def _index(length: int, percent: int, documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies that meet in one task are indexed once
        for batch in _slices(batches):
            sizes, nodes, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), length):
                node = _set_key(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(node)
                keys.append(signatures(shingles, percent, documents) if node is not None and node not in seen
                            else shingles[:0])
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 _lists(keys)], ["doc_id", "text_hash", "n_shingles", "node", "keys"])
    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 200):
            sets = list(shingle_sets(batch.column("text"), length))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()), _lists(sets)],
                ["node", "shingles"])
    return run


def _linked(percent: int) -> Column:
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return 100 * both >= percent * (F.size("x.shingles") + F.size("y.shingles") - both)


def _pairs_in_small_segments(members: DataFrame) -> DataFrame:
    """All pairs, not in one component yet, of members of the segments that few share."""
    small = members.where(F.col("shared_by") <= FEW)
    return small.alias("o").join(small.alias("m"), "key").where(
        "o.component <> m.component and o.node < m.node").select(F.col("o.node").alias("a"), F.col("m.node").alias("b"))


def _pairs_by_edits(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of the segments that many share, without comparing all with all.

    In such a segment texts are mostly edited copies of one.  Each member is written
    as its edits: the shingles that it adds to those of the segment's leader, and those
    that it misses.  Members that the leader is linked with are paired with it.  If two
    others are linked with each other they add a common shingle; or
    they add none, and then both miss few and miss common ones.  When c edits must be
    common to two lists in one order, one of them is among the first of both, all but
    the last c - 1.  Rare edits come first, and those of one component alone before them.

    Segments that share members take the foremost of their leaders.  So a text has one
    list of edits, rarely two, in however many segments it is.
    """
    many = members.where(F.col("shared_by") > FEW)
    foremost = many.groupBy(F.col("node").alias("of")).agg(F.min("lead").alias("foremost"))
    crowd = many.join(broadcast_if_small(stored(foremost, "foremost")), F.col("node") == F.col("of"))
    leaders = crowd.groupBy(F.col("key").alias("led")).agg(F.min("foremost").alias("leader"))
    crowd = stored(crowd.join(leaders, F.col("key") == F.col("led"))
                   .select(F.col("node").alias("member"), "component", F.col("leader.node").alias("lead"),
                           (F.col("component") != F.col("leader.component")).alias("apart")).distinct(), "crowds")
    crowd = stored(crowd.join(sets.alias("x"), F.col("member") == F.col("x.node"))
                   .select("member", "component", "lead", "apart", F.struct("x.shingles").alias("x"))
                   .join(sets.alias("y"), F.col("lead") == F.col("y.node"))
                   .select("member", "component", "lead", "apart", F.size("x.shingles").alias("size"),
                           F.size("y.shingles").alias("lead_size"), F.array_except("x.shingles", "y.shingles").alias("added"),
                           F.array_except("y.shingles", "x.shingles").alias("missed"))
                   .withColumn("misses", F.size("missed")), "crowd-edits")

    def needed(sizes: Column) -> Column:
        """Shingles that linked sets of these sizes in all have in common."""
        return F.ceil(percent * sizes / (100 + percent))

    kept = ["member", "component", "lead", "size", "lead_size", "misses"]
    smallest = crowd.groupBy(F.col("lead").alias("of")).agg(F.min("size").alias("smallest"))
    inner = crowd.join(broadcast_if_small(smallest), F.col("lead") == F.col("of")).where(
        F.col("misses") <= F.col("lead_size") - needed(F.col("size") + F.col("smallest")))

    def sharing(edits: DataFrame, common: Column, which: Column) -> DataFrame:
        """Pairs of different components that can have ``common`` of their ``edits`` in common, where ``which``."""
        single = edits.select(*kept, F.size("edits").alias("n"), F.explode("edits").alias("edit"))
        often = (single.groupBy("lead", "edit").agg(F.count("*").alias("often"), F.min("component").alias("low"),
                                                    F.max("component").alias("high")).where("low < high").drop("low", "high"))
        ranked = single.join(often, ["lead", "edit"]).withColumn("nth", F.row_number().over(
            W.partitionBy("lead", "member").orderBy("often", "edit"))
            + F.col("n") - F.count("*").over(W.partitionBy("lead", "member")) - 1)
        ranked = stored(ranked, "edits")
        x, y = ranked.alias("x"), ranked.alias("y")
        return x.join(y, (F.col("x.edit") == F.col("y.edit")) & (F.col("x.lead") == F.col("y.lead"))
                      & (F.col("x.component") != F.col("y.component")) & (F.col("x.member") < F.col("y.member"))
                      & which & (F.col("x.nth") <= F.col("x.n") - common) & (F.col("y.nth") <= F.col("y.n") - common)
                      ).select(F.col("x.member").alias("a"), F.col("y.member").alias("b"))

    beyond = needed(F.col("x.size") + F.col("y.size")) - F.col("x.lead_size")
    adds = beyond + F.greatest("x.misses", "y.misses")
    with_leader = crowd.where(
        F.col("apart") & (F.col("lead_size") - F.col("misses") >= needed(F.col("size") + F.col("lead_size"))))
    return (with_leader.select(F.least("member", "lead").alias("a"), F.greatest("member", "lead").alias("b"))
            .union(sharing(crowd.withColumn("edits", F.col("added")), F.greatest(F.lit(1), adds), F.lit(True)))
            .union(sharing(inner.withColumn("edits", F.col("missed")), beyond + F.col("x.misses") + F.col("y.misses"), adds <= 0))
            .distinct())


def _components(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component) for every row of ``documents``; component is null for texts
    without words.  Only doc_id and text hash together name a row: ids may be null or repeated."""
    whole_id = documents.schema["doc_id"].dataType.simpleString()
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    index = stored(hashed.mapInArrow(
        _index(length, percent, documents.count()),
        f"doc_id {whole_id}, text_hash long, n_shingles long, node long, keys array<long>"), "shingle-index")
    keys = index.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = stored(shared.select(F.col("key").alias("shared"), "first"), "shared-keys")
    members = stored(keys.join(shared, F.col("key") == F.col("shared")).select("key", "node", "first").distinct(),
                     "shared-members")

    # The shingle sets of the documents that have candidates, from one document of each set.
    wanted = members.select(F.col("node").alias("wanted")).distinct()
    holders = (index.join(broadcast_if_small(wanted), F.col("node") == F.col("wanted"))
               .groupBy("node").agg(F.min(F.struct("text_hash", "doc_id")).alias("holder"))
               .select(F.col("holder.text_hash").alias("held_hash"), F.col("holder.doc_id").alias("holder")))
    held = hashed.join(broadcast_if_small(stored(holders, "set-holders")),
                       (F.col("text_hash") == F.col("held_hash")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    sets = stored(held.select("text").mapInArrow(_sets(length), "node long, shingles array<long>")
                  .where("node is not null").dropDuplicates(["node"]), "shingle-sets")

    def links_among(pairs: DataFrame) -> DataFrame:
        return (pairs.select("a", "b").distinct().join(sets.alias("x"), F.col("a") == F.col("x.node"))
                .select("a", "b", F.struct("x.shingles").alias("x"))
                .join(sets.alias("y"), F.col("b") == F.col("y.node")).where(_linked(percent)).select("a", "b"))

    # Texts that others were copied from share the most segments; they lead where many must be compared.
    shared_by = members.groupBy("key").agg(F.count("*").alias("shared_by")).withColumnRenamed("key", "of")
    central = stored(members.join(broadcast_if_small(stored(shared_by, "segment-sizes")), F.col("key") == F.col("of"))
                     .groupBy("node").agg(F.sum("shared_by").alias("rank")), "central")

    links = stored(links_among(members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))),
                   "links")
    names = connected_components(links)
    for turn in range(1, TURNS + 1):
        # Segments whose members are not in one component yet.
        named = members.join(broadcast_if_small(names), "node", "left").join(broadcast_if_small(central), "node").select(
            "key", "node", F.coalesce("component", "node").alias("component"), "rank")
        first = F.xxhash64("node", F.lit(turn)) if 1 < turn < TURNS else -F.col("rank")
        mixed_keys = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.min(F.struct(first.alias("place"), "node", "component")).alias("lead"),
                                               F.count("*").alias("shared_by")).where("low < high"))
        open_members = stored(named.join(mixed_keys.withColumnRenamed("key", "open"), F.col("key") == F.col("open"))
                              .select("key", "node", "component", "lead", "shared_by"), "open-members")
        if turn < TURNS:
            pairs = open_members.where("component <> lead.component").select(
                F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b"))
        else:
            pairs = _pairs_in_small_segments(open_members).union(_pairs_by_edits(open_members, sets, percent))
        more = stored(links_among(pairs), "links")
        if more.limit(1).count():
            links = links.union(more)
            names = connected_components(links)

    return stored(index.join(broadcast_if_small(names), "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component")), "named-documents")


def near_duplicates(documents: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of ``length``-word shingles share
    ``percent`` of 100 shingles or more; ``component_id`` is the smallest doc_id
    that links lead to.  Documents without words, or null, are linked with
    nothing.  Rows that repeat a doc_id are linked by their own texts; a null
    doc_id never names a component, so one without named partners gets null.
    """
    rows = _components(documents, length, percent)
    smallest = (rows.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(broadcast_if_small(stored(smallest, "component-ids")), "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with exactly one row of each group of near duplicates: one of the smallest id, or of a null
    id where no row has another.  Documents without words are in no group and all stay."""
    rows = _components(documents, length, percent).where("component is not null")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (rows.groupBy("component").agg(F.min(name).alias("kept"), F.count("*").alias("n")).where("n > 1")
            .select(F.col("component").alias("of"), "kept"))
    # Every row name of a group of several, and whether its row is the one to keep.
    named = stored(rows.join(broadcast_if_small(stored(kept, "kept-documents")), F.col("component") == F.col("of"))
                   .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                   .agg(F.max(name.eqNullSafe(F.col("kept"))).alias("_kept"), F.count("*").alias("_rows")), "near-copies")
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    same = (F.xxhash64("row.text") == F.col("_hash")) & F.col("row.doc_id").eqNullSafe(F.col("_id"))
    gone = named.where("not _kept or _rows > 1").select("_id", "_hash")
    repeated = named.where("_kept and _rows > 1").select("_id", "_hash")
    once = row.join(broadcast_if_small(repeated), same).dropDuplicates(["_id", "_hash"])
    return row.join(broadcast_if_small(gone), same, "left_anti").union(once.select("row")).select("row.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(documents_of(spark, folder))
