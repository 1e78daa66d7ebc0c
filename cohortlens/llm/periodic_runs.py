"""Periodic runs: stretches of words that repeat with a fixed period, such as a loop in generated text.

Places are chosen by the hashes of the words around them (a string synchronising
set), once for each window size 4, 8, 16 and so on.  Equal surroundings choose
equal places, so a run of period p holds two chosen places p words apart with the
same words around them; such pairs propose periods, and comparing forwards and
backwards from them gives the run.  Where a window itself repeats within a third
of its length nothing is chosen.  These highly periodic stretches are runs found
before: periods below three of the smallest windows are looked for directly, and
the larger periods that arise where two stretches of one small period meet follow
from how the two are shifted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shingles import mixed
from cohortlens.llm.word_arrays import SPACES, Agreement, identities, pieces, stretches

SHORTEST = 12
SMALLEST_WINDOW = 4
_NEVER = np.uint64(2 ** 64 - 1)


def _small_periods(items: np.ndarray, below: int) -> np.ndarray:
    """(start, end, period) of all runs of periods less than ``below``."""
    found = []
    for period in range(1, min(below, len(items))):
        same = (items[period:] == items[:-period]).astype(np.int8)
        edges = np.flatnonzero(np.diff(same, prepend=0, append=0))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= 2 * period
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)], 1))
    return np.concatenate([np.zeros((0, 3), np.int64), *found])


def _chosen_places(of: np.ndarray, window: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of windows numbered by ``of``: places i where the least number of the windows from i
    to i + window is the first or the last of them, windows that repeat within a third left out."""
    periodic = runs[(3 * runs[:, 2] <= window) & (runs[:, 1] - runs[:, 0] >= window)]
    if len(periodic):
        change = np.zeros(len(of) + 1, np.int64)
        np.add.at(change, periodic[:, 0], 1)
        np.add.at(change, periodic[:, 1] - window + 1, -1)
        of = np.where(np.cumsum(change)[:-1] > 0, _NEVER, of)
    least, step = of, 1
    while step < window:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    least = np.minimum(least[:len(of) - window], of[window:])
    return np.flatnonzero(((least == of[:len(least)]) | (least == of[window:])) & (least != _NEVER))


def _equal_surroundings(places: np.ndarray, around: np.ndarray, least: int, most: int) -> np.ndarray:
    """(place, distance) of all pairs of places with the same surroundings that are ``least`` to ``most`` apart."""
    order = np.argsort(around, kind="stable")
    places, around, found, lag = places[order], around[order], [np.zeros((0, 2), np.int64)], 1
    while lag < len(places):
        apart = places[lag:] - places[:-lag]
        near = (around[lag:] == around[:-lag]) & (apart <= most)
        if not near.any():
            break
        near &= apart >= least
        found.append(np.stack([places[:-lag][near], apart[near]], 1))
        lag += 1
    return np.concatenate(found)


def _meeting_runs(runs: np.ndarray, words: Agreement) -> np.ndarray:
    """(place, period) where two long runs of one small period meet: u u, with u itself highly periodic."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    left, right = runs[:-1], runs[1:]
    meet = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1]) & (right[:, 0] > left[:, 1] - left[:, 2])
    found = [np.zeros((0, 2), np.int64)]
    for (a, a_end, period), (b, b_end, _) in zip(left[meet], right[meet]):
        level = int(period).bit_length() - 1
        of, rest = words.levels[level], period - (1 << level)
        turns = [mixed(of[x:x + period]) + of[x + rest:x + rest + period] for x in (a, b)]
        if turns[0].min() != turns[1].min():
            continue  # not the same words in turn
        shift = (b + turns[1].argmin() - a - turns[0].argmin()) % period
        periods = np.arange(shift or period, min(a_end - a, b_end - b, (b_end - a) // 2) + 1, period)
        found.append(np.stack([np.maximum(a, b - periods), periods], 1))
    return np.concatenate(found)


def find_runs(items: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """(start, end, period) of every run in ``items``, by start and period.

    A run repeats with its smallest period, which fits in it twice or more, cannot
    be extended and has ``shortest`` items or more.  ``longest`` bounds its length.
    """
    words = Agreement(items, longest)

    def runs_at(place: np.ndarray, period: np.ndarray) -> np.ndarray:
        start = place - words.before(place, place + period)
        end = place + period + words.after(place, place + period)
        found = np.stack([start, end, period], 1)[end - start >= 2 * period]
        return np.unique(found, axis=0) if len(found) else found

    runs = _small_periods(items, 3 * SMALLEST_WINDOW)
    window, level = SMALLEST_WINDOW, SMALLEST_WINDOW.bit_length() - 1
    while 6 * window <= longest and level + 1 < len(words.levels):
        places = _chosen_places(words.levels[level], window, runs)
        around = words.levels[level + 1]
        places = places[places < len(around)]
        pairs = _equal_surroundings(places, around[places], 3 * window, 6 * window - 1)
        runs = np.concatenate([runs, runs_at(*pairs.T)])
        window, level = 2 * window, level + 1
    runs = np.concatenate([runs, runs_at(*_meeting_runs(runs, words).T)])
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(shortest, 2 * runs[:, 2])]
    # One stretch found with several periods has the smallest; the others are its multiples.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _found(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for piece in pieces(texts):
                words = stretches(piece, SPACES)
                counts = np.bincount(words.text, minlength=len(piece.ends))
                begins = np.concatenate([[0], np.cumsum(counts)])
                runs = find_runs(identities(piece, words), int(counts.max()), shortest)
                of = words.text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
                # Within a run only the first period is kept.
                repeats = np.zeros(len(words.first) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 1], -1)
                kept = np.cumsum(repeats)[:-1] == 0
                collapsed, data, byte_at = [], piece.data.tobytes(), np.concatenate([[0], piece.ends])
                for text in range(len(piece.ends)):
                    parts = data[byte_at[text]:byte_at[text + 1]].split()
                    mask = kept[begins[text]:begins[text + 1]]
                    collapsed.append(b" ".join(parts if mask.all() else compress(parts, mask.tolist())).decode())
                ends = np.searchsorted(of, np.arange(len(piece.ends) + 1)).astype(np.int32)
                columns = [pa.array(x, pa.int64()) for x in (runs[:, 0] - begins[of], runs[:, 1] - runs[:, 0], runs[:, 2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(piece.begin, piece.end - piece.begin), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                     pa.array(collapsed, pa.string())], ["row", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(documents: DataFrame, columns: list[str], shortest: int = SHORTEST) -> DataFrame:
    """``columns`` of every row of ``documents`` (text), with its words counted, its runs and its text without repeats.

    Words lie between ASCII white space and are numbered from 0.  ``runs`` lists start,
    length and period of every stretch that repeats with its smallest period, holds two periods and ``shortest``
    words or more and cannot be extended.  ``collapsed`` joins by single spaces the words that no run has after
    its first period.  Null and empty texts have no words and no runs; repeated rows are handled one by one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rows = documents.select(row, "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_found(shortest), f"row {kind}, n_words long, "
                           "runs array<struct<start:long,length:long,period:long>>, collapsed string"
                           ).select("row.*", "n_words", "runs", "collapsed")


def run_digests(documents: DataFrame) -> DataFrame:
    """For every document its longest run and digests of all its runs and of its collapsed text."""
    found = periodic_runs(documents, ["doc_id"])
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS first, -r.period AS shortest)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.first")).alias("start"), "top.length",
        (-F.col("top.shortest")).alias("period"),
        F.expr("1000 * top.length div -top.shortest").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
