"""Quality rules: refuse texts that repeat themselves or hardly read as sentences.

The words of all texts of a batch are put in the order of what follows them (a
suffix array).  Neighbours in that order share the most words; how many, is the
longest common prefix.  The intervals of the order in which all neighbours share
``n`` words or more are the substrings of n words that occur again, and the union
of the places they take is what the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents_of
from cohortlens.llm.word_arrays import SPACES, Agreement, Piece, Stretches, byte_table, identities, pieces, stretches

WINDOW = 8
SYMBOLS = byte_table("#*$%&|<>")
SHOUTS = byte_table("!?")
_LINE_ENDS = byte_table("\n")
_CAPITALS, _SMALL = (byte_table("".join(map(chr, range(a, a + 26)))) for a in (65, 97))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_same_words",
           "n_capitals", "n_small", "n_shouts"]


def suffix_array(items: np.ndarray) -> np.ndarray:
    """The places of ``items`` in the order of the items from there on."""
    order = np.argsort(items, kind="stable")
    rank, ahead = np.zeros(len(items) + 1, np.int64), 1
    if not len(items):
        return order
    key, at = items[order], np.arange(len(items))  # at: places of the order that are not settled yet
    while True:
        opens = np.concatenate([[True], key[1:] != key[:-1]])
        begins = at[np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))]
        rank[order[at]] = begins + 1
        # Alone between its neighbours, a place is settled.
        tied = ~(opens & np.concatenate([opens[1:], [True]]))
        at, begins = at[tied], begins[tied]
        if not len(at):
            return order
        follow = rank[np.minimum(order[at] + ahead, len(items))]
        sort = np.lexsort((follow, begins))
        order[at] = order[at][sort]
        key, ahead = (begins << 32 | follow)[sort], 2 * ahead


def repeat_lengths(items: np.ndarray, longest: int, least: int) -> np.ndarray:
    """For every place the longest stretch from it that also occurs elsewhere; 0 if that has fewer than ``least``."""
    order, words = suffix_array(items), Agreement(items, longest)
    a, b = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])
    # Most neighbours differ early; the others are compared to their end.
    level = min(least.bit_length(), len(words.levels)) - 1
    of = words.levels[level]
    near = np.flatnonzero((b < len(of)) & (of[np.minimum(a, len(of) - 1)] == of[np.minimum(b, len(of) - 1)]))
    common = np.zeros(len(a), np.int64)
    common[near] = words.after(a[near], b[near])
    found = np.zeros(len(items), np.int64)
    np.maximum.at(found, order[:-1], common)
    np.maximum.at(found, order[1:], common)
    return np.where(found >= least, found, 0)


def _repeated_lines(piece: Piece) -> np.ndarray:
    lines = stretches(piece, _LINE_ENDS)
    filled = np.concatenate([[0], np.cumsum(~SPACES[piece.data])])
    worded = filled[lines.last] > filled[lines.first]
    lines = Stretches(*[x[worded] for x in lines])
    _, first = np.unique(identities(piece, lines), return_index=True)
    texts = len(piece.ends)
    return np.bincount(lines.text, minlength=texts) - np.bincount(lines.text[first], minlength=texts)


def _counts(piece: Piece, window: int) -> list[np.ndarray]:
    words, texts = stretches(piece, SPACES), len(piece.ends)
    n = np.bincount(words.text, minlength=texts)
    items = identities(piece, words)
    reach = repeat_lengths(items, int(n.max()), window)
    covered = np.zeros(len(items) + 1, np.int64)
    places = np.flatnonzero(reach)
    np.add.at(covered, places, 1)
    np.add.at(covered, places + reach[places], -1)
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, words.text[places], reach[places])
    again = words.text[1:][items[1:] == items[:-1]]
    letters = ~SPACES[piece.data] & (piece.data & 0xC0 != 0x80)
    return [n, piece.totals(letters), piece.totals(SYMBOLS[piece.data]), _repeated_lines(piece),
            np.bincount(words.text[np.cumsum(covered)[:-1] > 0], minlength=texts), longest,
            np.bincount(again, minlength=texts),
            *[piece.totals(of[piece.data]) for of in (_CAPITALS, _SMALL, SHOUTS)]]


def _measured(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                rows = batch.column("row").slice(piece.begin, piece.end - piece.begin)
                yield pa.RecordBatch.from_arrays(
                    [rows, *[pa.array(x, pa.int64()) for x in _counts(piece, window)]], ["row", *_COUNTS])
    return run


def measure_texts(documents: DataFrame, columns: list[str], window: int = WINDOW) -> DataFrame:
    """``columns`` of every row of ``documents`` (text) with what the rules look at, as whole numbers.

    ``n_repeat_words`` counts the words inside stretches of ``window`` words or more that occur twice or more in
    the text, ``longest_repeat`` the words of the longest of them, ``n_dup_lines`` the lines with a word that equal
    an earlier one, ``n_same_words`` the words equal to the one before.  Null and empty texts have 0 of everything.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rows = documents.select(row, "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_measured(window), f"row {kind}, " + ", ".join(f"{c} long" for c in _COUNTS)
                           ).select("row.*", *_COUNTS)


def share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def fails_base_rules() -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeats."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def reads_well(repeat: float = 0.2, same: float = 0.1, symbols: float = 0.1, shouts: float = 0.2,
               capitals: float = 0.3) -> Column:
    """Whether measured texts keep all limits, each a share of the words, but ``capitals``, a share of the letters
    A to z: the longest repeat, words equal to the one before, symbols, exclamation and question marks."""
    limits = [share("longest_repeat", "n_words") <= repeat, share("n_same_words", "n_words") <= same,
              share("n_symbols", "n_words") <= symbols, share("n_shouts", "n_words") <= shouts,
              F.col("n_capitals") <= capitals * (F.col("n_capitals") + F.col("n_small"))]
    verdict = ~fails_base_rules()
    for kept in limits:
        verdict &= kept
    return verdict


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules look at in every document, and whether it passes them."""
    measured = measure_texts(documents_of(spark, folder), ["doc_id"])
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           fails_base_rules().alias("base_failed"), reads_well().alias("kept"), "longest_repeat")
