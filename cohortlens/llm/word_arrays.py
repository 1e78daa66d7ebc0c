"""Words of whole Arrow batches of texts as arrays, and how far two places in them agree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.llm.shingles import PIECE, mixed

_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_table(characters: str) -> np.ndarray:
    """For every byte whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


SPACES = byte_table(" \t\n\x0b\x0c\r")


class Piece(NamedTuple):
    """Texts ``begin`` to ``end`` of an array, joined: their bytes, and where each of them ends."""

    begin: int
    end: int
    data: np.ndarray
    ends: np.ndarray

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of ``per_byte`` in each text."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return np.diff(sums[self.ends], prepend=0)


def pieces(texts: pa.Array) -> Iterator[Piece]:
    """The texts in order, about a megabyte at a time; a longer one comes alone and whole, null as an empty one."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + PIECE, "right")) - 1)
        yield Piece(begin, end, data[at[begin]:at[end]], at[begin + 1:end + 1] - at[begin])
        begin = end


class Stretches(NamedTuple):
    """Stretches of bytes between separators: first byte, byte after the last, and text number of each."""

    first: np.ndarray
    last: np.ndarray
    text: np.ndarray


def stretches(piece: Piece, separators: np.ndarray) -> Stretches:
    inside = ~separators[piece.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = piece.ends[:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Stretches(first, last, np.searchsorted(piece.ends, first, "right"))


def identities(piece: Piece, found: Stretches) -> np.ndarray:
    """A 64-bit number for each stretch: the same for equal ones of one text, another in every other text."""
    if not len(found.first):
        return np.zeros(0, np.uint64)
    length = found.last - found.first
    inside = np.repeat(found.first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
    place = inside - np.repeat(found.first, length)
    sums = np.add.reduceat(mixed((place.astype(np.uint64) << np.uint64(8)) + piece.data[inside] + np.uint64(1)),
                           np.concatenate([[0], np.cumsum(length)[:-1]]))
    return mixed(sums + mixed((found.text + 1).astype(np.uint64) * _ODD))


class Agreement:
    """Numbers for all stretches of 1, 2, 4, 8 and so on of a sequence, by which places in it are compared."""

    def __init__(self, items: np.ndarray, longest: int):
        self.levels = [items]
        while (step := 1 << (len(self.levels) - 1)) < longest and 2 * step <= len(items):
            last = self.levels[-1]
            self.levels.append(mixed(last[:-step] * _ODD + mixed(last[step:])))

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` on equal those from ``b`` on; a is before b."""
        a, b, same = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            of = self.levels[level]
            fits = b < len(of)
            equal = fits & (of[np.where(fits, a, 0)] == of[np.where(fits, b, 0)])
            step = equal.astype(np.int64) << level
            a, b, same = a + step, b + step, same + step
        return same

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items just before ``a`` equal those just before ``b``; a is before b."""
        a, b, same = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            of, size = self.levels[level], 1 << level
            fits = a >= size
            equal = fits & (of[np.where(fits, a - size, 0)] == of[np.where(fits, b - size, 0)])
            step = equal.astype(np.int64) << level
            a, b, same = a - step, b - step, same + step
        return same
