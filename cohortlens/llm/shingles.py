"""Sets of hashed word shingles, computed for whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; one longer text is worked on alone.
PIECE = 1 << 20
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_A_INVERSE = np.uint64(pow(int(_A), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A number for each byte; A-Z count as a-z."""
    of = np.arange(256, dtype=np.uint64)
    of[65:91] = of[97:123]
    return mixed((of + np.uint64(1)) * _A)


_VALUES = _byte_values()


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.cumprod(powers)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the joined texts that end at ``ends``, and how many words each text has."""
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    cuts = ends[:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = word[cuts]
    closes[cuts - 1] = word[cuts - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A word's hash is the sum of its bytes' numbers times rising powers of an odd base.  Running sums over
    # the whole text hold it times the power at the word's start, which the inverse base takes away.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_A, len(data)), out=total[1:])
    hashes = (total[last] - total[first]) * _powers(_A_INVERSE, len(data))[first]
    hashes = mixed(hashes + (last - first).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(first, ends), prepend=0)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``length``-word shingles.

    Words lie between ASCII white space, A-Z count as a-z.  A text with fewer
    words is one shingle; one without words, or null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + PIECE, "right")) - 1)
        hashes, counts = word_hashes(data[at[begin]:at[end]], at[begin + 1:end + 1] - at[begin])
        joined = hashes[:max(0, len(hashes) - length + 1)].copy()
        for k in range(1, length):
            joined = joined * _A + hashes[k:k + len(joined)]
        joined, start = mixed(joined), 0
        for n in counts.tolist():
            if n >= length:
                yield np.unique(joined[start:start + n - length + 1])
            elif n:
                whole = np.uint64(n)
                with np.errstate(over="ignore"):
                    for h in hashes[start:start + n]:
                        whole = whole * _A + h
                yield mixed(np.array([whole]))
            else:
                yield np.zeros(0, np.uint64)
            start += n
        begin = end
