"""Cross-tokenizer alignment: which tokens of one tokenizer stand for which of another.

Both tokenizers cut the same bytes.  Where both cut is the end of a group: the
tokens of one since the last such place stand for those of the other.  Mostly one
token meets one.  Such a stretch runs along a diagonal of the two lists of ends,
so the lists are compared at the present shift over 4, 8, 16 and more tokens at
once and the stretch is jumped.  At a difference the lists are merged up to the
next common end, which gives the new shift.

Tokens that end together are linked.  How often two ids are linked in all texts
tells how well they match.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import broadcast_if_small, documents_of, stored

# A link is one number: the first id times this plus the second id.
SECOND_IDS = 1 << 24
# Linked pairs of ids are broadcast up to this many (16 bytes each).
MOST_PAIRS = 4_000_000
# Words whose ids a task remembers.
REMEMBERED = 100_000
# How byte-level tokenizers of this kind cut texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that cannot be cut at their spaces: some have white space on both sides, or another character counts as one.
_JOINED = re.compile(r"\s (?!\S)|  | $|^ |▁")


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1 ones are themselves, the
    others follow in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer file and a sentence-piece model, and the bytes of all their ids."""

    def __init__(self, byte_level: str, piece_level: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            held = json.load(file)
        special, of = {t["content"] for t in held["added_tokens"]}, _byte_characters()
        ranks = {bytes(of[c] for c in word): k for word, k in held["model"]["vocab"].items() if word not in special}
        self.words = tiktoken.Encoding(os.path.basename(byte_level), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_level)
        self.first = [b""] * (max(ranks.values()) + 1)
        for word, k in ranks.items():
            self.first[k] = word
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        self.second = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(k) else name.replace("▁", " ").encode()
                       for k, name in enumerate(names)]
        self.known: dict[str, tuple[list[int], list[int]]] = {}

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both for a space and each text.

        No id of either reaches from a letter or mark into a following space, so texts are cut there and each
        word is encoded once.
        """
        cut = [None if not t or _JOINED.search(t) else t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in dict.fromkeys(chain.from_iterable(c for c in cut if c)) if w not in self.known]
        self.known.update(zip(new, self._whole(new)))
        whole = iter(self._whole([t for t, c in zip(texts, cut) if c is None]))
        out = []
        for words in cut:
            if words is None:
                out.append(next(whole))
            else:
                found = [self.known[w] for w in words]
                out.append((list(chain.from_iterable([a for a, _ in found])),
                            list(chain.from_iterable([b for _, b in found]))))
        return out

    def _whole(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        first = [self.words.encode_ordinary(" " + t) for t in texts]
        return list(zip(first, self.pieces.encode(texts, num_threads=1))) if texts else []


@cache
def tokenizers_of(byte_level: str, piece_level: str) -> Tokenizers:
    """One per Python process."""
    return Tokenizers(byte_level, piece_level)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b``, both rising, of all numbers that are in both."""
    i, j, n, m, runs = 0, 0, len(a), len(b), []
    while i < n and j < m:
        if a[i] == b[j]:
            begin, shift, step, grows = i, j - i, 4, True
            while step:
                here = a[i:i + step]
                if here and here == b[i + shift:i + shift + step]:
                    i += len(here)
                    step = step * 2 if grows else step // 2
                else:
                    step, grows = step // 2, False
            runs.append((begin, shift, i - begin))
            j = i + shift
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    begin, shift, length = np.array(runs, np.int64).reshape(-1, 3).T
    at_a = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
    return at_a, at_a + np.repeat(shift, length)


def _is_end(count: int, ends: np.ndarray) -> np.ndarray:
    of = np.zeros(count, bool)
    of[ends] = True
    return of


def _aligned(byte_level: str, piece_level: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers_of(byte_level, piece_level)
        sizes = [np.array([len(x) for x in of]) for of in (known.first, known.second)]
        # Every id as text with what follows it: another id of its group, the other side, or the next group.
        names = np.array([f"{k}{mark}" for mark in ",|;" for k in range(max(map(len, sizes)))], object)
        marks = len(names) // 3
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                texts, ids = [t or "" for t in batch.column("text").to_pylist()], []
                for text, (a, b) in zip(texts, known.encode(texts)):
                    same = text and b"".join([known.second[k] for k in b]) == b" " + text.encode()
                    ids.append((a, b) if same else ([], []))
                counts = np.array([(len(a), len(b)) for a, b in ids])
                a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64) for side in (0, 1))
                at_a, at_b = common_ends(np.cumsum(sizes[0][a]).tolist(), np.cumsum(sizes[1][b]).tolist())
                end_a, end_b = _is_end(len(a), at_a), _is_end(len(b), at_b)
                # Groups are written one after the other, the ids of the first side before those of the second.
                group_a, group_b = np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b
                written = np.empty(len(a) + len(b), object)
                written[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = names[a + marks * end_a]
                written[np.arange(len(b)) + (at_a + 1)[group_b]] = names[b + 2 * marks * end_b]
                stops = np.concatenate([[0], np.cumsum(counts.sum(axis=1))]).tolist()
                groups = ["".join(written[x:y])[:-1] for x, y in zip(stops, stops[1:])]
                ends = np.searchsorted(at_a, np.concatenate([[0], np.cumsum(counts[:, 0])])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(counts[:, 0]), pa.array(counts[:, 1]),
                     pa.ListArray.from_arrays(ends, pa.array(a[at_a] * SECOND_IDS + b[at_b])), pa.array(groups, pa.string())],
                    ["row", "n_a", "n_b", "links", "groups"])
    return run


def align_tokens(documents: DataFrame, columns: list[str], byte_level: str, piece_level: str) -> DataFrame:
    """``columns`` of every row of ``documents`` (text) with its tokens by both tokenizers, aligned.

    ``byte_level`` is the file of a byte-level tokenizer and ``piece_level`` a sentence-piece model, both readable
    on every executor; both encode a space and the text.  ``n_a`` and ``n_b`` count the tokens.  ``groups`` lists
    the groups in order as "ids of the first,…|ids of the second,…" with ";" between them.  ``links`` has
    ``SECOND_IDS`` times the first id plus the second for each two tokens that end together.  A text that is null or
    empty, or that the pieces do not spell out byte by byte, has no tokens.  Repeated rows are aligned one by one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rows = documents.select(row, "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_aligned(byte_level, piece_level), f"row {kind}, n_a long, n_b long, links array<long>, "
                           "groups string").select("row.*", "n_a", "n_b", "links", "groups")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(link, links, is_best) for each pair of ids: how often it is linked in all texts, and whether no other pair
    of its second id is linked more often.  There are at most as many pairs as the two vocabularies allow."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("links"))
    most = counts.groupBy((F.col("link") % SECOND_IDS).alias("second")).agg(F.max("links").alias("most"))
    return (counts.join(most, F.col("link") % SECOND_IDS == F.col("second"))
            .select("link", "links", (F.col("links") == F.col("most")).alias("is_best")))


def align_document_tokens(spark: SparkSession, folder: str, byte_level: str | None = None,
                          piece_level: str | None = None) -> DataFrame:
    """For every document how its tokens align, and how well its links agree with those of all documents.

    The tokenizer files are those of the folder that TOKENIZER_DIR names unless others are given.
    """
    held = os.environ.get("TOKENIZER_DIR", "")  # not used when both files are given
    aligned = align_tokens(documents_of(spark, folder), ["doc_id"], byte_level or os.path.join(held, "byte_bpe_50k.json"),
                           piece_level or os.path.join(held, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Encoded once.  Rows get a number here since ids may be null or repeated.
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "links",
                                    digest.alias("groups_sha256")), "aligned-tokens")
    pairs = stored(count_pairs(aligned), "token-pairs").withColumnRenamed("link", "pair")
    judged = (aligned.select("row", F.explode("links").alias("link"))
              .join(broadcast_if_small(pairs, MOST_PAIRS), F.col("link") == F.col("pair"))
              .groupBy(F.col("row").alias("of")).agg(F.count_if("is_best").alias("n_best"), F.sum("links").alias("count_sum")))
    n_links = F.size("links").cast("long")
    return aligned.join(judged, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
