"""Token files: ids of each document, compressed apart with a shared dictionary.

A pack holds some thousand documents in the order of their ids: one zstandard
frame per document, the end of each frame, and the hash of the dictionary they
need.  A single short document is read by decompressing its own frame only.
Packs are rows of a Parquet table, so they can lie on any storage that Spark
reaches.
"""

from __future__ import annotations

import hashlib
import os
import string
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.tables import documents_of
from cohortlens.runtime import scratch_path

END = 1
# The dictionary is trained on this many documents, drawn by a hash of their ids, and has this many bytes.
SAMPLE, DICTIONARY_BYTES = 2000, 64 << 10
PACK_BYTES = 4 << 20
WORDS_KEPT = 500_000
_MARKS = string.punctuation.encode()
_PACK_SCHEMA = ("part int, pack int, dictionary string, ids array<long>, n_tokens array<long>, ends array<long>, "
                "frames binary, tokens long")


class Encoder(dict):
    """Token ids of a text as bytes (unsigned 32-bit, little-endian), remembering the ids of each word.

    Meant for tokenizers that ignore case and white space and keep letters, digits
    and marks apart.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # Whether the model alone gives the ids of plain letters: it takes a quarter of the time.
        self._letters_as_they_are = self._merge(string.ascii_letters.lower()) == self._ids(string.ascii_letters)

    def _ids(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _merge(self, letters: str) -> list[int]:
        return [token.id for token in self._model.tokenize(letters)]

    def __missing__(self, word: bytes) -> bytes:
        # Case does not matter, and closing marks are a token apart: many new words are known ones in disguise.
        # Not so where an accent joins the small letter but not the capital: H with a line below is two characters.
        plain = word.lower()
        stem = plain.rstrip(_MARKS)
        if (b"<|" not in word and stem != word and (stem == plain or stem[-1:].isalnum())
                and (word.isascii() or unicodedata.is_normalized("NFC", plain.decode()))):
            found = self[stem] + (self[plain[len(stem):]] if stem != plain else b"")
        else:
            # bytes.isalpha() holds for a-z and A-Z alone, and the latter never get here.
            ids = (self._merge if self._letters_as_they_are and word.isalpha() else self._ids)(word.decode())
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < WORDS_KEPT:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        # bytes.split() parts at ASCII white space alone.
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@cache
def encoder_of(path: str) -> Encoder:
    """One encoder for all tasks that a Python process runs."""
    return Encoder(path)


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the ids of ``SAMPLE`` documents; empty when there are too few to train on."""
    encoder = encoder_of(tokenizer)
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("text").limit(SAMPLE)
    samples = [encoder.encode(row.text) for row in texts.toLocalIterator()]
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_packs(tokenizer: str, dictionary: bytes) -> Callable:
    name = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, pack = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary
                                         else None, write_content_size=True)
        end = np.array([END], "<u4").tobytes()
        ids, counts, ends, frames, held = [], [], [], [], 0

        def done() -> pa.RecordBatch:
            row = {"part": part, "pack": pack, "dictionary": name, "ids": ids, "n_tokens": counts, "ends": ends,
                   "frames": b"".join(frames), "tokens": sum(counts)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("pack", pa.int32()), ("dictionary", pa.string()), ("ids", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
                ("tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = encoder.encode(text.as_py()) + end
                frame = press.compress(tokens)
                held += len(frame)
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                ends.append(held)
                frames.append(frame)
                if held >= PACK_BYTES:
                    yield done()
                    ids, counts, ends, frames, held, pack = [], [], [], [], 0, pack + 1
        if ids:
            yield done()
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``documents`` (doc_id, text) to the folder ``path`` in ascending order of doc_id.

    Null and empty texts hold the end token alone; null ids come first; repeated
    rows are all kept.  ``tokenizer`` is a file of the tokenizers library, in the
    same place on every machine.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer)
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_packs(tokenizer, dictionary), _PACK_SCHEMA).write.parquet(f"{path}/packs")


def read_frames(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of all documents of a token folder, or of ``doc_ids`` alone.

    ``tokens`` are the ids as unsigned 32-bit little-endian numbers and ``start``
    counts the ids of all documents before.
    """
    packs = spark.read.parquet(f"{path}/packs")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    # One row for each pack, without the frames.
    order = W.partitionBy(F.lit(0)).orderBy("part", "pack").rowsBetween(W.unboundedPreceding, -1)
    firsts = packs.select("part", "pack", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("first"))
    wanted = packs.where(F.arrays_overlap("ids", F.lit(doc_ids))) if doc_ids is not None else packs
    return wanted.join(firsts, ["part", "pack"]).select(
        "dictionary", "ids", "n_tokens", "ends", "frames", "first").mapInArrow(
        _read_packs(dictionary.dictionary, bytes(dictionary.content), doc_ids),
        "doc_id long, start long, n_tokens long, tokens binary")


def _read_packs(name: str, dictionary: bytes, doc_ids: list[int] | None) -> Callable:
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for k in range(len(batch)):
                pack = {c: batch.column(c)[k] for c in batch.schema.names}
                if pack["dictionary"].as_py() != name:
                    raise ValueError("the pack was written with another dictionary")
                ids, counts, ends = (pack[c].as_py() for c in ("ids", "n_tokens", "ends"))
                frames = memoryview(pack["frames"].as_buffer())
                starts = (np.cumsum([0, *counts[:-1]]) + pack["first"].as_py()).tolist()
                some = [i for i in range(len(ids)) if wanted is None or ids[i] in wanted]
                for at in range(0, len(some), 500):
                    now = some[at:at + 500]
                    tokens = [open_.decompress(frames[ends[i - 1] if i else 0:ends[i]]) for i in now]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i] for i in now], pa.int64()), pa.array([starts[i] for i in now], pa.int64()),
                         pa.array([counts[i] for i in now], pa.int64()), pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "n_tokens", "tokens"])
    return run


def tokenize_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report from the files where each begins, its length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents_of(spark, folder), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_frames(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
