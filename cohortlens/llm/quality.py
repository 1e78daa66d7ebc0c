"""Quality classifier: similar labelled documents vote.

A document is described by how often short runs of character classes (letters,
capitals, digits, kinds of punctuation, spaces), its words (hashed), and words and
lines that repeat occur in all of its text.  Weighted by rarity and reduced by a singular value decomposition these
counts give a short latent-semantic vector.  The vectors of the labelled documents go to every
task; there the cosines to all of them are computed in blocks, and the nearest
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.shingles import word_hashes
from cohortlens.llm.tables import documents_of

# The classifier is fitted on this many labelled documents at most, drawn by a hash of their ids.
LABELLED = 4000
DIMENSIONS, VOTERS = 48, 25
GOOD = 0.3
_CLASSES = ("\n\r", " \t", "0123456789", ".", ",", "!?", ";:'\"()-", "|/\\<>[]{}=_@", "#$%&*+^~`")
_RUNS, _WORDS, _REPEATS = (len(_CLASSES) + 2) ** 3, 256, 8
_TERMS = _RUNS + _WORDS + 2 * _REPEATS


def _class_table() -> np.ndarray:
    """Class of every byte: listed ones by group, then capitals, and letters with all bytes beyond ASCII."""
    table = np.full(256, len(_CLASSES) + 1, np.int64)
    table[65:91] = len(_CLASSES)
    for number, characters in enumerate(_CLASSES):
        table[[ord(c) for c in characters]] = number
    return table


_CLASS_OF = _class_table()


def term_frequencies(text: str | None) -> np.ndarray:
    """Square roots of the shares of all terms in a whole text: runs of three classes, words by their hash (at half
    the weight), and how much of the text is words that repeat the one before or lines found earlier (each eight
    times the same share, so that it weighs as much)."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.zeros(_TERMS, np.float32)
    if len(data) >= 3:
        of, base = _CLASS_OF[data], len(_CLASSES) + 2
        runs = np.bincount((of[:-2] * base + of[1:-1]) * base + of[2:], minlength=_RUNS)
        found[:_RUNS] = np.sqrt(runs / (len(data) - 2))
        words, _ = word_hashes(data, np.array([len(data)]))
        if len(words) > 1:
            counts = np.bincount((words % np.uint64(_WORDS)).astype(np.int64), minlength=_WORDS)
            found[_RUNS:_RUNS + _WORDS] = np.sqrt(counts / len(words)) / 2
            found[-_REPEATS:] = np.sqrt((words[1:] == words[:-1]).mean())
        lines = [line for line in text.split("\n") if line.strip()]
        if lines:
            found[-2 * _REPEATS:-_REPEATS] = np.sqrt(1 - len(set(lines)) / len(lines))
    return found


class Model(NamedTuple):
    weights: np.ndarray  # terms x dimensions: inverse document frequency times the singular vectors
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray

    def scores(self, frequencies: np.ndarray) -> np.ndarray:
        """Share of the votes for label 1.  A text too short to have terms gets the share of all labels."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(frequencies), prior)
        near = _units(frequencies @ self.weights) @ self.vectors.T
        voters = np.argpartition(-near, min(VOTERS, near.shape[1]) - 1, axis=1)[:, :VOTERS]
        # Similarities lie close to 1; a high power tells them apart.
        weight = np.clip(np.take_along_axis(near, voters, 1), 0, 1) ** 16
        total = weight.sum(axis=1)
        share = (weight * self.labels[voters]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, share, prior), 0, 1)


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(frequencies: np.ndarray, labels: np.ndarray) -> Model:
    if not len(labels):
        return Model(np.zeros((_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    rarity = np.log((1 + len(labels)) / (1 + (frequencies > 0).sum(axis=0))) + 1
    weighted = frequencies * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    weights = (rarity[:, None] * vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return Model(weights, _units(frequencies @ weights), labels.astype(np.float32))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [term_frequencies(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "terms"])


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``LABELLED`` documents at most; ``labels`` has doc_id and label (0 or 1).  Rows with a null are left
    out, and a document labelled twice counts by its smaller label."""
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg(F.min("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_frequencies, "label int, terms binary").collect())
    # In one order, whatever the order in which tasks end: equal runs give equal models.
    rows.sort(key=lambda r: (bytes(r.terms), r.label))
    terms = np.array([np.frombuffer(r.terms, np.float16) for r in rows], np.float32).reshape(-1, _TERMS)
    return fit(terms, np.array([r.label for r in rows]))


def score(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``documents`` with ``column``, a number from 0 to 1: how likely label 1 is by the whole of ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        known = Model(*shared.value)
        blocks = [texts.iloc[k:k + 500] for k in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *[
            known.scores(np.array([term_frequencies(t) for t in block])) for block in blocks]]))

    return documents.withColumn(column, scored(F.col("text")))


def held_out(doc_id: str = "doc_id"):
    """One document in five is kept from training, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """``documents`` that score ``least`` or more."""
    found = score(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text"),
                  train(documents, labels))
    return found.where(F.col("score") >= least).select("row.*")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text alone."""
    documents = documents_of(spark, folder)
    scored = score(documents.select("doc_id", "text"), train(documents, quality_labels(spark, folder)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
