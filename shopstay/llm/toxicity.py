"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty leaves most coordinates at exactly zero. The examples are a
bounded sample of the labelled documents; the few weights that remain go to every
task, which scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.llm import ragged

BITS = 20
#: Letters of any alphabet; everything else separates words.
_LETTERS = ragged.LETTER | (np.arange(256) >= 128)
#: Word pairs at these distances are features, besides the words themselves.
_DISTANCES = (1, 2, 3)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed coordinates of each text's words, neighbouring pairs and skip-grams, and the row of each."""
    data, offsets = ragged.text_bytes(texts)
    data = ragged.LOWER[data]
    starts, ends = ragged.runs(data, offsets, _LETTERS)
    words = ragged.span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), ragged.row_counts(starts, offsets))
    found, rows = [words], [row]
    for distance in _DISTANCES:
        same = row[distance:] == row[:-distance]
        pair = words[:-distance] * np.uint64(2 * distance + 1) + ragged.mix(words[distance:])
        found.append(ragged.mix(pair[same]))
        rows.append(row[distance:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


class Ftrl:
    """FTRL-proximal for logistic loss; coordinate 2**BITS is the intercept and is not penalised."""

    def __init__(self, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0  # the intercept comes last
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, coordinates: np.ndarray, label: int) -> None:
        """One step for a document with these distinct coordinates."""
        at = np.append(coordinates, 1 << BITS)
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        self.z[at] += gradient - (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] += gradient**2


def _bounded_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """doc_id, text, label and order of the ``size`` labelled documents whose doc_id has the smallest hash."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(size)
    )
    return documents.join(F.broadcast(chosen), "doc_id")  # at most ``size`` short rows are sent


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000, epochs: int = 2, rate: float = 3.0, l1: float = 3.0, l2: float = 0.0) -> np.ndarray:
    """Learn from documents (doc_id, text) and labels (doc_id, label 0 or 1); returns one weight per coordinate.

    At most ``max_documents`` labelled documents are learned from, in one order, as the
    method is sequential; their features are made in parallel. Documents with several
    labels count with the highest, null labels not at all. Without examples all weights are 0.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch):
                coordinates, rows = features(part.column("text"))
                keys = np.unique(rows << BITS | coordinates)
                ends = np.cumsum(np.bincount(keys >> BITS, minlength=part.num_rows))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(keys & (1 << BITS) - 1, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("order"), part.column("label"), lists], names=["order", "label", "coordinates"])

    def learn(table: pa.Table) -> pa.Table:
        model = Ftrl(rate, l1, l2)
        table = table.sort_by([("order", "ascending"), ("label", "ascending")]).combine_chunks()
        labels = table.column("label").to_pylist()
        for _ in range(epochs):
            for k, label in enumerate(labels):
                model.learn(table.column("coordinates")[k].values.to_numpy(), label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        return pa.table({"coordinate": at, "weight": weights[at]})

    examples = (
        _bounded_sample(documents, labels, max_documents)
        .select("order", F.col("label").cast("int").alias("label"), F.col("text").cast("string").alias("text"))
        .mapInArrow(describe, "order long, label int, coordinates array<int>")
    )
    learned = examples.groupBy().applyInArrow(learn, "coordinate long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1, dtype=np.float32)
    weights[learned["coordinate"]] = learned["weight"]
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic texts) of every document.

    One row per input row. Null and empty texts get the score of a text without
    features. Repeated rows and null ids are kept, other columns ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(weights)  # 4 MB whatever the input

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            for part in ragged.slices(batch):
                coordinates, rows = features(part.column("text"))
                held = weights[coordinates] != 0
                keys = np.unique(rows[held] << BITS | coordinates[held])
                sums = np.bincount(keys >> BITS, weights[keys & (1 << BITS) - 1], minlength=part.num_rows) + weights[-1]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))), pa.float64())], names=["doc_id", "score"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Learn toxicity from two thirds of the labelled documents and score all.

    ``labels`` has doc_id and toxic. Documents whose crc32(doc_id) leaves 1 when divided
    by 3 are held out: their labels are never read, so they measure the scores. Returns
    doc_id, held_out, score and predicted (1 from ``threshold`` on); see ``score`` and
    ``fit`` for nulls, repeated rows and empty tables.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    weights = fit(documents.select("doc_id", "text"), labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score(documents, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
