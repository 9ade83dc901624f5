"""Quality scores by kernel ridge regression over statistics of each document.

Random Fourier features turn a Gaussian kernel over the statistics into a plain
inner product. Every partition sums the normal equations of its labelled documents;
their total is a small matrix whose solution gives the raw scores. Isotonic
regression on documents kept aside turns these into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.llm import ragged
from shopstay.sources.scratch import fresh_folder

STATISTICS = (
    "log_words", "word_length", "capitals", "digits", "sentence_marks", "other_marks",
    "marked_words", "distinct_words", "repeated_triples", "lines_per_word",
)
_SENTENCE = np.isin(np.arange(256), list(b".,;:?'\""))
_SCORE_BINS = 1000


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all are 0 for a null or empty text."""
    data, offsets = ragged.text_bytes(texts)
    starts, ends = ragged.runs(data, offsets)
    counts = ragged.row_counts(starts, offsets)
    words = ragged.span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), counts)
    n, size = np.maximum(counts, 1), np.maximum(np.diff(offsets), 1)

    def share(member: np.ndarray) -> np.ndarray:
        return ragged.row_sums(member[data], np.diff(offsets)) / size

    def distinct(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, rows))
        new = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1]))) if len(rows) else np.zeros(0, dtype=bool)
        return np.bincount(rows[order][new], minlength=len(texts))

    triples, triple_counts = ragged.shingle_hashes(words, counts, 3)
    capital, digit, newline = (np.isin(np.arange(256), range(a, b)) for a, b in ((65, 91), (48, 58), (10, 11)))
    ending = (ragged.MARK & ~_SENTENCE)[data[ends - 1]]
    return np.column_stack([
        np.log1p(counts), ragged.row_sums(ends - starts, counts) / n, share(capital), share(digit), share(_SENTENCE),
        share(ragged.MARK & ~_SENTENCE), np.bincount(row, ending, minlength=len(texts)) / n, distinct(words, row) / n,
        1 - distinct(triples, np.repeat(np.arange(len(texts)), triple_counts)) / np.maximum(triple_counts, 1) * (triple_counts > 0) - (triple_counts == 0),
        share(newline) * size / n,
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of every text, in one pass over the texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch):
                columns = [pa.array(column) for column in statistics(part.column("text")).T.astype(float)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *STATISTICS])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(work, ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *(f"{name} double" for name in STATISTICS)]))


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The non-decreasing shares of positives closest to those observed, for ascending scores."""
    blocks: list[list[float]] = []
    for positive, total in zip(positives.tolist(), totals.tolist()):
        blocks.append([positive, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([b[0] / b[1] for b in blocks], [int(b[2]) for b in blocks]) if blocks else scores[:0]


class KernelRidge:
    """Random Fourier features of standardised statistics, ridge weights and a calibration curve."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1)
        self.directions = random.normal(size=(len(mean), features)) / width
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + len(mean) + 1)
        self.curve = np.array([[0.0], [0.5]])

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.deviation, -10, 10)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, scaled / 10, np.ones(len(values))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return np.clip(self.features(values) @ self.weights, 0, 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), *self.curve)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in STATISTICS])


def fit(labelled: DataFrame, features: int = 200, width: float = 3.0, ridge: float = 1e-2, seed: int = 7) -> KernelRidge:
    """Learn from doc_id, the ``STATISTICS`` and label (0 or 1), over all rows.

    A fifth of the rows, by hash of doc_id, calibrates the scores and the others fit the
    weights. Null labels are left out. Without labels every score is 0.5.
    """
    labelled = labelled.where("label IS NOT NULL")
    summary = labelled.agg(*[F.avg(c).alias(f"m{k}") for k, c in enumerate(STATISTICS)], *[F.stddev_pop(c).alias(f"s{k}") for k, c in enumerate(STATISTICS)]).first()
    if summary["m0"] is None:
        return KernelRidge(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), features, width, seed)
    model = KernelRidge(*(np.array([summary[f"{p}{k}"] for k in range(len(STATISTICS))]) for p in "ms"), features, width, seed)
    aside = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.weights), len(model.weights) + 1))
        for batch in batches:
            x = model.features(_values(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.sum(np.stack([np.asarray(one.values) for one in table.column("sums")]), axis=0)
        return pa.table({"line": table.column("line").slice(0, 1), "sums": pa.array([sums], pa.list_(pa.float64()))})

    columns = labelled.select("doc_id", *STATISTICS, F.col("label").cast("double").alias("label"))
    lines = "line int, sums array<double>"
    total = np.stack(columns.where(~aside).mapInArrow(equations, lines).groupBy("line").applyInArrow(add, lines).toPandas().sort_values("line")["sums"])
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(len(total)), total[:, -1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((model.raw(_values(batch)) * _SCORE_BINS).astype(np.int32)), batch.column("label")], names=["bin", "label"])

    seen = columns.where(aside).mapInArrow(bins, "bin int, label double").groupBy("bin").agg(F.sum("label").alias("positives"), F.count("*").alias("totals")).toPandas().sort_values("bin")
    if len(seen):
        scores = (seen["bin"].to_numpy() + 0.5) / _SCORE_BINS
        model.curve = np.stack([scores, isotonic(scores, seen["positives"].to_numpy(), seen["totals"].to_numpy())])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn quality from four fifths of the labelled documents and score all.

    ``labels`` has doc_id and quality. Documents whose crc32(doc_id) is divisible by 5 are
    held out: their labels are never read. Returns one row per document: doc_id, held_out,
    score (0 to 1) and predicted (1 from ``threshold`` on). Null and empty texts are scored
    by their statistics, which are all 0. Repeated rows and null ids are kept, other columns
    ignored, and a document with several labels learns from each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    path = fresh_folder(docs.sparkSession, "document-statistics")
    document_statistics(docs).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    model = fit(known.join(labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), "doc_id"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_values(batch)))], names=["doc_id", "score"])

    scored = known.mapInArrow(work, f"doc_id {known.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns; ``labels`` has doc_id and quality."""
    path = fresh_folder(docs.sparkSession, "document-statistics")
    document_statistics(docs).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    model = fit(known.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch):
                yield part.filter(pa.array(model.score(statistics(part.column("text")).astype(float)) >= threshold))

    return docs.mapInArrow(work, docs.schema)
