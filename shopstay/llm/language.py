"""Language identification by the nearest centroid of TF-IDF vectors of character n-grams.

Every text becomes a normalised vector of hashed n-grams of its letters. Each
language has several centroids, found by clustering a bounded sample of its texts,
and a text takes the language of the centroid with the highest cosine. A text is
rejected when its n-grams are too rare in that language. How rare they may be lies
half-way between the language's own texts and those of the nearest other language, or
random letters if these are nearer. The measure is a mean per n-gram, so that short
texts, whose cosines are low, are judged like long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstay.llm import ragged

DIMENSIONS = 1 << 12
UNDETERMINED = "und"
#: Texts whose dense vectors are held at once.
_ROWS = 512
#: Share of every language's n-grams taken as spread evenly, so that none is impossible.
_UNSEEN = 0.01
_LETTERS = ragged.LETTER | (np.arange(256) >= 128)


def has_letter(text: str) -> F.Column:
    """Whether the text column holds a letter of any alphabet."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams of 1 to 3 bytes, with one blank around every run of letters: one row per text."""
    data, offsets = ragged.text_bytes(texts)
    data = np.where(_LETTERS[data], ragged.LOWER[data], 32).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.zeros(len(texts) * DIMENSIONS)
    for size in (1, 2, 3):
        gram = np.full(max(len(data) - size + 1, 0), size, dtype=np.uint32)
        for k in range(size):
            gram = gram << np.uint32(8) ^ data[k : len(data) - size + 1 + k]
        inside = (row[: len(gram)] == row[size - 1 :]) & (data[: len(gram)] + data[size - 1 :] != 64)
        hashed = (gram[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
        counts += np.bincount(row[: len(gram)][inside] * DIMENSIONS + hashed, minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors with logarithmic term counts; a text without letters gives zeros."""
    weighted = (np.log1p(counts) * idf).astype(np.float32)
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids by spherical k-means, begun from far-apart rows."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(rounds):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.stack([rows[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def gram_shares(counts: np.ndarray) -> np.ndarray:
    """The mean share of each n-gram in a language's texts."""
    shares = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).mean(axis=0)
    return (1 - _UNSEEN) * shares + _UNSEEN / DIMENSIONS


def surprise(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How rare a text's n-grams are in each language (column): the mean of -log(share)."""
    return counts @ -np.log(shares.T) / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def surprise_limits(shares: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each language the surprise above which a text is in none that is known.

    ``own`` is what hardly any of the language's own texts exceed. It is the limit itself
    if another language is so close that its texts surprise no more.
    """
    letters = np.random.default_rng(7).choice(list("abcdefghijklmnopqrstuvwxyz     "), size=20_000)
    others = surprise(np.vstack((shares, gram_shares(ngram_counts(pa.array(["".join(letters)]))))), shares)
    others[np.arange(len(shares)), np.arange(len(shares))] = np.inf
    return np.maximum(own, (own + others.min(axis=0)) / 2)


class Centroids:
    """A fitted model: inverse document frequencies, the centroids with the number of their language, and each language's n-gram shares and limit of surprise."""

    def __init__(self, idf: np.ndarray, points: np.ndarray, spoken: np.ndarray, languages: list[str], shares: np.ndarray, limits: np.ndarray):
        self.idf, self.points, self.spoken = idf, points, spoken
        self.languages, self.shares, self.limits = np.array(languages, dtype=object), shares, limits

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is rejected, for every text."""
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        counts = ngram_counts(texts)
        cosines = vectors(counts, self.idf) @ self.points.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        spoken = self.spoken[best]
        return self.languages[spoken], score, surprise(counts, self.shares)[np.arange(len(best)), spoken] > self.limits[spoken]


def fit(labelled: DataFrame, per_language: int = 1_000, centroids: int = 4) -> Centroids:
    """Learn from the columns doc_id, text and lang.

    Each language is learned from at most ``per_language`` texts, those whose doc_id has
    the smallest hash, and gets up to ``centroids`` centroids. Rows with a null text or
    language, or no letter, teach nothing.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    # twice the texts wanted are certain to hold them, and no task meets a whole language
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    likely = known.join(F.broadcast(counts), "lang").where(share * F.col("n") <= 2 * per_language + 100)  # one row a language, as in the model
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(has_letter("text")).select("lang", "text")  # per_language ids a language

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in ragged.slices(batch, rows=_ROWS)):
            packed = [np.minimum(row, 65535).astype(np.uint16).tobytes() for row in ngram_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(packed, pa.binary())], names=["lang", "counts"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(row, dtype=np.uint16) for row in sorted(group["counts"])])
        frequency = (counts > 0).sum(axis=0)
        points = cluster(vectors(counts, np.ones(DIMENSIONS)), centroids)
        shares = gram_shares(counts)
        own = np.argmax(vectors(counts, np.ones(DIMENSIONS)) @ points.T, axis=1)
        sums = [np.log1p(counts[own == c]).sum(axis=0) for c in range(len(points))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "n": len(counts), "frequency": [frequency.tolist()] * len(points), "sums": [s.tolist() for s in sums], "shares": [shares.tolist()] * len(points), "own": float(np.quantile(surprise(counts, shares[None]), 0.99))})

    found = texts.mapInArrow(describe, "lang string, counts binary").groupBy("lang").applyInPandas(learn, "lang string, n long, frequency array<double>, sums array<double>, shares array<double>, own double").toPandas()
    if found.empty:
        return Centroids(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), np.zeros(0, dtype=int), [], np.zeros((0, DIMENSIONS)), np.zeros(0))
    found = found.sort_values(["lang", "sums"], key=lambda c: c.map(str)).reset_index(drop=True)
    once = found.drop_duplicates("lang")
    idf = np.log((1 + once["n"].sum()) / (1 + np.sum(np.stack(once["frequency"]), axis=0))) + 1
    points = np.stack(found["sums"]) * idf
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    shares = np.stack(once["shares"])
    spoken = np.searchsorted(once["lang"].to_numpy(), found["lang"].to_numpy())
    return Centroids(idf, points.astype(np.float32), spoken, once["lang"].tolist(), shares, surprise_limits(shares, once["own"].to_numpy()))


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score (the cosine) and rejected for every text.

    One row per input row. A text that is null or has no letter gets ``und``, score 0,
    and is rejected. Repeated rows and null ids are kept, other columns ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors per language

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in ragged.slices(batch, rows=_ROWS)):
            languages, score, rejected = sent.value.nearest(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("known"), pa.array(languages, pa.string()), pa.array(score), pa.array(rejected)], names=["doc_id", "known", "lang_pred", "score", "rejected"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("known", has_letter("text"))
    found = rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, known boolean, lang_pred string, score double, rejected boolean")
    return found.select(
        "doc_id",
        F.when(F.col("known"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("rejected") | ~F.col("known")).alias("rejected"),
    )


def language_predictions(docs: DataFrame) -> DataFrame:
    """Learn languages from four fifths of the documents and predict the language of all.

    Documents whose crc32(doc_id) is divisible by 5 are held out and teach nothing, so
    they measure the predictions. Returns doc_id, held_out, lang_pred, score, rejected.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame, model: Centroids | None = None) -> DataFrame:
    """The documents whose language is known, with all their columns; those rejected go.

    Without a model one is learned from the documents' own lang column.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model or fit(docs.select("doc_id", "text", "lang")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in ragged.slices(batch, rows=_ROWS)):
            yield part.filter(pa.array(~sent.value.nearest(part.column("text"))[2]))

    return docs.where(has_letter("text")).mapInArrow(work, docs.schema)
