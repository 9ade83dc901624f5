"""Phrases whose words belong together, per language, from exact counts over all texts.

Every word starts one window of four words, padded where its piece of text ends. Only
these windows are counted; a ROLLUP over their words then adds up the counts of all
shorter phrases, as each phrase is the beginning of the windows that start with it.

A phrase is never more frequent than the pairs and triples of words in it. These are
therefore counted first, by hash, and a window is padded from where it can no longer be
part of a wanted phrase. Tasks know the frequent pairs and triples from a bitmap of fixed
size. Two that share a bit only leave a window longer than needed; no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstay.llm import ragged
from shopstay.sources.scratch import fresh_folder, stored

LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: Characters that end a piece of text; no phrase runs across them. Blanks and tabs separate words.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_INSIDE = ~PIECE_ENDS
_INSIDE[[32, 9]] = False
_SLICE_BYTES = 2 << 20
#: Bytes of text whose pairs and triples one task counts.
_BUCKET_BYTES = 32 << 20
_HELD_WINDOWS = 1_000_000
#: Bits in one part of a bitmap, as built by Spark's bitmap functions.
_PART_BITS = 1 << 15


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case bytes of the texts, start and end of each word, its hash, and how many words follow in its piece."""
    data, offsets = ragged.text_bytes(part.column("text"))
    data = ragged.LOWER[data]
    starts, ends = ragged.runs(data, offsets, _INSIDE)
    rows = np.repeat(np.arange(len(offsets) - 1), ragged.row_counts(starts, offsets))
    piece = rows + np.concatenate(([0], np.cumsum(PIECE_ENDS[data])))[starts]
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
    follow = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece))
    langs = pc.fill_null(part.column("lang"), "und").cast(pa.large_string())
    lang_data, lang_offsets = ragged.text_bytes(langs)
    # mixed once more, or the word "es" in English would be the word "en" in Spanish
    of_lang = ragged.mix(ragged.span_hashes(lang_data, lang_offsets[:-1], lang_offsets[1:]) + np.uint64(1))
    return data, starts, ends, ragged.mix(ragged.span_hashes(data, starts, ends) + of_lang[rows]), follow


def _after(values: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` places on; 0 past the end."""
    return np.concatenate((values[k:], np.zeros(min(k, len(values)), dtype=values.dtype)))


def _pairs(words: np.ndarray) -> np.ndarray:
    return ragged.mix(words * np.uint64(31) + _after(words, 1))


def _triples(words: np.ndarray) -> np.ndarray:
    return ragged.mix(_pairs(words) * np.uint64(37) + _after(words, 2))


def _frequent_places(texts: DataFrame, least: int, buckets: int) -> DataFrame:
    """place: the low 32 bits of the hash of each pair and triple that occurs ``least`` times or more.

    Hashes are dealt to ``buckets`` by their high bits. No task sends one more than
    ``least`` times a slice, which is enough to find it frequent.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch, size=_SLICE_BYTES):
                _, _, _, words, follow = _words(part)
                found, n = np.unique(np.concatenate((_pairs(words)[follow > 0], _triples(words)[follow > 1])), return_counts=True)
                found = np.repeat(found, np.minimum(n, least))
                bucket = ((found >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
                cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
                low = found.astype(np.uint32)
                rows = [low[a:b].tobytes() for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(low)])]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts].astype(np.int64)), pa.array(rows, pa.binary())], names=["bucket", "hashes"])

    def often(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(bytearray().join(table.column("hashes").to_pylist()), dtype=np.uint32)
        hashes.sort()
        same = hashes[least - 1 :] == hashes[: len(hashes) - least + 1]
        return pa.table({"place": pa.array(np.unique(hashes[: len(same)][same]).astype(np.int64))})

    return texts.mapInArrow(emit, "bucket long, hashes binary").groupBy("bucket").applyInArrow(often, "place long")


def _frequent(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of 2**``bits`` bits with those set on which a frequent pair or triple falls."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = _frequent_places(texts, least, 1 + size // _BUCKET_BYTES).select(F.expr(f"place & {(1 << bits) - 1}").alias("place"))
    parts = place.groupBy(F.expr(f"place div {_PART_BITS}").cast("int").alias("part"))
    held = np.zeros((max(1, (1 << bits) // _PART_BITS), _PART_BITS // 8), dtype=np.uint8)
    # at most 2**bits bits come to the driver, however many phrases there are
    for part, bitmap in parts.agg(F.bitmap_construct_agg(F.expr(f"place % {_PART_BITS}"))).collect():
        held[part] = np.frombuffer(bitmap, dtype=np.uint8)
    return held.reshape(-1)


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(ragged.take(data, starts, lengths)))


def _added_up(pieces: list[tuple[np.ndarray, pa.RecordBatch]]) -> tuple[np.ndarray, pa.RecordBatch]:
    """Windows, known by their hashes, with the counts (n) of equal ones added up."""
    hashes, first, back = np.unique(np.concatenate([one for one, _ in pieces]), return_index=True, return_inverse=True)
    rows = pa.Table.from_batches([batch for _, batch in pieces]).combine_chunks()
    n = np.bincount(back, weights=rows.column("n").to_numpy()).astype(np.int64)
    kept = rows.select(["lang", *WORDS]).take(pa.array(first)).append_column("n", pa.array(n))
    return hashes, kept.combine_chunks().to_batches()[0]


def _windows(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """lang, w1 to w4 and n: the window of every word; missing words are empty.

    Equal windows of a task are added up, as long as it holds no more than ``_HELD_WINDOWS``.
    """
    context = texts.sparkSession.sparkContext
    frequent = context.broadcast(_frequent(texts, least, bits))
    mask = np.uint64((1 << bits) - 1)

    def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        place = hashes & mask
        return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, held_windows = frequent.value, []
        for batch in batches:
            for part in ragged.slices(batch, size=_SLICE_BYTES):
                data, starts, ends, words, follow = _words(part)
                pair, triple = is_set(bitmap, _pairs(words)) & (follow > 0), is_set(bitmap, _triples(words)) & (follow > 1)
                held = [np.ones(len(words), dtype=bool), pair]
                for k in range(2, LONGEST):
                    held.append(held[-1] & _after(pair, k - 1) & _after(triple, k - 2))
                window = np.zeros(len(words), dtype=np.uint64)
                for k, have in enumerate(held):
                    window = ragged.mix(window * np.uint64(31) + np.where(have, _after(words, k), np.uint64(k)))
                hashes, first, n = np.unique(window, return_index=True, return_counts=True)
                lengths = ends - starts
                columns = [_strings(data, _after(starts, k)[first], np.where(have, _after(lengths, k), 0)[first]) for k, have in enumerate(held)]
                _, offsets = ragged.text_bytes(part.column("text"))
                row = np.searchsorted(offsets, starts[first], side="right") - 1
                found = pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(row)), *columns, pa.array(n)], names=["lang", *WORDS, "n"])
                held_windows.append((hashes, found))
                if sum(len(one) for one, _ in held_windows) > _HELD_WINDOWS:
                    held_windows = [_added_up(held_windows)]
                    if len(held_windows[0][0]) > _HELD_WINDOWS // 2:
                        yield held_windows.pop()[1]
        if sum(len(one) for one, _ in held_windows):
            yield _added_up(held_windows)[1]

    return texts.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def phrase_counts(docs: DataFrame, least: int = 30, filter_bits: int = 26) -> DataFrame:
    """lang, words and f of every phrase of one to four words that occurs ``least`` times or more.

    The row without words holds the number of all words of the language, however small.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    sums = docs.sparkSession.sql(
        f"SELECT lang, array_compact(array({', '.join(WORDS)})) AS words, sum(n) AS f FROM {{windows}} GROUP BY lang, ROLLUP ({', '.join(WORDS)})",
        windows=_windows(texts, least, filter_bits),
    )
    # a prefix that ends in padding is a shorter phrase, which has a row of its own
    return sums.where(~F.array_contains("words", "") & ((F.col("f") >= least) | (F.size("words") == 0)))


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its lowest-scoring cut: lang, phrase, words, a, l, r, score."""
    phrases = counts.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("phrase"), "words", "f")
    cuts = phrases.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _phrase(F.slice("words", F.lit(1), F.col("k"))), "rest": _phrase(F.slice("words", F.col("k") + 1, F.lit(LONGEST)))})
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    found = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase").agg(weakest, F.first("words").alias("words"), F.first("a").alias("a"))
    return found.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _holding_longer(scored: DataFrame) -> DataFrame:
    """lang, phrase and the frequency of the most frequent longer phrase that holds it."""
    length = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    longer = scored.where(F.size("words") > 2).select("lang", "words", "a", length)
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")
    parts = longer.select("lang", "words", "a", "length", start)
    return parts.groupBy("lang", _phrase(F.slice("words", F.col("start"), F.col("length"))).alias("phrase")).agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, filter_bits: int = 26) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose parts occur together most of the time.

    Returns lang, rank, phrase, a, l, r, n and score: a counts the phrase, l and r the parts at
    its weakest cut, n all words of the language; score is 2,000,000 * a / (l + r), rounded
    down. Phrases that occur fewer than ``least`` times are left out, as are those that lie,
    at least four times in five, within one longer phrase. Ties go to the more frequent, then
    the first in byte order. A null text counts as empty, a null language as ``und``; repeated
    rows count each time. Other columns are ignored; an empty table gives an empty result.
    """
    folder = fresh_folder(docs.sparkSession, "phrases")
    counts = stored(phrase_counts(docs, least, filter_bits), f"{folder}/counts")
    scored = stored(_scored(counts), f"{folder}/scored")

    own = F.expr("longer IS NULL OR 5 * cast(longer as decimal(20, 0)) < 4 * cast(a as decimal(20, 0))")
    kept = scored.join(_holding_longer(scored), ["lang", "phrase"], "left").where(own)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
