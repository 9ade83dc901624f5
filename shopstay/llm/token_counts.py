"""Token counts of whole texts under a BPE model of the sentencepiece library.

Words of a batch are held as ragged numpy arrays of symbols. In every round each
word merges its lowest-rank pair, all words at the same time, until no pair of
any word is in the vocabulary. The symbols that survive are the tokens. Each
distinct word is merged once per worker, so frequent words cost a lookup.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.llm import ragged
from shopstay.llm.merging import PairRanks

_SPACE = "▁"


class WordCounter:
    """Counts the tokens of texts as sentencepiece does for a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [
            (processor.id_to_piece(i), processor.get_score(i))
            for i in range(processor.vocab_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
        ]
        if any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece, _ in pieces):
            raise ValueError("a piece of this model spans two words")
        if processor.encode("  a") != processor.encode(f"{_SPACE}{_SPACE}a") or processor.encode("\u212b") == processor.encode("\u00c5"):
            raise ValueError("this model normalises its input")
        number = {piece: k for k, (piece, _) in enumerate(pieces)}
        for char in sorted({c for piece in number for c in piece} - number.keys()):
            number[char] = len(number)
        ranks = {score: k for k, score in enumerate(sorted({score for _, score in pieces}, reverse=True))}
        splits = [
            (number[piece[:k]], number[piece[k:]], ranks[score], number[piece])
            for piece, score in pieces
            for k in range(1, len(piece))
            if piece[:k] in number and piece[k:] in number
        ]
        #: Symbols that are no tokens count as their bytes: those of the model's letters, then unknown ones of 1 to 4 bytes.
        self.weight = np.array([1 if k < len(pieces) else len(s.encode()) for s, k in number.items()] + [1, 2, 3, 4])
        self.pairs = PairRanks(*np.array(splits, dtype=np.int64).T, n_symbols=len(number) + 4)
        code = np.arange(0x110000)
        self.symbol = len(number) + (code > 0x7F).astype(np.int32) + (code > 0x7FF) + (code > 0xFFFF)
        for char, k in number.items():
            if len(char) == 1:
                self.symbol[ord(char)] = k
        self.symbol[32] = self.symbol[ord(_SPACE)]
        self.cache = ragged.TokenCache(self._count)

    def _count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = ragged.take(data, starts, ends - starts)
        begins = np.concatenate(([0], np.cumsum((joined & 0xC0) != 0x80)))
        stops = np.cumsum(ends - starts)
        chars = begins[stops] - begins[stops - (ends - starts)]
        codes = np.frombuffer(joined.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        symbols, lengths = self.pairs.merge(self.symbol[codes], chars)
        # only the number of tokens is kept, as the one "id" of each word
        return ragged.row_sums(self.weight[symbols], lengths), np.ones(len(starts), dtype=np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), _SPACE, " ")
        filled = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, offsets = ragged.text_bytes(pc.if_else(pc.equal(texts, ""), texts, filled))
        blank = data == 32
        begin = blank & np.concatenate(([True], ~blank[:-1])) if len(data) else blank
        begin[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begin)
        entries = self.cache.lookup(data, starts, np.append(starts[1:], len(data)))
        return ragged.row_sums(self.cache.ids[entries], ragged.row_counts(starts, offsets))


@functools.lru_cache(maxsize=1)
def _counter(model: bytes) -> WordCounter:
    return WordCounter(model)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit. A null or
    empty text has 0 of both. Repeated rows and null ids are kept as they are; other
    columns are ignored. An empty table gives an empty result.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            for part in ragged.slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()), pa.array(counter(part.column("text")), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
