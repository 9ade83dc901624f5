"""Byte-level BPE encoding and decoding of whole texts by a file of token ranks.

The rank file is turned directly into a sentencepiece BPE model: every byte stands
for one letter, a token's score is its negative rank, and nothing is normalised.
sentencepiece then merges the parts that the split pattern finds in a text. Texts are cut before white
space and between a letter and a punctuation mark first, where parts always end, so
each distinct word is split and merged once per worker. Decoding maps ids back to the bytes of their tokens.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.llm import ragged

#: Splits a text into the parts that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is the letter with code 256 + b.
_LETTERS = {b: 256 + b for b in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file (base64 token, blank, rank per line) in the order of their ranks."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[k] for k in range(len(ranked))]


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a non-negative integer or a 32-bit float."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece k is the token of rank k; the unknown piece comes last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _letters(token).encode()) + _field(2, float(-rank)) + _field(3, normal) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes Arrow columns."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        import regex
        import sentencepiece

        tokens = read_ranks(ranks)
        self.rank = {token: k for k, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.cache = ragged.TokenCache(self._encode)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [[part.encode() for part in self.split(word.decode())] for word in ragged.pieces(data, starts, ends)]
        known = {part: [self.rank[part]] for word in parts for part in word if part in self.rank}
        others = list({part for word in parts for part in word} - known.keys())
        known.update(zip(others, self.merger.encode([_letters(part) for part in others], num_threads=1)))
        ids = [[k for part in word for k in known[part]] for word in parts]
        return np.array([k for word in ids for k in word], dtype=np.int32), np.array([len(word) for word in ids], dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; null counts as empty."""
        data, offsets = ragged.text_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        blank = ~ragged.WORD_BYTES[data]
        before = np.concatenate((np.zeros(3, dtype=np.uint8), data[:-1]))
        # white space of more than one byte before a blank belongs to the same run: no cut there
        wide = (before[1:-1] == 0xC2) | ((before[:-2] >= 0xE1) & (before[:-2] <= 0xE3))
        begin = (blank & ~np.concatenate(([False], blank[:-1])) & ~wide) | (ragged.MARK[data] & ragged.LETTER[before[2:]])
        begin[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begin)
        entries = self.cache.lookup(data, starts, np.append(starts[1:], len(data)))
        lengths = self.cache.lengths[entries].astype(np.int64)
        ids = ragged.take(self.cache.ids, self.cache.starts[entries], lengths)
        sizes = ragged.row_sums(lengths, ragged.row_counts(starts, offsets))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; null counts as an empty list."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        counts = np.diff(np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))))
        joined = ragged.take(self.bytes, self.starts[flat], self.lengths[flat])
        ends = np.concatenate(([0], np.cumsum(ragged.row_sums(self.lengths[flat], counts))))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined)])


@functools.lru_cache(maxsize=1)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def default_ranks() -> str:
    """The 50,256 ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _mapped(rows: DataFrame, column: str, rank_path: str | None, method: str, name: str, kind: str) -> DataFrame:
    with open(rank_path or default_ranks(), "rb") as file:
        ranks = file.read()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(_codec(ranks), method)
        for batch in batches:
            for part in ragged.slices(batch, column) if method == "encode" else (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), convert(part.column(column))], names=["doc_id", name])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", column).mapInArrow(work, f"doc_id {id_type}, {name} {kind}")


def encode(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Token ids of every text: doc_id, ids.

    One row per input row; null and empty texts have no ids. Repeated rows and null
    ids of documents are kept, other columns ignored.
    """
    return _mapped(docs.withColumn("text", F.col("text").cast("string")), "text", rank_path, "encode", "ids", "array<int>")


def decode(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The bytes of every list of ids: doc_id, decoded. Null and empty lists give no bytes."""
    return _mapped(encoded, "ids", rank_path, "decode", "decoded", "binary")


def round_trip(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again and return all three: doc_id, ids, decoded."""
    with open(rank_path or default_ranks(), "rb") as file:
        ranks = file.read()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for part in ragged.slices(batch):
                ids = codec.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, codec.decode(ids)], names=["doc_id", "ids", "decoded"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {id_type}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """A check sum of every text's ids and of what they decode to, to compare two encodings without storing either."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return round_trip(docs, rank_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
