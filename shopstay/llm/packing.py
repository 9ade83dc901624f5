"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. Each task packs
a bounded number of pieces at a time, longest first, each into the fullest sequence that
still has room. Sequences that are nearly full are final. The others are dealt out anew
as two items each, the longest piece and the rest, and are packed again, until so few are
left that they are packed all at once, or packing again hardly lowers their number.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.llm import ragged
from shopstay.llm.merging import PairRanks
from shopstay.sources.scratch import fresh_folder

#: Items that a task holds and packs at once, at most.
HELD_ITEMS = 20_000
#: Underfull sequences are packed again as long as that saves more than this share of them.
LEAST_SAVING = 0.01


class WordTokenizer:
    """Ids of whole texts by a model of the tokenizers library that never merges across white space.

    Texts are cut before white space and between a letter and a punctuation mark, where
    the model's own splitting always ends a part, and each distinct word is encoded once:
    words of plain Latin letters by merging their bytes all at the same time, others by
    the library itself.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = ragged.TokenCache(self._encode)

        merger = json.loads(model)["model"]
        suffix, vocabulary = merger["end_of_word_suffix"], merger["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merger["merges"]]
        numbers = [(vocabulary[a], vocabulary[b], k, vocabulary[a + b.removesuffix(suffix) + suffix * b.endswith(suffix)]) for k, (a, b) in enumerate(pairs)]
        self.pairs = PairRanks(*np.array(numbers, dtype=np.int64).T, n_symbols=max(vocabulary.values()) + 1)
        # byte-level models write visible bytes as themselves and the others as the letters from 256 on
        hidden = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
        letters = [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]
        self.inner = np.array([vocabulary[letter] for letter in letters])
        self.final = np.array([vocabulary[letter + suffix] for letter in letters])

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = ends - starts
        joined = ragged.LOWER[ragged.take(data, starts, lengths)]
        after_c3 = np.concatenate(([False], joined[:-1] == 0xC3))
        # U+00C0 to U+00FF but for the signs of multiplication and division
        plain = ragged.LETTER[joined] | (joined == 0xC3) | (after_c3 & (joined != 0x97) & (joined != 0xB7))
        joined = joined + np.where(after_c3 & (joined < 0x9F), 0x20, 0).astype(np.uint8)
        plain_word = ragged.row_sums(~plain, lengths) == 0
        mine, others = np.flatnonzero(plain_word), np.flatnonzero(~plain_word)
        symbols = self.inner[joined]
        symbols[np.cumsum(lengths) - 1] = self.final[joined[np.cumsum(lengths) - 1]]
        ids, counts = self.pairs.merge(symbols[np.repeat(plain_word, lengths)], lengths[mine])
        other_ids, other_counts = self._by_library(data, starts[others], ends[others])
        all_counts = np.concatenate((counts, other_counts))
        order = np.argsort(np.concatenate((mine, others)))
        all_ids = np.concatenate((ids, other_ids))
        return ragged.take(all_ids, (np.cumsum(all_counts) - all_counts)[order], all_counts[order]), all_counts[order]

    def _by_library(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = [word.decode() for word in ragged.pieces(data, starts, ends)]
        ids = [part.ids for part in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([k for word in ids for k in word], dtype=np.int32), np.array([len(word) for word in ids], dtype=np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has; null counts as empty."""
        data, offsets = ragged.text_bytes(texts)
        starts, ends = ragged.runs(data, offsets)
        if not any(token in data.tobytes() for token in self.special):
            cut = np.flatnonzero(ragged.MARK[data[1:]] & ragged.LETTER[data[:-1]]) + 1
            cut = cut[~np.isin(cut, offsets)]
            starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
        entries = self.cache.lookup(data, starts, ends)
        lengths = self.cache.lengths[entries].astype(np.int64)
        ids = ragged.take(self.cache.ids, self.cache.starts[entries], lengths)
        return ids, ragged.row_sums(lengths, ragged.row_counts(starts, offsets))


@functools.lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> WordTokenizer:
    return WordTokenizer(model)


def default_tokenizer() -> str:
    """The word-level BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of at most ``capacity`` ids.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers). A null or empty text gives one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_path or default_tokenizer(), "rb") as file:
        model = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _tokenizer(model)
        for batch in batches:
            for part in ragged.slices(batch):
                ids, counts = tokenize(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[row] - start, capacity)
                begin = (np.cumsum(counts) - counts)[row] + start
                view = memoryview(ids).cast("B")
                checks = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(checks, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        # the worker may idle beside those of later stages
        _tokenizer.cache_clear()

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of the items in each bin: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        at = bisect_left(rooms, sizes[item])
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= sizes[item]
        if room:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append(chosen)
    return bins


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches' rows in tables of ``rows`` rows, the last of which may be smaller."""
    held, free = [], rows
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, free))
            batch, free = batch.slice(free), free - held[-1].num_rows
            if not free:
                yield pa.Table.from_batches(held)
                held, free = [], rows
    if held:
        yield pa.Table.from_batches(held)


def _pack_round(items: DataFrame, level: int, capacity: int, slack: int) -> DataFrame:
    """Pack the items of each partition; an item is a list of pieces (``members``) with their total ``length``.

    Returns sequences in the form of items, their longest piece first.
    """
    most = HELD_ITEMS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        for table in _tables(batches, most):
            # a fixed order of items, so that equal tables are packed alike
            table = table.combine_chunks().take(pa.compute.sort_indices(table, [("length", "descending"), ("item", "ascending")]))
            bins = best_fit(table.column("length").to_pylist(), capacity)
            members = table.column("members").combine_chunks()
            members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
            counts = members.value_lengths().to_numpy(zero_copy_only=False)
            begins = members.offsets.to_numpy()[:-1]
            order = np.array([k for one in bins for k in one])
            pieces = ragged.take(np.arange(len(members.values)), begins[order], counts[order])
            sizes = ragged.row_sums(counts[order], np.array([len(one) for one in bins]))
            used = ragged.row_sums(table.column("length").to_numpy()[order], np.array([len(one) for one in bins]))
            pieces = pieces[np.lexsort((-members.values.field("length").to_numpy()[pieces], np.repeat(np.arange(len(bins)), sizes)))]
            joined = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), members.values.take(pa.array(pieces)))
            packed = pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(bins)), pa.int64()), pa.array(used, pa.int64()), joined, pa.array(used >= capacity - slack)], names=["item", "length", "members", "full"])
            first += len(bins)
            for k in range(0, packed.num_rows, 1000):
                yield packed.slice(k, 1000)

    kind = items.schema["members"].dataType.simpleString()
    return items.select("item", "length", "members").mapInArrow(pack, f"item long, length long, members {kind}, full boolean")


def _halves(sequences: DataFrame) -> DataFrame:
    """Two items of each sequence, its longest piece and the rest; one if it has a single piece."""
    longest = F.col("members")[0]["length"]
    one = F.struct(longest.alias("length"), F.slice("members", 1, 1).alias("members"))
    rest = F.struct((F.col("length") - longest).alias("length"), F.slice("members", F.lit(2), F.size("members")).alias("members"))
    halves = F.when(F.size("members") > 1, F.array(one, rest)).otherwise(F.array(one))
    return sequences.select("item", F.posexplode(halves).alias("half", "part")).select(F.xxhash64("item", "half").alias("item"), "part.*")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, capacity: int = 4096, slack: int = 32) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, the piece's place in its sequence. Sequences with at most ``slack`` places
    left are final; others are packed again with those of other tasks. Null and
    empty texts take one place, for the end token. Repeated rows are packed as often as
    they occur, null ids are kept, other columns ignored; an empty table packs to nothing.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "packing")
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity)
    members = F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("members")
    items = pieces.select(F.xxhash64("doc_id", "piece", "ids_crc32").alias("item"), "length", members)
    level, before, at_once, done = 0, None, False, []
    while True:
        path = f"{folder}/round={level}"
        _pack_round(items, level, capacity, slack).write.partitionBy("full").parquet(path)
        packed = spark.read.schema("item long, length long, members " + items.schema["members"].dataType.simpleString() + ", full boolean").parquet(path)
        counts = {row["full"]: row["count"] for row in packed.groupBy("full").count().collect()}
        underfull = counts.get(False, 0)
        if at_once or not underfull or before and sum(counts.values()) > (1 - LEAST_SAVING) * before:
            done.append(packed)
            break
        done.append(packed.where("full"))
        at_once = 2 * underfull <= HELD_ITEMS
        # half of what a task can hold, as items are dealt by chance
        partitions = 1 if at_once else -(-4 * underfull // HELD_ITEMS)
        items = _halves(packed.where("NOT full")).repartition(partitions, F.xxhash64("item"))
        level, before = level + 1, underfull
    sequences = functools.reduce(DataFrame.unionByName, done)
    before = F.aggregate(F.slice("members", 1, F.col("place")), F.lit(0).cast("long"), lambda total, one: total + one["length"])
    placed = sequences.select(F.col("item").alias("sequence_id"), "members", F.posexplode("members").alias("place", "one"))
    return placed.select("one.*", "sequence_id", before.alias("offset"))
