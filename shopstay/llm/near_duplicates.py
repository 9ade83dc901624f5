"""Groups of documents that share at least four fifths of their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles
reaches the threshold. The join is exact and follows PartEnum: the space of shingle
hashes is cut into partitions, about as many as a set has elements, and a set's content
in one partition is a signature. Similar sets differ in few partitions. Of the leading
signatures, in an order that all sets share, they therefore have several in common, so
each set is joined to others only by the rarest it has. Sets of one size band use
the same partitions; those just above a band's edge also use those of the band below.

Equal sets count as one. Sets that share a signature, directly or through others, form
a block. Only the sets of blocks are read again and compared; large blocks are compared
in pairs of tiles, and every task returns one link per set, never all pairs. Texts
themselves are never shuffled: where they are read, a bitmap of fixed size tells which
rows may hold a set to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstay.llm import ragged
from shopstay.operators.graph import connected_components
from shopstay.sources.scratch import fresh_folder, stored

SHINGLE = 5
#: Smaller sets are not partitioned: each shingle is a signature, and similar sets share most of them.
_SINGLE = 64
#: Leading signatures that similar sets share, by element of the smaller set, besides one.
SHARED = 0.05
_HELD_ENTRIES = 500_000
_BUCKET_ENTRIES = 250_000
_TILE = 5_000
_CELLS = 1 << 9
#: Bytes by which a signature is told from the others of its bucket.
_TOLD_BY = 5
#: Bits of the bitmap of rows to read again, and of one of its parts, as built by Spark's bitmap functions.
_ROW_BITS = 1 << 26
_PART_BITS = 1 << 15


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, joined; and how many each text has.

    A text of fewer than five words has one shingle of all its words, a text without words none.
    """
    data, offsets = ragged.text_bytes(texts)
    data = ragged.LOWER[data]
    starts, ends = ragged.runs(data, offsets)
    counts = ragged.row_counts(starts, offsets)
    words = ragged.span_hashes(data, starts, ends)
    hashes, sizes = ragged.shingle_hashes(words, counts, SHINGLE)
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    begins = np.cumsum(counts) - counts
    short = np.zeros(len(few), dtype=np.uint64)
    for k in range(SHINGLE - 1):
        have = counts[few] > k
        short[have] = ragged.mix(short[have] + words[begins[few[have]] + k] + np.uint64(k + 1))
    hashes = np.concatenate((hashes, short))
    rows = np.concatenate((np.repeat(np.arange(len(texts)), sizes), few)).astype(np.uint16)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.bincount(rows[new], minlength=len(texts))


def set_numbers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(ragged.mix(hashes), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return ragged.mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _band_signatures(hashes: np.ndarray, sizes: np.ndarray, band: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The leading signatures of sets under the partitions of ``band``, and the set of each.

    A set of s elements differs from a similar one in at most s * (1 - t) / t partitions,
    so that many signatures are sent besides those that must be shared. Partitions with
    more elements lead: few sets agree on them by chance or for a passage in common.
    Of small sets every element is sent. The lowest bit of a signature is 1 for these.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    bits = np.where(band < _SINGLE, 64, np.log2(np.maximum(band, 1)).astype(np.int64))[row].astype(np.uint64)
    part = hashes >> (np.uint64(64) - bits)
    begin = np.ones(len(hashes), dtype=bool)
    begin[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(begin)
    elements = np.diff(np.append(begins, len(hashes)))
    content = ragged.mix(np.add.reduceat(ragged.mix(hashes + np.uint64(1)), begins) + band[row[begins]].astype(np.uint64))
    owner = row[begins]
    content = (content & ~np.uint64(1)) | (band[owner] < _SINGLE).astype(np.uint64)
    order = np.argsort((content >> np.uint64(6)) | ((63 - np.minimum(elements, 63)).astype(np.uint64) << np.uint64(58)))
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    counts = np.bincount(owner, minlength=len(sizes))
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    needed = np.where(band < _SINGLE, sizes, np.floor(sizes * (1 - threshold) / threshold + 1e-9) + np.floor(SHARED * sizes) + 1)
    chosen = order[place < needed[owner[order]]]
    return content[chosen], owner[chosen]


def signatures(hashes: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets, and the set of each."""
    band = np.where(sizes < _SINGLE, 1, 2 ** np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    edge = np.flatnonzero((band > 1) & (sizes * threshold < band))
    own = _band_signatures(hashes, sizes, band, threshold) if len(sizes) else (hashes, sizes)
    if not len(edge):
        return own
    lower = np.where(band[edge] // 2 < _SINGLE, 1, band[edge] // 2)
    begins = np.cumsum(sizes) - sizes
    below, below_set = _band_signatures(ragged.take(hashes, begins[edge], sizes[edge]), sizes[edge], lower, threshold)
    return np.concatenate((own[0], below)), np.concatenate((own[1], edge[below_set]))


def components(hashes: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the first set that it reaches through links of at least ``threshold``.

    Each set is compared only with those that no earlier set has reached. Sets whose
    element counts in ``_CELLS`` cells of the hash space differ more than similar sets
    can are told apart without looking at their elements.
    """
    cell = np.repeat(np.arange(len(sizes)), sizes) * _CELLS + (hashes >> np.uint64(64 - 9)).astype(np.int64)
    spread = np.bincount(cell, minlength=len(sizes) * _CELLS).reshape(-1, _CELLS).astype(np.int32 if sizes.max(initial=0) > 32_000 else np.int16)
    _, elements = np.unique(hashes, return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    label = np.full(len(sizes), -1)
    left = np.arange(len(sizes))
    marked = np.zeros(len(elements) + 1, dtype=bool)
    percent = round(100 * threshold)
    for first in range(len(sizes)):
        if label[first] >= 0:
            continue
        label[first] = first
        waiting = [first]
        left = left[label[left] < 0]
        while waiting and len(left):
            one = waiting.pop()
            own = elements[begins[one] : begins[one] + sizes[one]]
            near = left[(100 * sizes[left] >= percent * sizes[one]) & (100 * sizes[one] >= percent * sizes[left])]
            apart = np.abs(spread[near] - spread[one]).sum(axis=1)
            near = near[(100 + percent) * apart <= (100 - percent) * (sizes[near] + sizes[one])]
            marked[own] = True
            shared = ragged.row_sums(marked[ragged.take(elements, begins[near], sizes[near])], sizes[near])
            marked[own] = False
            linked = near[100 * shared >= percent * (sizes[near] + sizes[one] - shared)]
            label[linked] = first
            waiting.extend(linked.tolist())
            left = left[label[left] < 0]
    return label


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id and text with a hash of the text (content)."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("content", F.xxhash64("text"))


def _holder(doc_id: Column, content: Column) -> Column:
    """A number by which to find a row again: that of its doc_id, or of its text if it has none."""
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(content)


def _first_rows(documents: DataFrame) -> DataFrame:
    """The first row of each set (number): that with the smallest doc_id, then content; rows without doc_id come last."""
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "content")
    return documents.where("number IS NOT NULL").groupBy("number").agg(F.min(row).alias("least"))


def _describe(texts: DataFrame) -> DataFrame:
    """Every document's content, set size (n) and set number, which is null for an empty set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch):
                hashes, sizes = shingle_sets(part.column("text"))
                numbers = pa.array(set_numbers(hashes, sizes), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), pa.array(sizes, pa.int64()), numbers], names=["doc_id", "content", "n", "number"])

    return texts.mapInArrow(work, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, content long, n long, number long")


def _joined(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """The numbers held in a column of bytes, one row after the other, copied only once."""
    parts = [np.zeros(0, dtype=dtype)]
    for chunk in column.cast(pa.large_binary()).chunks:
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        if len(chunk) and offsets[-1] > offsets[0]:
            parts.append(np.frombuffer(chunk.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].view(dtype))
    return np.concatenate(parts)


def _shared_signatures(texts: DataFrame, shingles: int, threshold: float) -> DataFrame:
    """signature and number of every set that has a signature in common with another set, and how many sets have it (holders)."""
    buckets = max(1, shingles // (3 * _BUCKET_ENTRIES))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            found, numbers = (np.concatenate(column) for column in zip(*held))
            bucket = (found >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            keys, begins = np.unique(bucket[order], return_index=True)
            ends = np.append(begins[1:], len(order))
            short = found.view(np.uint8).reshape(-1, 8)[:, :_TOLD_BY]
            parts = [[column[order[a:b]].tobytes() for a, b in zip(begins, ends)] for column in (short, numbers)]
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)], names=["bucket", "signatures", "numbers"])

        for batch in batches:
            for part in ragged.slices(batch):
                hashes, sizes = shingle_sets(part.column("text"))
                numbers = set_numbers(hashes, sizes)
                new = np.array([size > 0 and number not in seen and not seen.add(number) for size, number in zip(sizes.tolist(), numbers.tolist())], dtype=bool)
                found, owner = signatures(hashes[np.repeat(new, sizes)], sizes[new], threshold)
                held.append((found, numbers[new][owner]))
                if sum(len(one) for one, _ in held) > _HELD_ENTRIES:
                    yield dealt()
                    held = []
        if held:
            yield dealt()

    def shared(table: pa.Table) -> pa.Table:
        ragged.release()
        short, numbers = _joined(table.column("signatures"), np.uint8).reshape(-1, _TOLD_BY), _joined(table.column("numbers"))
        found = np.zeros((len(short), 8), dtype=np.uint8)
        found[:, :_TOLD_BY] = short
        found = found.view(np.int64).ravel() + (table.column("bucket")[0].as_py() << 8 * _TOLD_BY)
        order = np.argsort(found)
        found, numbers = found[order], numbers[order]
        same = np.concatenate(([False], found[1:] == found[:-1], [False]))
        order = np.flatnonzero(same[1:] | same[:-1])
        order = order[np.lexsort((numbers[order], found[order]))]
        found, numbers = found[order], numbers[order]
        # the same set may come from several tasks
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (numbers[1:] != numbers[:-1])
        found, numbers = found[new], numbers[new]
        _, back, holders = np.unique(found, return_inverse=True, return_counts=True)
        holders = holders[back]
        several = holders > 1
        return pa.table({"signature": pa.array(found[several]), "number": pa.array(numbers[several]), "holders": pa.array(holders[several])})

    return texts.mapInArrow(emit, "bucket long, signatures binary, numbers binary").groupBy("bucket").applyInArrow(shared, "signature long, number long, holders long")


def _candidates(shared: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of set numbers that join all sets which may be similar.

    Similar sets have several signatures in common. Each set may therefore leave out all
    but one of so many, those with most holders: of the signatures that two similar sets
    share, both keep the one with fewest holders. Common passages thus join few sets.
    """
    single = F.col("signature").bitwiseAND(F.lit(1)).alias("single")
    least = F.ceil(F.lit(threshold) * F.col("n") - 1e-9)
    needed = F.when(F.col("single") == 1, least).otherwise(F.floor(SHARED * least) + 1)
    sizes = documents.where("number IS NOT NULL").groupBy("number").agg(F.first("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("number", "single").orderBy(F.desc("holders"), "signature"))
    kept = shared.select("*", single).join(sizes, "number").withColumn("place", place).where(F.col("place") >= needed).select("signature", "number")
    first = kept.groupBy("signature").agg(F.min("number").alias("a"))
    key = F.xxhash64("signature").alias("key")
    pairs = kept.select("*", key).join(first.select("*", key), ["signature", "key"])
    return pairs.where("a <> number").select("a", F.col("number").alias("b")).distinct()


def _rows_to_read(holders: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every holder set. Other rows seldom fall on one of these bits."""
    place = holders.select(F.expr(f"holder & {_ROW_BITS - 1}").alias("place"))
    parts = place.groupBy(F.expr(f"place div {_PART_BITS}").cast("int").alias("part"))
    held = np.zeros((_ROW_BITS // _PART_BITS, _PART_BITS // 8), dtype=np.uint8)
    # at most _ROW_BITS bits come to the driver, however many rows there are
    for part, bitmap in parts.agg(F.bitmap_construct_agg(F.expr(f"place % {_PART_BITS}"))).collect():
        held[part] = np.frombuffer(bitmap, dtype=np.uint8)
    return held.ravel()


def _links(texts: DataFrame, documents: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare the sets of each block; returns pairs (a, b) of set numbers that join all linked sets."""
    sizes = blocks.groupBy("group_id").agg(F.ceil(F.count("*") / _TILE).alias("tiles"))
    key = F.xxhash64("group_id").alias("key")
    placed = blocks.select("*", key).join(sizes.select("*", key), ["group_id", "key"]).withColumn("tile", F.pmod("number", "tiles"))
    # small blocks share a task; of a large one each pair of tiles has its own
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.xxhash64("group_id", F.least(t, "tile"), F.greatest(t, "tile")))
    task = F.explode(F.when(F.col("tiles") > 1, others).otherwise(F.array(F.pmod(F.xxhash64("group_id"), F.lit(1 << 10)))))
    holders = _first_rows(documents).select("number", _holder(F.col("least.doc_id"), F.col("least.content")).alias("holder"))
    wanted = placed.select("number", "group_id", task.alias("task")).join(holders, "number")
    tasks = wanted.groupBy("holder", "number").agg(F.collect_list(F.struct("group_id", "task")).alias("tasks"))
    tasks = stored(tasks, f"{fresh_folder(texts.sparkSession, 'near-duplicates')}/tasks")
    rows = texts.sparkSession.sparkContext.broadcast(_rows_to_read(tasks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("holder").to_numpy() & (_ROW_BITS - 1)
            batch = batch.filter(pa.array((rows.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0))
            for part in ragged.slices(batch):
                hashes, counts = shingle_sets(part.column("text"))
                ends = np.cumsum(counts).tolist()
                held = pa.array([hashes[end - n : end].tobytes() for end, n in zip(ends, counts.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_numbers(hashes, counts)), held], names=["number", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        ragged.release()
        table = table.sort_by([("group_id", "ascending"), ("number", "ascending")])
        numbers = table.column("number").to_numpy()
        groups = table.column("group_id").to_numpy()
        hashes, sizes = _joined(table.column("hashes")).view(np.uint64), pc.binary_length(table.column("hashes")).to_numpy().astype(np.int64) // 8
        ends = np.cumsum(sizes)
        cuts = np.flatnonzero(np.diff(groups)) + 1
        pairs = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(groups)]):
            label = components(hashes[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b], threshold)
            pairs.append(np.column_stack((numbers[a:b][label], numbers[a:b]))[label != np.arange(b - a)])
        joined = np.concatenate(pairs)
        return pa.table({"a": pa.array(joined[:, 0]), "b": pa.array(joined[:, 1])})

    sets = texts.select("text", _holder(F.col("doc_id"), F.col("content")).alias("holder")).mapInArrow(read, "number long, hashes binary")
    compared = sets.dropDuplicates(["number"]).join(tasks.select("number", "tasks"), "number")
    return compared.select("number", F.inline("tasks"), "hashes").groupBy("task").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id, content and n of every document, and the first row of its group, which is null for a text without words."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    texts = _texts(docs)

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    documents = written(_describe(texts), "documents")
    shingles = documents.agg(F.sum("n")).first()[0] or 0
    shared = written(_shared_signatures(texts, shingles, threshold), "shared")
    candidates = written(_candidates(shared, documents, threshold), "candidates")
    nodes = candidates.select(F.col("a").alias("number")).union(candidates.select("b"))
    blocks = connected_components(nodes, candidates, "number")
    links = written(_links(texts, documents, blocks, threshold), "links")
    linked = links.select(F.col("a").alias("number")).union(links.select("b"))
    groups = connected_components(linked, links, "number")

    joined = _first_rows(documents).join(groups, "number", "left").withColumn("group_id", F.coalesce("group_id", "number"))
    smallest = joined.groupBy("group_id").agg(F.min("least").alias("first"))
    key = F.xxhash64("number").alias("key")
    of_set = joined.join(smallest, "group_id").select("number", key, "first")
    return documents.select("*", key).join(of_set, ["number", "key"], "left").select("doc_id", "content", "n", "first")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles (size of its set) and component_id of every document.

    component_id is the smallest doc_id reachable through links, the document's own
    included. A null or empty text links with nothing. Repeated rows share their group.
    Rows without doc_id link like others, but give no group its id. Other columns
    are ignored; an empty table gives an empty result.
    """
    return _grouped(docs, threshold).select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest doc_id.

    Rows are told apart by doc_id and text together, so a doc_id may be null or recur. Of
    rows equal in both, any one stays. Documents without words all stay.
    """
    spark = docs.sparkSession
    keys = ["content", "holder"]
    grouped = _grouped(docs, threshold).where("first IS NOT NULL")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("content") == F.col("first.content"))
    rows = grouped.select("content", _holder(F.col("doc_id"), F.col("content")).alias("holder"), stays.alias("stays"))
    path = f"{fresh_folder(spark, 'repeated-documents')}/rows"
    rows.groupBy(*keys, "stays").count().where("NOT stays OR count > 1").write.parquet(path)
    marked = spark.read.schema("content long, holder long, stays boolean, count long").parquet(path)

    # the documents travel as one column, so theirs may have any name
    content = F.xxhash64(F.col("text").cast("string"))
    named = docs.select(F.struct(*docs.columns).alias("document"), content.alias("content"), _holder(F.col("doc_id"), content).alias("holder"))
    kept = named.join(marked.select(*keys), keys, "left_anti")
    repeated = marked.where("stays").select(*keys)
    if not repeated.isEmpty():
        kept = kept.unionByName(named.join(repeated, keys, "left_semi").dropDuplicates(keys))
    return kept.select("document.*")
