"""Token counts, byte-level BPE and packing against the libraries themselves."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import pytest

from shopstay.llm import byte_bpe, packing, token_counts

LETTERS = "ab 's'll　 ▁ \n\t\r\x0bethingéß日\U0001f600 012.,---((  Á"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, very long, repeated, and random strings of awkward characters."""
    random.seed(4)
    rows = [None, "", "  ", " a", "aeinthr" * 3000, "x<|endoftext|>y</s>", "word " * 9000, "word " * 9000]
    return rows + ["".join(random.choice(LETTERS) for _ in range(random.randint(0, 80))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "1 AS length")


def test_counts_equal_sentencepiece(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()}
    expected = [len(ids) for ids in library.encode([t or "" for t in texts], num_threads=1)]
    assert got == {k: (len((t or "").encode()), n, n > 4096) for k, (t, n) in enumerate(zip(texts, expected))}


def test_long_runs_are_counted_in_good_time(spark):
    """Runs that merge one pair after the other would take hours if each merge passed over the whole run."""
    import sentencepiece

    random.seed(8)
    rows = [" " * 300_000, "=" * 100_001, " " * 70_003 + "a", "".join(random.choice("abei") for _ in range(60_000))]
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {k: len(library.encode(text)) for k, text in enumerate(rows)}


def test_byte_tokens_equal_tiktoken_and_decode_to_the_text(docs, texts):
    import tiktoken

    with open(byte_bpe.default_ranks(), "rb") as file:
        ranks = {token: k for k, token in enumerate(byte_bpe.read_ranks(file.read()))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {k: library.encode_ordinary(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded).collect()} == {k: (t or "").encode() for k, t in enumerate(texts)}
    digest = {r.doc_id: r.ids_sha256 for r in byte_bpe.token_digests(docs).collect()}
    assert digest == {k: hashlib.sha256(" ".join(map(str, v)).encode()).hexdigest() for k, v in ids.items()}


def test_packing_places_every_token_once(docs, texts):
    import numpy
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs.repartition(5)).collect()
    ids = [numpy.array([*part.ids, 1], dtype="<u4") for part in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sorted((r.doc_id, r.piece) for r in rows) == [(k, p) for k, own in enumerate(ids) for p in range(-(-len(own) // 4096))]
    used: dict[int, list] = {}
    for r in rows:
        assert r.start == 4096 * r.piece and r.length == min(4096, len(ids[r.doc_id]) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096


def test_packing_leaves_hardly_any_room(spark, large_dir):
    """With some hundred documents in each partition."""
    rows = packing.pack_documents(spark.read.parquet(f"{large_dir}/documents.parquet").repartition(20))
    total = rows.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert total[1] <= 1.01 * total[0] / 4096 + 1


def test_packing_holds_few_items_at_once_though_no_sequence_fills(spark, monkeypatch):
    """Texts of over half a sequence never share one, so that all sequences stay underfull."""
    monkeypatch.setattr(packing, "HELD_ITEMS", 40, raising=False)
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('word ', 2500) AS text").repartition(3)
    rows = packing.pack_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300)) and len({r.sequence_id for r in rows}) == 300
    of_task = collections.Counter(r.sequence_id >> 32 for r in rows)
    assert max(of_task.values()) <= 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for job in (token_counts.count_tokens, byte_bpe.token_digests, packing.pack_documents):
        assert job(none).count() == 0


def test_paths_come_from_the_environment():
    assert token_counts.default_model().startswith(os.environ["TOKENIZER_DIR"])
