"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result lazily.

Tables are read from ``<folder>/<name>.parquet``. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstay.llm import byte_bpe, language, near_duplicates, neighbours, packing, phrases, quality_model, quality_rules, secrets, token_counts, top_scores, toxicity
from shopstay.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the rules of its language and source keep it."""
    return quality_rules.filter_by_rules(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_model.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Check sums of each document's byte-level tokens and of the text they decode to."""
    return byte_bpe.token_digests(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return language.language_predictions(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens found in each document, by place."""
    return secrets.scan(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def vector_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest whole-number scores of every twentieth vector, exactly."""
    return top_scores.top_scores(read_table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))
