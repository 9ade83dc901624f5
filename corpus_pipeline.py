"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstay.llm import language, near_duplicates, packing, quality_model, secrets
from shopstay.sources.scratch import fresh_folder
from shopstay.sources.tables import read_table


#: Documents handed to Python at a time. Batches of Spark's default, 10,000, take tens of megabytes in Spark and again in Python.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``BATCH_ROWS`` for the stages to come; a smaller one stays."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no known language."""
    bound_batches(spark)
    return language.keep_identified(docs)


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality, as learned from the folder's labels."""
    bound_batches(spark)
    return quality_model.keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", classify_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    written = fresh_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
