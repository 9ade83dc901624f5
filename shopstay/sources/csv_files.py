"""Typed CSV file scans and typed table creation.

``read_csv`` reads delimited files under a declared schema: the header line is
skipped, columns bind by position, and a value that does not parse as its column's
type becomes null while the row is kept. ``create_tables`` declares the
tables in the session catalog as Parquet tables, idempotently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstay.sources.tables import NORMALIZED_DDL, TABLE_DDL


def schema_of(table: str) -> T.StructType:
    return T.StructType.fromDDL((TABLE_DDL | NORMALIZED_DDL)[table])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read CSV files under ``schema``: header skipped, bound by position, bad values null."""
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def create_tables(spark: SparkSession, location: str, prefix: str = "", tables=None) -> list[str]:
    """Declare each table as ``CREATE TABLE IF NOT EXISTS ... USING parquet`` under ``location``.

    ``tables`` defaults to the shop and hotel tables; those of the normalised schema can be
    named too. Running it again changes nothing. Returns the table names.
    """
    names = []
    for table in tables or TABLE_DDL:
        name = f"{prefix}{table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({(TABLE_DDL | NORMALIZED_DDL)[table]}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )
        names.append(name)
    return names


def fill_tables(spark: SparkSession, frames: dict[str, DataFrame], location: str, prefix: str = "") -> list[str]:
    """Store each frame as the whole content of its declared table, creating tables that do not exist.

    Every fill writes a new folder under ``location`` and points the tables there once all
    are written, so readers never see a part of a fill. Returns the table names.
    """
    fill = f"{location.rstrip('/')}/fill-{uuid.uuid4().hex}"
    for table, frame in frames.items():
        frame.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(table).fields]).write.parquet(f"{fill}/{table}")
    names = create_tables(spark, fill, prefix, list(frames))
    for table, name in zip(frames, names):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{fill}/{table}'")
        spark.catalog.refreshTable(name)
    return names
