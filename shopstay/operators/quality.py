"""Integrity checks as jobs that return the offending rows.

The session catalog does not enforce primary or foreign keys, so these checks
run after a load. Each one aggregates before it compares: keys are counted per
value, and child references are counted per value before the anti-join against
the parent keys, so a value carried by a third of the rows is one row by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or shared by two or more rows, with their row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "rows",
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-null references of ``child.fk`` with no ``parent.pk``, with the child rows carrying each."""
    refs = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return refs.join(keys, fk, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(fk).cast("bigint").alias("fk_value"), "rows"
    )


def diff_results(a: DataFrame, b: DataFrame, names: Sequence[str] = ("a", "b")) -> DataFrame:
    """Rows present more often in one result than in the other, tagged with the side in excess.

    Each row counts once for ``a`` and minus once for ``b``; a row whose counts do not
    cancel is returned as often as one side has it more. No row means the two agree.
    """
    signed = a.withColumn("_n", F.lit(1)).unionByName(b.select(*a.columns).withColumn("_n", F.lit(-1)))
    excess = signed.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, names[0]).otherwise(names[1]).alias("side")
    return excess.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))).select(side, *a.columns)
