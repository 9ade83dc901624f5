"""Attaching whole-table totals and group means to rows without a driver round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Append the columns of a one-row ``total`` frame to every row of ``df``.

    ``total`` must be a global aggregate (exactly one row). Each of its columns is
    attached as an uncorrelated scalar subquery: computed once, then used as a
    constant, so there is neither a join nor a driver round trip.
    """
    out = df
    for name in total.columns:
        out = out.withColumn(name, total.select(name).scalar())
    return out


def above_group_mean(df: DataFrame, group: str, value: str, mean_of: DataFrame | None = None) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of their ``group``.

    The mean is taken over ``mean_of`` (default ``df``), nulls ignored; a null group
    never matches. The comparison is exact: ``value * n > sum`` rather than against a
    rounded mean. Sums and counts are aggregated per group and joined back, so no
    group is gathered in one task.
    """
    base = mean_of if mean_of is not None else df
    stats = (
        base.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.sum(value).alias("__group_sum"), F.count(value).alias("__group_n"))
    )
    return (
        df.join(stats, group)
        .where(F.col(value) * F.col("__group_n") > F.col("__group_sum"))
        .drop("__group_sum", "__group_n")
    )


def fill_days(df: DataFrame, calendar: DataFrame, day: str, fills: dict[str, object]) -> DataFrame:
    """Every day of ``calendar`` (a one-column frame of dates) with ``df``'s values for it.

    Days missing from ``df`` get ``fills`` (column -> value); other columns stay null.
    """
    days = calendar.select(F.col(calendar.columns[0]).alias(day))
    out = days.join(df, day, "left")
    for name, fill in fills.items():
        value = fill if isinstance(fill, Column) else F.lit(fill)
        out = out.withColumn(name, F.coalesce(F.col(name), value).cast(df.schema[name].dataType))
    return out
