"""Aggregations and top-1-per-group forms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_seen(df: DataFrame, keys: Sequence[str], ts: str, alias: str | None = None) -> DataFrame:
    """Newest ``ts`` per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.max(ts).alias(alias or ts))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency per non-NULL value, largest first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column))
    )


def batch_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row of counters: ``total`` plus a ``count_if`` per named condition."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
    )


def current_state(log: DataFrame, keys: Sequence[str], ts: str, *tiebreak: Column) -> DataFrame:
    """Exactly one newest row per key; a NULL time counts as newest.

    ``row_number`` over ``ts DESC NULLS FIRST``; ties are broken by the given
    columns (any one tied row is a valid answer).
    """
    order = [F.col(ts).desc_nulls_first(), *tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
