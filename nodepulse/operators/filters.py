"""Projections, filters and null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from nodepulse.functions.scalars import blank_to_null as _blank
from nodepulse.functions.time import ntz, shift_time


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in its order and types; absent ones are NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def filter_tenant(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def filter_lookback(
    df: DataFrame, ts: str, lookback_seconds: int, as_of: str, inclusive: bool = False
) -> DataFrame:
    """Rows with ``as_of - lookback < ts <= as_of`` (``>=`` when inclusive).

    The bare column is compared with literals so the bounds reach the
    Parquet scan as pushed filters.
    """
    upper = ntz(as_of)
    lower = shift_time(upper, -lookback_seconds)
    c = F.col(ts)
    low = c >= lower if inclusive else c > lower
    return df.where(low & (c <= upper))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty or white-space-only strings become NULL in every string column."""
    return df.withColumns(
        {f.name: _blank(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )
