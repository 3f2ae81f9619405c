"""Row-level changes expressed as joins: update by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def update_by_key(target: DataFrame, changes: DataFrame, key: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of every target row whose ``key`` has a change.

    The change with the highest ``order_by`` per key wins; NULL values are
    written (this is not a ``coalesce``); changes for absent keys are
    ignored; other rows and columns are untouched.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc())
    winners = (
        changes.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(key, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    )
    joined = target.join(winners, key, "left")
    hit = F.col("_hit").isNotNull()
    updated = joined.withColumns({c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns})
    return updated.select(*target.columns)
