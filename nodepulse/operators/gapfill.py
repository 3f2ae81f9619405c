"""Gap filling: a default row for every catalog entity that sent nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_rows(catalog: DataFrame, keys: Sequence[str], defaults: Mapping[str, Column]) -> DataFrame:
    """One placeholder row per catalog entity, with ``is_filled`` true."""
    return catalog.select(*keys, *[expr.alias(name) for name, expr in defaults.items()], F.lit(True).alias("is_filled"))


def gap_fill(
    batch: DataFrame,
    catalog: DataFrame,
    key: str | Sequence[str],
    defaults: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """The batch (``is_filled`` false) plus a default row per silent catalog entity.

    Silence is decided on ``key`` alone; ``extra_keys`` are catalog columns
    copied into default rows only (e.g. an interface's owner node), real rows
    keep their own values.  Sampled entities outside the catalog stay and
    NULLs in real rows stay NULL.  The catalog must hold each entity once.

    One full outer join of batch and catalog on the key does both halves, so
    the batch plan is evaluated once.  ``defaults`` may refer to key columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hidden = {e: f"_catalog_{e}" for e in extra_keys}
    cat = catalog.select(*keys, *[F.col(e).alias(h) for e, h in hidden.items()])
    joined = batch.withColumn("_real", F.lit(True)).join(cat, keys, "full_outer")
    filled = F.col("_real").isNull()
    out: dict[str, Column] = {"is_filled": filled}
    for e, h in hidden.items():
        out[e] = F.when(filled, F.col(h)).otherwise(F.col(e))
    for name, expr in defaults.items():
        out[name] = F.when(filled, expr).otherwise(F.col(name))
    return joined.withColumns(out).drop("_real", *hidden.values())
