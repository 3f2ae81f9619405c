"""Joins: tenant scoping, newest row per key, time-band pairing, anti-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scope_to_tenant(samples: DataFrame, properties: DataFrame, tenant: str) -> DataFrame:
    """Samples of nodes whose property row names ``tenant`` exactly.

    A semi-join: a repeated property row can never multiply samples.
    """
    nodes = properties.where(F.col("tenant") == F.lit(tenant)).select("node_id")
    return samples.join(nodes, "node_id", "left_semi")


def interface_catalog(interfaces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Catalogued interfaces whose owner node is in the node catalog."""
    return interfaces.join(nodes.select("node_id"), "node_id", "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row at the newest ``ts`` of its key; ties and repeats are all kept.

    Written as ``rank() == 1`` so Spark plans a partial window group limit
    before the shuffle: each map task forwards only its own newest rows per
    key, which keeps a hot key from flooding one reducer.
    """
    clean = df.where(F.col(ts).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return clean.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    before_seconds: int,
    after_seconds: int,
    how: str = "inner",
    extra: Column | None = None,
    left_group: Sequence[str] = (),
) -> DataFrame:
    """Interval join: equal keys and ``left_ts - before <= right_ts <= left_ts + after``.

    Every match is emitted (this is not an as-of join).  The time axis is cut
    into buckets at least as wide as the band; each right row lands in one
    bucket and each left row probes the (at most two) buckets its band
    touches, so the equi-join runs on ``keys + bucket`` and a busy key is
    split across many join groups instead of being compared all-pairs.

    ``extra`` is a further join condition.  ``how="left"`` also keeps each
    left row without any match once, with the right columns NULL; it is one
    left join plus a window over the rows sharing ``keys``, ``left_ts`` and
    ``left_group`` (the columns ``extra`` reads from the left), which all
    have the same matches.  Right column names must not clash with left ones.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    width = max(before_seconds + after_seconds, 1) * 1_000_000
    lo = F.floor((_micros(F.col(left_ts)) - F.lit(before_seconds * 1_000_000)) / F.lit(width))
    hi = F.floor((_micros(F.col(left_ts)) + F.lit(after_seconds * 1_000_000)) / F.lit(width))
    probes = left.withColumn("_first_bucket", lo).withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    rkeys = [f"_r_{k}" for k in keys]
    targets = (
        right.withColumnsRenamed(dict(zip(keys, rkeys)))
        .withColumn("_r_bucket", F.floor(_micros(F.col(right_ts)) / F.lit(width)))
        .withColumn("_matched", F.lit(True))
    )
    lt, rt = F.col(left_ts), F.col(right_ts)
    band = (rt >= lt - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(before_seconds))) & (
        rt <= lt + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(after_seconds))
    )
    cond = (probes["_bucket"] == targets["_r_bucket"]) & band
    for k, r in zip(keys, rkeys):
        cond = cond & (probes[k] == targets[r])
    if extra is not None:
        cond = cond & extra
    joined = probes.join(targets, cond, how)
    if how == "left":
        same_matches = Window.partitionBy(*keys, left_ts, *left_group)
        joined = joined.withColumn("_any", F.max(F.col("_matched").isNotNull().cast("int")).over(same_matches))
        keep = F.col("_matched").isNotNull() | ((F.col("_any") == 0) & (F.col("_bucket") == F.col("_first_bucket")))
        joined = joined.where(keep).drop("_any")
    return joined.drop("_bucket", "_first_bucket", "_r_bucket", "_matched", *rkeys)


def missing_entities(catalog: DataFrame, observed: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Catalog rows whose key is absent from ``observed`` (NULLs on the right are harmless)."""
    keys = [key] if isinstance(key, str) else list(key)
    return catalog.join(observed.select(*keys), keys, "left_anti")


def attach_previous_state(batch: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """Left equi-join of new values to the last known state per key."""
    return batch.join(state, key, "left")


def flag_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str, mark: str = "SI") -> DataFrame:
    """Left join marking matched rows with ``mark``; duplicate right keys multiply rows."""
    marked = right.select(F.col(right_key), F.lit(mark).alias(flag))
    return left.join(marked, F.col(left_key) == F.col(right_key), "left")
