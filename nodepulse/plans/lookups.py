"""Point-in-time lookups over the whole history: latest rows, last seen, silence, pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.time import ntz, shift_time
from nodepulse.operators.filters import filter_lookback
from nodepulse.operators.joins import band_join, interface_catalog, latest_per_key, missing_entities
from nodepulse.plans.snapshots import local_traffic
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables


def latest_response_per_node(t: Tables, cfg: RunConfig) -> DataFrame:
    """Every response row at its node's newest time at or before ``as_of`` (ties kept, NaN kept)."""
    rows = t.response_samples.where(F.col("sampled_at") <= ntz(cfg.as_of))
    return latest_per_key(rows, ["node_id"], "sampled_at")


def node_last_seen(t: Tables, cfg: RunConfig) -> DataFrame:
    """Newest sample time per node in each telemetry feed, up to ``as_of`` (local time).

    The four feeds are projected to one shape and unioned, so a single
    aggregation (partially combined before its one shuffle) does all four.
    """
    upper = ntz(cfg.as_of)
    feeds = {
        "last_response": t.response_samples.select("node_id", "sampled_at"),
        "last_cpu": t.cpu_samples.select("node_id", "sampled_at"),
        "last_traffic": local_traffic(t, cfg).select("node_id", "sampled_at"),
        "last_error": t.error_samples.select("node_id", "sampled_at"),
    }
    parts = []
    for name, df in feeds.items():
        df = df.where(F.col("sampled_at") <= upper)
        parts.append(
            df.select("node_id", *[(F.col("sampled_at") if n == name else F.lit(None).cast("timestamp_ntz")).alias(n) for n in feeds])
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("node_id").agg(*[F.max(n).alias(n) for n in feeds])


def response_cpu_band_join(t: Tables, cfg: RunConfig) -> DataFrame:
    """All (response, CPU) pairs of a node within the band, over the whole history."""
    resp = t.response_samples.select("node_id", "sampled_at", "avg_response_time", "availability")
    cpu = t.cpu_samples.select("node_id", F.col("sampled_at").alias("cpu_sampled_at"), "avg_load", "percent_memory_used")
    pairs = band_join(resp, cpu, ["node_id"], "sampled_at", "cpu_sampled_at", cfg.band_before_seconds, cfg.band_after_seconds)
    return pairs.select("node_id", "sampled_at", "cpu_sampled_at", "avg_response_time", "availability", "avg_load", "percent_memory_used")


def silent_nodes(t: Tables, cfg: RunConfig) -> DataFrame:
    """Catalogued nodes with no response sample in the look-back, with their last time before ``as_of``."""
    recent = filter_lookback(t.response_samples, "sampled_at", cfg.lookback_seconds, cfg.as_of)
    silent = missing_entities(t.node_catalog.select("node_id").distinct(), recent, "node_id")
    last = (
        t.response_samples.where(F.col("sampled_at") <= ntz(cfg.as_of))
        .groupBy("node_id")
        .agg(F.max("sampled_at").alias("last_sampled_at"))
    )
    return silent.join(last, "node_id", "left").select("node_id", "last_sampled_at")


def silent_interfaces(t: Tables, cfg: RunConfig) -> DataFrame:
    """Catalogued interfaces of catalogued nodes with no traffic sample in the look-back."""
    lower = shift_time(ntz(cfg.as_of), -cfg.lookback_seconds)
    recent = local_traffic(t, cfg, TickSpec.single(cfg.as_of)).where((F.col("sampled_at") > lower) & (F.col("sampled_at") <= ntz(cfg.as_of)))
    cat = interface_catalog(t.iface_catalog, t.node_catalog).select("interface_id", "node_id")
    return missing_entities(cat, recent, "interface_id")
