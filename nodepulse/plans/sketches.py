"""Approximate reports built on mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use Spark's mergeable quantile summaries (``percentile_approx``).  Both are
aggregated partially on every map task and merged after the shuffle, so a
hot key costs no more than any other.  The sketch columns can be stored per
hour and re-merged over any longer range with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import nan_to_null
from nodepulse.plans.reports import _traffic, hour_of, in_span
from nodepulse.sources.tables import Tables

# log2 of the HLL register count: relative standard error about 0.8%, and
# exact counts while a sketch is still in its sparse (coupon list) mode.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _feed_times(t: Tables, cfg: RunConfig) -> DataFrame:
    feeds = [
        ("response", in_span(t.response_samples)),
        ("cpu", in_span(t.cpu_samples)),
        ("traffic", _traffic(t, cfg)),
        ("errors", in_span(t.error_samples)),
    ]
    out = None
    for name, df in feeds:
        part = df.select(F.lit(name).alias("feed"), "node_id", hour_of().alias("hour"))
        out = part if out is None else out.unionByName(part)
    return out


def reporting_node_sketches(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per feed and local hour, a HyperLogLog sketch of the reporting node ids (for storage)."""
    return _feed_times(t, cfg).groupBy("feed", "hour").agg(F.hll_sketch_agg("node_id", HLL_LG_K).alias("nodes_sketch"))


def approx_reporting_nodes_hourly(t: Tables, cfg: RunConfig) -> DataFrame:
    sketches = reporting_node_sketches(t, cfg)
    return sketches.select("feed", "hour", F.hll_sketch_estimate("nodes_sketch").alias("nodes"))


def approx_interfaces_per_node(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = t.traffic_samples.select("node_id", "interface_id")
    return rows.groupBy("node_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("interface_id", HLL_LG_K)).alias("interfaces"))


def approx_response_time_quantiles(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = in_span(t.response_samples).select(
        "node_id", F.to_date("sampled_at").alias("day"), nan_to_null(F.col("avg_response_time")).alias("v")
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", F.array(F.lit(0.5), F.lit(0.95)), QUANTILE_ACCURACY)
    agg = rows.groupBy("node_id", "day").agg(q.alias("_q"), F.count(F.lit(1)).alias("samples"))
    return agg.select("node_id", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "samples")


def interface_p95_bps_daily(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = _traffic(t, cfg).select(
        "interface_id",
        F.to_date("sampled_at").alias("day"),
        nan_to_null(F.col("in_avg_bps")).alias("i"),
        nan_to_null(F.col("out_avg_bps")).alias("o"),
    )
    agg = rows.groupBy("interface_id", "day").agg(
        F.percentile_approx("i", F.lit(0.95), QUANTILE_ACCURACY).alias("p95_in"),
        F.percentile_approx("o", F.lit(0.95), QUANTILE_ACCURACY).alias("p95_out"),
        F.count(F.lit(1)).alias("samples"),
        F.count("i").alias("_ni"),
        F.count("o").alias("_no"),
    )
    return agg.where((F.col("_ni") > 0) | (F.col("_no") > 0)).select("interface_id", "day", "p95_in", "p95_out", "samples")


def approx_heavy_interfaces(t: Tables, cfg: RunConfig, min_share: float = 0.01) -> DataFrame:
    """Interfaces carrying at least ``min_share`` of a local day's bytes.

    Per-(day, interface) sums are combined on the map side, so the scan is a
    single pass and the shuffle carries one partial sum per interface per
    task; the shares are then exact, well inside the allowed error.
    """
    zero = F.lit(0.0)
    bytes_ = F.coalesce(nan_to_null(F.col("in_total_bytes")), zero) + F.coalesce(nan_to_null(F.col("out_total_bytes")), zero)
    rows = _traffic(t, cfg).select("interface_id", F.to_date("sampled_at").alias("day"), bytes_.alias("b"))
    per = rows.groupBy("day", "interface_id").agg(F.sum("b").alias("b"))
    totals = per.groupBy("day").agg(F.sum("b").alias("total"))
    share = F.try_divide(F.col("b"), F.nullif(F.col("total"), zero))
    return per.join(totals, "day").select("day", "interface_id", share.alias("share_estimate")).where(
        F.col("share_estimate") >= F.lit(min_share)
    )
