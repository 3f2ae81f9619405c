"""Hourly and daily telemetry reports over the whole span.

All reports ignore rows whose local time falls outside the telemetry span
(clock skew).  Where exact repeated rows must count once, the rows are
first hash-partitioned on the report's group key and de-duplicated there:
the group key is part of every row, so the de-duplication and the
aggregation share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import SPAN_END, SPAN_START, RunConfig
from nodepulse.functions.scalars import nan_to_null
from nodepulse.functions.time import instant_of_local, ntz, to_local_time
from nodepulse.operators.sequences import consecutive_gaps, islands
from nodepulse.plans.snapshots import local_traffic
from nodepulse.schemas import CPU_MEASURES, ERROR_MEASURES, RESPONSE_MEASURES, TRAFFIC_MEASURES
from nodepulse.sources.tables import Tables


def in_span(df: DataFrame, ts: str = "sampled_at", start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Rows with ``start <= ts <= end`` (local wall clock)."""
    return df.where((F.col(ts) >= ntz(start)) & (F.col(ts) <= ntz(end)))


def dedupe_by_group(df: DataFrame, group: Sequence[Column | str]) -> DataFrame:
    """Drop exact repeated rows, partitioned on the later group key so both share a shuffle."""
    return df.repartition(*group).dropDuplicates()


def hour_of(ts: str = "sampled_at") -> Column:
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def _skip_bad(c: str) -> Column:
    return nan_to_null(F.col(c))


def _traffic(t: Tables, cfg: RunConfig) -> DataFrame:
    """In-span traffic rows in local time; the span also bounds the raw UTC column so it is pushed down."""
    lo, hi = instant_of_local(SPAN_START, cfg.local_offset), instant_of_local(SPAN_END, cfg.local_offset)
    raw = t.traffic_samples.where((F.col("sampled_at_utc") >= lo) & (F.col("sampled_at_utc") <= hi))
    local = raw.withColumn("sampled_at", to_local_time(F.col("sampled_at_utc"), cfg.local_offset)).drop("sampled_at_utc")
    return in_span(local)


# --------------------------------------------------------------------------- traffic and errors


def interface_traffic_hourly(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = _traffic(t, cfg).withColumn("hour", hour_of())
    rows = dedupe_by_group(rows, ["interface_id", "hour"])
    return rows.groupBy("interface_id", "hour").agg(
        F.sum(_skip_bad("in_total_bytes")).alias("in_bytes"),
        F.sum(_skip_bad("out_total_bytes")).alias("out_bytes"),
        F.sum(_skip_bad("in_total_pkts")).alias("in_pkts"),
        F.sum(_skip_bad("out_total_pkts")).alias("out_pkts"),
        F.max(_skip_bad("in_max_bps")).alias("peak_in_bps"),
        F.max(_skip_bad("out_max_bps")).alias("peak_out_bps"),
        F.count(F.lit(1)).alias("samples"),
    )


def _row_bytes() -> Column:
    zero = F.lit(0.0)
    return F.coalesce(_skip_bad("in_total_bytes"), zero) + F.coalesce(_skip_bad("out_total_bytes"), zero)


def top_talker_interfaces(t: Tables, cfg: RunConfig, n: int = 10) -> DataFrame:
    """Per local day, the ``n`` interfaces with the most bytes (ties by smaller interface id)."""
    rows = _traffic(t, cfg).withColumn("day", F.to_date("sampled_at"))
    rows = dedupe_by_group(rows, ["day", "interface_id"])
    per = rows.groupBy("day", "interface_id").agg(F.sum(_row_bytes()).alias("bytes"))
    w = Window.partitionBy("day").orderBy(F.col("bytes").desc(), F.col("interface_id"))
    ranked = per.withColumn("talker_rank", F.row_number().over(w)).where(F.col("talker_rank") <= n)
    return ranked.select("day", F.col("talker_rank").cast("int"), "interface_id", "bytes")


def interface_errors_hourly(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = in_span(t.error_samples).withColumn("hour", hour_of())
    rows = dedupe_by_group(rows, ["interface_id", "hour"])
    return rows.groupBy("interface_id", "hour").agg(
        *[F.sum(_skip_bad(c)).alias(c) for c in ERROR_MEASURES], F.count(F.lit(1)).alias("samples")
    )


def interface_utilization_peaks(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per catalogued interface with a positive speed and local hour: peak rate over speed."""
    speeds = t.iface_catalog.where(F.col("speed_bps") > 0).select("interface_id", "speed_bps")
    rows = _traffic(t, cfg).select("interface_id", "sampled_at", "in_max_bps", "out_max_bps").join(speeds, "interface_id")
    util = F.greatest(_skip_bad("in_max_bps"), _skip_bad("out_max_bps")) / F.col("speed_bps")
    return rows.groupBy("interface_id", hour_of().alias("hour")).agg(F.max(util).alias("peak_utilization"))


# --------------------------------------------------------------------------- nodes


def _share(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def tenant_health_hourly(t: Tables, cfg: RunConfig) -> DataFrame:
    props = t.node_props.select("node_id", "tenant")
    rows = in_span(t.response_samples).join(props, "node_id", "left")
    loss = _skip_bad("percent_loss")
    return rows.groupBy("tenant", hour_of().alias("hour")).agg(
        F.count_distinct("node_id").alias("nodes"),
        F.avg(_skip_bad("avg_response_time")).alias("avg_response_time"),
        _share(F.count_if(loss == 100), F.count(loss)).alias("full_loss_share"),
    )


def node_availability_daily(t: Tables, cfg: RunConfig) -> DataFrame:
    rows = in_span(t.response_samples)
    loss = _skip_bad("percent_loss")
    return rows.groupBy("node_id", F.to_date("sampled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(_skip_bad("availability")).alias("avg_availability"),
        _share(F.count_if(loss == 100), F.count(loss)).alias("full_loss_share"),
    )


def node_outage_intervals(t: Tables, cfg: RunConfig) -> DataFrame:
    """Maximal runs of consecutive response times at 100% loss per node."""
    rows = in_span(t.response_samples).dropDuplicates()
    full = F.coalesce(_skip_bad("percent_loss") == 100, F.lit(False))
    per_time = rows.groupBy("node_id", "sampled_at").agg(F.bool_and(full).alias("full"))
    runs = islands(per_time, ["node_id"], "sampled_at", F.col("full"))
    return runs.select(
        "node_id", F.col("first_ts").alias("started_at"), F.col("last_ts").alias("ended_at"), F.col("rows").alias("polls")
    )


def node_reporting_gaps(t: Tables, cfg: RunConfig) -> DataFrame:
    """Silences longer than the look-back between consecutive response times per node."""
    gaps = consecutive_gaps(in_span(t.response_samples), ["node_id"], "sampled_at", cfg.lookback_seconds)
    catalog = t.node_catalog.select("node_id").distinct().withColumn("in_catalog", F.lit(True))
    return gaps.join(catalog, "node_id", "left").select(
        "node_id", "gap_start", "gap_end", "gap_seconds", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def memory_pressure_nodes(t: Tables, cfg: RunConfig, threshold: float = 90.0, min_polls: int = 3) -> DataFrame:
    """Episodes of at least ``min_polls`` consecutive CPU times with memory use at or above ``threshold``."""
    rows = in_span(t.cpu_samples).dropDuplicates()
    per_time = rows.groupBy("node_id", "sampled_at").agg(F.max(_skip_bad("percent_memory_used")).alias("value"))
    high = F.coalesce(F.col("value") >= F.lit(threshold), F.lit(False))
    runs = islands(per_time, ["node_id"], "sampled_at", high, aggregates={"peak": ("max", F.col("value"))})
    return runs.where(F.col("rows") >= min_polls).select(
        "node_id",
        F.col("first_ts").alias("started_at"),
        F.col("last_ts").alias("ended_at"),
        F.col("rows").alias("polls"),
        "peak",
    )


def response_time_outliers(t: Tables, cfg: RunConfig, sigmas: float = 3.0) -> DataFrame:
    """Response rows above their node's mean plus ``sigmas`` population standard deviations."""
    rows = in_span(t.response_samples).dropDuplicates()
    rows = rows.select("node_id", "sampled_at", _skip_bad("avg_response_time").alias("avg_response_time")).where(
        F.col("avg_response_time").isNotNull()
    )
    stats = rows.groupBy("node_id").agg(
        F.avg("avg_response_time").alias("_m"), F.stddev_pop("avg_response_time").alias("_s")
    )
    scored = rows.join(stats, "node_id").where(
        (F.col("_s") > 0) & (F.col("avg_response_time") > F.col("_m") + F.lit(sigmas) * F.col("_s"))
    )
    return scored.select(
        "node_id", "sampled_at", "avg_response_time", ((F.col("avg_response_time") - F.col("_m")) / F.col("_s")).alias("z")
    )


# --------------------------------------------------------------------------- data quality

_FEEDS = {
    "response": ("response_samples", ["node_id"], (*RESPONSE_MEASURES, "weight")),
    "cpu": ("cpu_samples", ["node_id"], (*CPU_MEASURES, "weight")),
    "traffic": ("traffic_samples", ["node_id", "interface_id"], (*TRAFFIC_MEASURES, "weight")),
    "errors": ("error_samples", ["node_id", "interface_id"], (*ERROR_MEASURES, "weight")),
}


def _quality(feed: str, df: DataFrame, entity: list[str], measures, known: DataFrame, known_key: str) -> DataFrame:
    """Quality counters of one feed in one chain of aggregations over a single scan.

    1. group on every column: the distinct rows with their multiplicity;
    2. group those by entity and time: rows, distinct rows and weighted cell
       counts per key;
    3. mark keys whose entity is not catalogued, then sum everything.
    Each step shuffles only the (partially aggregated) output of the previous one.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    ts = F.col("sampled_at")
    off = (ts < ntz(SPAN_START)) | (ts > ntz(SPAN_END))
    per_key = per_row.groupBy(*entity, "sampled_at").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        sum(F.sum(F.when(F.col(m).isNull(), n).otherwise(0)) for m in measures).alias("null_cells"),
        sum(F.sum(F.when(F.isnan(F.col(m)), n).otherwise(0)) for m in measures).alias("nan_cells"),
        F.sum(F.when(off, n).otherwise(0)).alias("off_span"),
    )
    catalogued = known.select(known_key).distinct().withColumn("_known", F.lit(True))
    marked = per_key.join(catalogued, known_key, "left")
    totals = marked.agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("null_cells").alias("null_cells"),
        F.sum("nan_cells").alias("nan_cells"),
        F.sum("off_span").alias("off_span"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("rows"))), F.lit(0)).alias("unknown_entity"),
    )
    return totals.select(
        F.lit(feed).alias("feed"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        (F.col("distinct_rows") - F.col("distinct_keys")).alias("tied"),
        "null_cells",
        "nan_cells",
        "off_span",
        "unknown_entity",
    )


def sample_quality_report(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per feed: rows, repeats, ties, NULL and NaN cells, off-span times and unknown entities."""
    out = None
    for feed, (table, entity, measures) in _FEEDS.items():
        df = local_traffic(t, cfg) if table == "traffic_samples" else getattr(t, table)
        if feed in ("traffic", "errors"):
            known, key = t.iface_catalog, "interface_id"
        else:
            known, key = t.node_catalog, "node_id"
        part = _quality(feed, df, entity, measures, known, key)
        out = part if out is None else out.unionByName(part)
    return out.select(*[F.col(c).cast("long").alias(c) if c != "feed" else F.col(c) for c in out.columns])
