"""Snapshot jobs: the latest recent sample per node or interface, gap-filled.

Each function computes the rows for every tick of a :class:`TickSpec` in one
plan; a normal run is a single tick (``TickSpec.single(cfg.as_of)``).  Rows
of a run carry ``ingested_at`` = its tick.

Plan shape (per feed): Parquet scan with the look-back bounds pushed down ->
tenant semi-join (broadcast when the property table is small, else a shuffle)
-> explode into visible ticks -> ``rank() = 1`` per ``(tick, entity)`` with a
partial group limit before the shuffle -> (node health only) bucketed band
join with CPU -> union with default rows from an anti-join of the
``catalog x ticks`` grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import nan_to_null, truncate_to_long
from nodepulse.functions.time import instant_of_local, ntz, shift_time, to_local_time
from nodepulse.operators.filters import conform_columns
from nodepulse.operators.gapfill import gap_fill
from nodepulse.operators.joins import band_join, interface_catalog, latest_per_key, scope_to_tenant
from nodepulse.plans.ticks import TickSpec, entity_ticks, visible_ticks
from nodepulse.schemas import (
    CPU_COLUMNS,
    CPU_MEASURES,
    ERROR_COLUMNS,
    ERROR_MEASURES,
    NODE_HEALTH_COLUMNS,
    TRAFFIC_COLUMNS,
    TRAFFIC_MEASURES,
    as_struct,
)
from nodepulse.sources.tables import Tables

TICK = "ingested_at"
# So many ticks' share of the expected rows makes up one task.
TICKS_PER_TASK = 4
_TRUNCATED_CPU = ("min_load", "max_load", "avg_load", "total_memory")
_TRUNCATED_RESPONSE = ("min_response_time", "max_response_time", "avg_response_time", "percent_loss")


def _ticks(cfg: RunConfig, ticks: TickSpec | None) -> TickSpec:
    return ticks if ticks is not None else TickSpec.single(cfg.as_of)


def _grid(catalog: DataFrame, keys: list[str], ticks: TickSpec) -> DataFrame:
    """Every different catalog entity once per tick.

    Entities are few but have many ticks, so they are dealt to all tasks before that,
    and repeated ones are dropped while they are few.  The grid of many ticks is dealt
    to more tasks by its first key and the tick; samples joined on these follow it.
    """
    entities = catalog.select(*keys)
    if ticks.count == 1:
        return entity_ticks(entities.distinct(), ticks, TICK)
    tasks = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = entity_ticks(entities.repartition(tasks, *keys).distinct(), ticks, TICK)
    runs = ticks.count if ticks.only is None else len(ticks.only)
    return grid.repartition(max(tasks, runs // TICKS_PER_TASK), keys[0], TICK)


# --------------------------------------------------------------------------- node health


def latest_responses(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    """Counted response rows at the newest time per (tick, node), ties and repeats kept."""
    ticks = _ticks(cfg, ticks)
    resp = scope_to_tenant(t.response_samples, t.node_props, cfg.tenant)
    resp = visible_ticks(resp, "sampled_at", ticks, cfg.lookback_seconds, TICK)
    return latest_per_key(resp, [TICK, "node_id"], "sampled_at")


def _cpu_candidates(t: Tables, cfg: RunConfig, ticks: TickSpec) -> DataFrame:
    """CPU rows that can pair with a counted response of some tick (bounds pushed down)."""
    lower = shift_time(ntz(ticks.first), -(cfg.lookback_seconds + cfg.band_before_seconds))
    upper = ntz(ticks.last_tick)
    cpu = t.cpu_samples.where((F.col("sampled_at") > lower) & (F.col("sampled_at") <= upper))
    return cpu.select(
        "node_id",
        F.col("sampled_at").alias("cpu_sampled_at"),
        *[F.col(m) for m in CPU_MEASURES],
    )


def node_health_pairs(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None, keep_unpaired: bool = False) -> DataFrame:
    """Latest response rows paired with every CPU row within the band and not after the tick.

    With ``keep_unpaired``, a latest row without any such CPU row is kept
    once with NULL CPU columns (one left band join, no second pass).
    """
    ticks = _ticks(cfg, ticks)
    latest = latest_responses(t, cfg, ticks)
    cpu = _cpu_candidates(t, cfg, ticks)
    return band_join(
        latest, cpu, ["node_id"], "sampled_at", "cpu_sampled_at", cfg.band_before_seconds, cfg.band_after_seconds,
        how="left" if keep_unpaired else "inner",
        extra=F.col("cpu_sampled_at") <= F.col(TICK),
        left_group=[TICK],
    )


def _node_health_values(df: DataFrame) -> DataFrame:
    out = {c: truncate_to_long(F.col(c)) for c in (*_TRUNCATED_RESPONSE, *_TRUNCATED_CPU)}
    for c in ("availability", "min_memory_used", "max_memory_used", "avg_memory_used", "percent_memory_used", "weight"):
        out[c] = nan_to_null(F.col(c))
    return df.withColumns(out)


def _node_health_defaults() -> dict:
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    d = {"sampled_at": F.col(TICK), "cpu_sampled_at": F.col(TICK), "percent_loss": F.lit(100).cast("long")}
    for c in ("min_response_time", "max_response_time", "avg_response_time", *_TRUNCATED_CPU):
        d[c] = zero_l
    for c in ("availability", "min_memory_used", "max_memory_used", "avg_memory_used", "percent_memory_used", "weight"):
        d[c] = zero_d
    return d


def node_health_snapshot(
    t: Tables, cfg: RunConfig, ticks: TickSpec | None = None, keep_unpaired: bool = False
) -> DataFrame:
    """Per tenant node: latest response sample paired with nearby CPU samples, plus silent-node defaults.

    Unpaired response rows are dropped and their node is reported with a
    default row (loss 100, availability 0), unless ``keep_unpaired``, in which
    case they are kept once with NULL CPU columns.
    """
    ticks = _ticks(cfg, ticks)
    batch = _node_health_values(node_health_pairs(t, cfg, ticks, keep_unpaired))
    grid = _grid(t.node_catalog, ["node_id"], ticks)
    rows = gap_fill(batch, grid, ["node_id", TICK], _node_health_defaults())
    return conform_columns(rows, as_struct(NODE_HEALTH_COLUMNS))


# --------------------------------------------------------------------------- cpu


def latest_cpu(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    ticks = _ticks(cfg, ticks)
    cpu = scope_to_tenant(t.cpu_samples, t.node_props, cfg.tenant)
    cpu = visible_ticks(cpu, "sampled_at", ticks, cfg.lookback_seconds, TICK)
    return latest_per_key(cpu, [TICK, "node_id"], "sampled_at")


def cpu_snapshot(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    """Latest recent CPU and memory sample per tenant node, plus silent-node defaults."""
    ticks = _ticks(cfg, ticks)
    batch = latest_cpu(t, cfg, ticks)
    vals = {c: truncate_to_long(F.col(c)) for c in _TRUNCATED_CPU}
    vals.update({c: nan_to_null(F.col(c)) for c in CPU_MEASURES if c not in _TRUNCATED_CPU})
    vals["weight"] = nan_to_null(F.col("weight"))
    batch = batch.withColumns(vals)
    defaults = {"sampled_at": F.col(TICK), "weight": F.lit(0.0)}
    defaults.update({c: F.lit(0).cast("long") if c in _TRUNCATED_CPU else F.lit(0.0) for c in CPU_MEASURES})
    rows = gap_fill(batch, _grid(t.node_catalog, ["node_id"], ticks), ["node_id", TICK], defaults)
    return conform_columns(rows, as_struct(CPU_COLUMNS))


# --------------------------------------------------------------------------- interfaces


def local_traffic(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    """Traffic rows with ``sampled_at`` in local wall-clock time.

    When ``ticks`` is given, the UTC column is bounded first with literals so
    the look-back reaches the Parquet scan.
    """
    tr = t.traffic_samples
    if ticks is not None:
        lower = shift_time(instant_of_local(ticks.first, cfg.local_offset), -cfg.lookback_seconds)
        upper = instant_of_local(ticks.last_tick, cfg.local_offset)
        tr = tr.where((F.col("sampled_at_utc") > lower) & (F.col("sampled_at_utc") <= upper))
    return tr.withColumn("sampled_at", to_local_time(F.col("sampled_at_utc"), cfg.local_offset)).drop("sampled_at_utc")


def _latest_interface_rows(samples: DataFrame, t: Tables, cfg: RunConfig, ticks: TickSpec) -> DataFrame:
    rows = scope_to_tenant(samples, t.node_props, cfg.tenant)
    rows = visible_ticks(rows, "sampled_at", ticks, cfg.lookback_seconds, TICK)
    return latest_per_key(rows, [TICK, "node_id", "interface_id"], "sampled_at")


def _interface_grid(t: Tables, ticks: TickSpec) -> DataFrame:
    return _grid(interface_catalog(t.iface_catalog, t.node_catalog), ["interface_id", "node_id"], ticks)


def latest_traffic(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    ticks = _ticks(cfg, ticks)
    return _latest_interface_rows(local_traffic(t, cfg, ticks), t, cfg, ticks)


def interface_traffic_snapshot(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    """Latest recent traffic sample per tenant interface (local time), plus silent-interface defaults."""
    ticks = _ticks(cfg, ticks)
    batch = latest_traffic(t, cfg, ticks)
    batch = batch.withColumns({c: nan_to_null(F.col(c)) for c in (*TRAFFIC_MEASURES, "weight")})
    defaults = {"sampled_at": F.col(TICK), "weight": F.lit(0.0), **{c: F.lit(0.0) for c in TRAFFIC_MEASURES}}
    rows = gap_fill(batch, _interface_grid(t, ticks), ["interface_id", TICK], defaults, extra_keys=["node_id"])
    return conform_columns(rows, as_struct(TRAFFIC_COLUMNS))


def latest_errors(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    ticks = _ticks(cfg, ticks)
    return _latest_interface_rows(t.error_samples, t, cfg, ticks)


def interface_error_snapshot(t: Tables, cfg: RunConfig, ticks: TickSpec | None = None) -> DataFrame:
    """Latest recent error counters per tenant interface, plus silent-interface defaults."""
    ticks = _ticks(cfg, ticks)
    batch = latest_errors(t, cfg, ticks)
    batch = batch.withColumns({c: nan_to_null(F.col(c)) for c in (*ERROR_MEASURES, "weight")})
    defaults = {"sampled_at": F.col(TICK), "weight": F.lit(0.0), **{c: F.lit(0.0) for c in ERROR_MEASURES}}
    rows = gap_fill(batch, _interface_grid(t, ticks), ["interface_id", TICK], defaults, extra_keys=["node_id"])
    return conform_columns(rows, as_struct(ERROR_COLUMNS))


# --------------------------------------------------------------------------- counts


def feed_counts(t: Tables, cfg: RunConfig) -> DataFrame:
    """Rows each extraction yields at ``as_of`` before gap filling (traffic, response+CPU, CPU)."""
    spark = t.spark
    feeds = [
        ("traffic", latest_traffic(t, cfg)),
        ("response_cpu", node_health_pairs(t, cfg)),
        ("cpu", latest_cpu(t, cfg)),
    ]
    labels = spark.createDataFrame([(name,) for name, _ in feeds], "feed string")
    counted = None
    for name, df in feeds:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "rows")
        counted = c if counted is None else counted.unionByName(c)
    return labels.join(counted, "feed", "left").select("feed", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
