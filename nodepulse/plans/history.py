"""History rebuilds: backfills over a tick schedule, status replay, retention sweep."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import INTERFACE_TICKS, NODE_HEALTH_TICKS, RunConfig
from nodepulse.functions.time import ntz, parse_local
from nodepulse.plans.snapshots import interface_traffic_snapshot, node_health_snapshot
from nodepulse.plans.status import new_statuses_by_run, purge_expired
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables

NODE_HEALTH_SCHEDULE = TickSpec(*NODE_HEALTH_TICKS)
INTERFACE_SCHEDULE = TickSpec(*INTERFACE_TICKS)


def backfill_node_health(t: Tables, cfg: RunConfig, ticks: TickSpec = NODE_HEALTH_SCHEDULE) -> DataFrame:
    """Node health as if the job had run at every tick; ``ingested_at`` names the run."""
    return node_health_snapshot(t, cfg, ticks)


def backfill_interface_traffic(t: Tables, cfg: RunConfig, ticks: TickSpec = INTERFACE_SCHEDULE) -> DataFrame:
    return interface_traffic_snapshot(t, cfg, ticks)


def retained_ticks(schedule: TickSpec, as_of: str, ttl_seconds: int) -> TickSpec:
    """The ticks of ``schedule`` with ``as_of - ttl <= tick <= as_of``."""
    first, step = parse_local(schedule.first), schedule.step_seconds
    cutoff = parse_local(as_of) - _dt.timedelta(seconds=ttl_seconds)
    k = max(0, -(-int((cutoff - first).total_seconds()) // step))
    start = first + _dt.timedelta(seconds=k * step)
    return TickSpec(start.strftime("%Y-%m-%d %H:%M:%S"), as_of, step)


# --------------------------------------------------------------------------- status replay


def replay_status_changes(t: Tables, cfg: RunConfig, ticks: TickSpec = NODE_HEALTH_SCHEDULE) -> DataFrame:
    """Status changes emitted by running the status job at every tick in order."""
    return replay_status(node_health_snapshot(t, cfg, ticks), t.status_log, ticks, cfg.ttl_seconds)


def replay_status(snapshots: DataFrame, log: DataFrame, ticks: TickSpec, ttl_seconds: int) -> DataFrame:
    """The same over the node health rows of all ticks, as computed or as stored.

    Each run sees the log left by the previous one, yet little has to be followed in
    order.  After a run with a single status the log ends with that status, so the next
    run logs a row if it finds another one, or if the last row has expired.  Windows
    find these changes and cut a node's runs there; equal runs between them become one
    stretch, whose repeated rows are computed from its length.
    """
    batch = new_statuses_by_run(snapshots)
    untimed = log.where(F.col("changed_at").isNull()).groupBy("node_id").agg(F.coalesce(F.max("status"), F.lit(0)).alias("_last"))
    # A row without a time never expires and always counts as the newest.
    pinned = batch.join(untimed, "node_id").where(F.col("status") != F.col("_last"))
    rest = _replay_stretches(_stretches(batch.join(untimed, "node_id", "left_anti"), log, ticks), ticks, ttl_seconds)
    return pinned.select("node_id", "status", F.col("ingested_at").alias("changed_at")).unionByName(rest)


def _stretches(batch: DataFrame, log: DataFrame, ticks: TickSpec) -> DataFrame:
    """Per node and part, in order, the stretches of equal runs: ``node_id, stretches``.

    Runs are numbered along the schedule, and times are microseconds after its first run.
    A stretch has its first and last run, its statuses, the status logged at the very time
    of its first run, and, where a part starts, the newest log row that its first run sees.
    """
    step = ticks.step_seconds * 1_000_000

    def since_first(c: str):
        return F.unix_micros(F.col(c).cast("timestamp")) - F.unix_micros(ntz(ticks.first).cast("timestamp"))

    runs = batch.groupBy("node_id", F.floor(since_first("ingested_at") / step).alias("run")).agg(
        F.sort_array(F.collect_set("status")).alias("statuses")
    )
    row = F.struct(since_first("changed_at").alias("at"), F.col("status").alias("status"))
    first_seen = F.greatest(F.ceil(since_first("changed_at") / step), F.lit(0))
    logged = log.where(F.col("changed_at").isNotNull()).groupBy("node_id", first_seen.alias("run")).agg(F.max(row).alias("row"))

    order = Window.partitionBy("node_id").orderBy("run", F.col("statuses").isNotNull())
    # Equal runs compress so well that Spark would merge far too many nodes into one task.
    tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = runs.unionByName(logged, allowMissingColumns=True).repartition(tasks, "node_id")
    events = events.withColumn("row", F.last("row", ignorenulls=True).over(order))
    runs = events.where(F.col("statuses").isNotNull())
    order = Window.partitionBy("node_id").orderBy("run")
    single, top = F.size("statuses") == 1, F.element_at("statuses", -1)
    same_time = F.when(F.col("row.at") == F.col("run") * step, F.coalesce("row.status", F.lit(0)))
    # What the log ends with after a run, where that doesn't depend on earlier runs.
    runs = runs.withColumns({"same_time": same_time, "left": F.when(single | same_time.isNotNull(), F.greatest(top, same_time))})
    runs = runs.withColumns({f"last_{c}": F.lag(c).over(order) for c in ("run", "statuses", "left")})
    newer_row = F.col("last_run").isNull() | (F.col("row.at") > F.col("last_run") * step)
    other = single & (top != F.col("last_left"))
    seen = F.when(newer_row, F.struct(F.col("row.at").alias("at"), F.coalesce("row.status", F.lit(0)).alias("status"))).when(
        other, F.struct((F.col("run") * step).cast("long").alias("at"), F.col("last_left").alias("status"))
    )
    goes_on = (F.col("statuses") == F.col("last_statuses")) & (top == F.col("last_left")) & single & (F.col("run") == F.col("last_run") + 1)
    runs = runs.withColumn("seen", seen).withColumn("starts", F.col("seen").isNotNull() | ~F.coalesce(goes_on, F.lit(False)))
    runs = runs.withColumns(
        {"part": F.count("seen").over(order), "stretch": F.count_if("starts").over(order)}
    )
    stretches = runs.groupBy("node_id", "part", "stretch").agg(
        F.min("run").alias("first"), F.max("run").alias("last"), F.min("statuses").alias("statuses"),
        F.min_by("same_time", "run").alias("same_time"), F.min_by("seen", "run").alias("seen"),
    )
    fields = F.struct("first", "last", "statuses", "same_time", "seen")
    return stretches.groupBy("node_id", "part").agg(F.sort_array(F.collect_list(fields)).alias("stretches"))


def _replay_stretches(parts: DataFrame, ticks: TickSpec, ttl_seconds: int) -> DataFrame:
    """The rows that the runs of each part log, given the newest log row at its start."""
    step, ttl = ticks.step_seconds * 1_000_000, ttl_seconds * 1_000_000
    log_type = "array<struct<run:bigint,status:bigint>>"

    def expired_at(at):
        """First run that no longer sees a row: the run before it removed the row.  The first run sees all."""
        return F.when(at.isNull(), F.lit(0)).otherwise(F.greatest(F.floor((at + ttl) / step) + 2, F.lit(1)))

    def follow(state, stretch):
        at = F.when(stretch.seen.isNotNull(), stretch.seen.at).otherwise(state.at)
        status = F.when(stretch.seen.isNotNull(), stretch.seen.status).otherwise(state.status)
        gone = stretch["first"] >= expired_at(at)
        new = F.filter(stretch.statuses, lambda s: gone | (s != status))
        at = F.when(F.size(new) > 0, stretch["first"] * step).otherwise(at)
        status = F.when(F.size(new) > 0, F.greatest(F.array_max(new), stretch.same_time)).otherwise(status)
        again = F.greatest(expired_at(at), stretch["first"] + 1)
        every = F.lit(ttl_seconds // ticks.step_seconds + 2).cast("long")
        repeats = F.when(again <= stretch.last, F.sequence(again, stretch.last, every)).otherwise(F.array().cast("array<bigint>"))
        rows = F.concat(
            F.transform(new, lambda s: F.struct(stretch["first"].alias("run"), s.alias("status"))),
            F.transform(repeats, lambda run: F.struct(run.alias("run"), stretch.statuses[0].alias("status"))),
        )
        return F.struct(
            F.coalesce(F.try_element_at(repeats, F.lit(-1)) * step, at).cast("long").alias("at"),
            status.cast("long").alias("status"),
            F.concat(state.rows, rows).cast(log_type).alias("rows"),
        )

    nothing = F.lit(None).cast("long")
    start = F.struct(nothing.alias("at"), nothing.alias("status"), F.array().cast(log_type).alias("rows"))
    logged = parts.select("node_id", F.explode(F.aggregate("stretches", start, follow)["rows"]).alias("logged"))
    return logged.select("node_id", "logged.status", ticks.tick_at(F.col("logged.run")).alias("changed_at"))


def final_status_log(t: Tables, cfg: RunConfig, emitted: DataFrame, ticks: TickSpec = NODE_HEALTH_SCHEDULE) -> DataFrame:
    """The log after the replay: original and emitted rows minus those purged by the last tick."""
    return purge_expired(t.status_log.unionByName(emitted), "changed_at", cfg.ttl_seconds, ticks.last_tick)


def flapping_nodes(t: Tables, cfg: RunConfig, min_changes: int = 6) -> DataFrame:
    """Nodes with at least ``min_changes`` replayed status changes in a local day."""
    emitted = replay_status_changes(t, cfg)
    per_day = emitted.groupBy("node_id", F.to_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("status") == 0).alias("downs")
    )
    return per_day.where(F.col("changes") >= min_changes)
