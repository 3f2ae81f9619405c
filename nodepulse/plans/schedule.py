"""All polling and ticket jobs over a period, as if each had run at its own times."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.time import parse_local
from nodepulse.plans import history, tickets
from nodepulse.plans.pipelines import SNAPSHOTS, Warehouse, replay_status_job
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.stored import run_key
from nodepulse.sources.tables import Tables

# Seconds between the runs of each job.
INTERVALS = {"node_health": 240, "cpu": 300, "traffic": 300, "errors": 300, "tickets": 3600}


REPORT_COLUMNS = "job string, run_at timestamp_ntz, extracted long, filled long, history_rows long"


def run_times(start: str, end: str, step_seconds: int) -> TickSpec:
    """Whole multiples of the interval after midnight, later than ``start`` and up to ``end``."""
    begin = parse_local(start)
    midnight = begin.replace(hour=0, minute=0, second=0, microsecond=0)
    passed = int((begin - midnight).total_seconds()) // step_seconds + 1
    return TickSpec(str(midnight + _dt.timedelta(seconds=passed * step_seconds)), end, step_seconds)


def _keys(ticks: TickSpec) -> list[tuple[str, str]]:
    return [run_key(at) for at in ticks.times]


def run_period(t: Tables, cfg: RunConfig, wh: Warehouse, start: str, end: str) -> DataFrame:
    """Load the runs of all jobs in a period and report each: ``job, run_at, extracted, filled, history_rows``.

    One plan computes all runs of a job.  Their rows go to the job's fact table, a
    partition for each run, so a repeated period replaces its own rows.  Then the
    history holds the runs of the last 24 hours, and the status log what the runs
    of the node health job left.  ``history_rows`` counts the rows of the runs
    within 24 hours before each run.
    """
    times = {name: run_times(start, end, step) for name, step in INTERVALS.items()}
    # A short period may hold no run of a job.
    times = {name: ticks for name, ticks in times.items() if parse_local(ticks.first) <= parse_local(end)}
    reports = [_run_tickets(t, cfg, wh, ticks) if name == "tickets" else _run_snapshots(t, cfg, wh, name, ticks) for name, ticks in times.items()]
    return reduce(DataFrame.unionByName, reports, t.spark.createDataFrame([], REPORT_COLUMNS))


def _run_tickets(t: Tables, cfg: RunConfig, wh: Warehouse, ticks: TickSpec) -> DataFrame:
    own = replace(cfg, ticket_lookback_seconds=ticks.step_seconds, ticket_cadence_seconds=ticks.step_seconds)
    wh.tickets().write(tickets.ticket_facts_of_runs(t, own, ticks), _keys(ticks), many=True)
    loaded = wh.tickets().read().groupBy(F.col("created_at").alias("run_at")).agg(F.count(F.lit(1)).alias("extracted"))
    none = F.lit(0).cast("long")
    return _every_run(t, "tickets", ticks, loaded).select(
        "job", "run_at", F.coalesce("extracted", none).alias("extracted"), none.alias("filled"), F.lit(None).cast("long").alias("history_rows")
    )


def _every_run(t: Tables, name: str, ticks: TickSpec, loaded: DataFrame) -> DataFrame:
    """One row for each run, also for those that loaded nothing."""
    return ticks.frame(t.spark, "run_at").join(loaded, "run_at", "left").withColumn("job", F.lit(name))


def _run_snapshots(t: Tables, cfg: RunConfig, wh: Warehouse, name: str, ticks: TickSpec) -> DataFrame:
    fact = wh.fact(name)
    fact.write(SNAPSHOTS[name][0](t, cfg, ticks), _keys(ticks), many=True)
    cutoff = parse_local(ticks.last_tick) - _dt.timedelta(seconds=cfg.ttl_seconds)
    recent = fact.rows().where((F.col("day") >= str(cutoff.date())) & (F.col("run") >= run_key(cutoff)[1]) & (F.col("run") <= run_key(ticks.last_tick)[1]))
    kept = wh.history(name, cfg.ttl_seconds)
    kept.write(recent, [at for at in ticks.times if at >= str(cutoff)], many=True)
    kept.expire_before(cutoff)
    if name == "node_health":
        emitted = history.replay_status(fact.rows(), t.status_log, ticks, cfg.ttl_seconds)
        replay_status_job(wh, t.status_log, emitted, ticks.last_tick, cfg.ttl_seconds)
    filled = F.count_if("is_filled")
    loaded = fact.read().groupBy(F.col("ingested_at").alias("run_at")).agg((F.count(F.lit(1)) - filled).alias("extracted"), filled.alias("filled"))
    runs = _every_run(t, name, ticks, loaded).fillna(0, ["extracted", "filled"])
    # One row a run, so this window is small.
    day = Window.partitionBy("job").orderBy(F.unix_seconds(F.col("run_at").cast("timestamp"))).rangeBetween(-cfg.ttl_seconds, 0)
    return runs.select("job", "run_at", "extracted", "filled", F.sum(F.col("extracted") + F.col("filled")).over(day).alias("history_rows"))
