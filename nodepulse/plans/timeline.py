"""All telemetry feeds side by side, and how much of them the scheduled jobs load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import SPAN_END, SPAN_START, RunConfig
from nodepulse.functions.scalars import nan_to_null
from nodepulse.functions.time import instant_of_local, ntz, shift_time, to_local_time
from nodepulse.operators.joins import band_join
from nodepulse.operators.sequences import with_next_time
from nodepulse.plans.reports import dedupe_by_group
from nodepulse.plans.schedule import INTERVALS, run_times
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def _sum_of(*columns: str) -> Column:
    """Sum over all values of several columns; NULL if there is none."""
    sums = [F.sum(nan_to_null(F.col(c))) for c in columns]
    return F.when(F.coalesce(*sums).isNotNull(), sum(F.coalesce(s, F.lit(0.0)) for s in sums))


def _traffic(t: Tables, cfg: RunConfig, start: str, end: str) -> DataFrame:
    """Traffic rows in local time; the period also bounds the raw column, so it reaches the scan."""
    lo, hi = instant_of_local(start, cfg.local_offset), instant_of_local(end, cfg.local_offset)
    near = t.traffic_samples.where(F.col("sampled_at_utc").between(lo, hi))
    return near.withColumn("sampled_at", to_local_time(F.col("sampled_at_utc"), cfg.local_offset)).drop("sampled_at_utc")


def node_timeline(t: Tables, cfg: RunConfig, start: str = SPAN_START, end: str = SPAN_END, slot_seconds: int = 300) -> DataFrame:
    """One row per catalogued node and time slot in ``[start, end)`` with the measures of all feeds.

    Repeated rows count once.  A slot without values has NULLs, never 0.
    """
    slots = TickSpec(start, end, slot_seconds)
    last = slots.count - 2

    def per_slot(rows: DataFrame, *measures: Column) -> DataFrame:
        rows = rows.where((F.col("sampled_at") >= ntz(start)) & (F.col("sampled_at") < ntz(end)))
        passed = _micros(F.col("sampled_at")) - _micros(ntz(start))
        rows = rows.withColumn("_slot", F.floor(passed / (slot_seconds * 1_000_000)))
        return dedupe_by_group(rows, ["node_id", "_slot"]).groupBy("node_id", "_slot").agg(*measures)

    def means(*columns: str) -> list[Column]:
        return [F.avg(nan_to_null(F.col(c))).alias(c) for c in columns]

    feeds = [
        per_slot(t.response_samples, *means("avg_response_time", "percent_loss", "availability"), F.max("sampled_at").alias("_newest")),
        per_slot(t.cpu_samples, *means("avg_load", "percent_memory_used")),
        per_slot(_traffic(t, cfg, start, end), _sum_of("in_total_bytes").alias("in_bytes"), _sum_of("out_total_bytes").alias("out_bytes")),
        per_slot(t.error_samples, _sum_of("in_errors", "out_errors", "crc_align_errors").alias("errors")),
    ]
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    grid = t.node_catalog.select("node_id").distinct().withColumn("_slot", every)
    wide = reduce(lambda left, feed: left.join(feed, ["node_id", "_slot"], "left"), feeds, grid)
    so_far = Window.partitionBy("node_id").orderBy("_slot")
    return wide.select(
        "node_id", slots.tick_at(F.col("_slot")).alias("slot"), "avg_response_time", "percent_loss", "availability",
        "avg_load", "percent_memory_used", "in_bytes", "out_bytes", "errors", F.max("_newest").over(so_far).alias("last_response_at"),
    )


def load_audit(t: Tables, cfg: RunConfig, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per feed and hour, how many samples the scheduled runs load once, repeatedly or never, and why not.

    A run loads an entity's newest rows in its look-back.  Rows of one entity and
    time share their fate, and they are the newest from their time until the next
    one, so the runs are counted from these bounds without computing any run.
    Response rows also need a CPU row nearby that the run already sees.
    """
    tenant = t.node_props.where(F.col("tenant") == cfg.tenant).select("node_id").distinct().withColumn("_own", F.lit(True))

    def audit(feed: str, rows: DataFrame, keys: list[str], job: str) -> DataFrame:
        runs = run_times(start, end, INTERVALS[job])
        rows = rows.where((F.col("sampled_at") > ntz(start)) & (F.col("sampled_at") <= ntz(end)))
        times = rows.groupBy(*keys, "sampled_at").agg(F.count(F.lit(1)).alias("rows"))
        times = with_next_time(times, keys, "sampled_at", "_next").join(tenant, "node_id", "left")
        ready = F.col("sampled_at")
        if feed == "response":
            cpu = t.cpu_samples.select("node_id", F.col("sampled_at").alias("_cpu_at")).distinct()
            pairs = band_join(times.select("node_id", "sampled_at"), cpu, keys, "sampled_at", "_cpu_at", cfg.band_before_seconds, cfg.band_after_seconds)
            times = times.join(pairs.groupBy("node_id", "sampled_at").agg(F.min("_cpu_at").alias("_partner")), ["node_id", "sampled_at"], "left")
            ready = F.when(F.col("_partner").isNotNull(), F.greatest("sampled_at", "_partner"))
        until = F.least("_next", shift_time(F.col("sampled_at"), cfg.lookback_seconds))

        def runs_from(since: Column) -> Column:
            """How many runs lie in ``[since, until)``; none if ``since`` is NULL."""

            def before(c: Column) -> Column:
                passed = F.ceil((_micros(c) - _micros(ntz(runs.first))) / (runs.step_seconds * 1_000_000))
                return F.least(F.greatest(passed, F.lit(0)), F.lit(runs.count))

            return F.when(since.isNull(), F.lit(0)).otherwise(F.greatest(before(until) - before(since), F.lit(0)))

        loads, own = runs_from(ready), F.col("_own").isNotNull()
        unpaired = (runs_from(F.col("sampled_at")) > 0) if feed == "response" else F.lit(False)
        fate = F.when(~own, "foreign").when(loads == 1, "loaded_once").when(loads > 1, "loaded_again").when(unpaired, "unpaired").otherwise("overtaken")
        hour = F.date_trunc("hour", F.col("sampled_at")).cast("timestamp_ntz")
        fates = times.select(hour.alias("hour"), "rows", fate.alias("fate"))
        return fates.groupBy(F.lit(feed).alias("feed"), "hour").agg(
            F.sum("rows").alias("samples"),
            *[
                F.sum(F.when(F.col("fate") == name, F.col("rows")).otherwise(0)).alias(name)
                for name in ("loaded_once", "loaded_again", "foreign", "unpaired", "overtaken")
            ],
        )

    links = ["node_id", "interface_id"]
    parts = [
        audit("response", t.response_samples, ["node_id"], "node_health"),
        audit("cpu", t.cpu_samples, ["node_id"], "cpu"),
        audit("traffic", _traffic(t, cfg, start, end), links, "traffic"),
        audit("errors", t.error_samples, links, "errors"),
    ]
    return reduce(DataFrame.unionByName, parts)
