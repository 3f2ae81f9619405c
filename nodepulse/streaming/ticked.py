"""Continuous snapshot jobs: node health, CPU, traffic and errors at every tick.

Per micro-batch:

1. append the new rows of each feed to its raw table, by sample day and batch;
2. find the ticks the new rows can change (a sample at ``ts`` is seen by
   ticks in ``[ts, ts + reach)``), plus every due tick not written yet, so
   silent entities get their default rows even when nothing arrives;
3. recompute those ticks with the batch plan, from the raw rows of the days
   that they can see, and replace them in the fact and history tables; expire
   history older than 24 h;
4. for node health with status logging, replay the status job from the day of
   the earliest changed tick on.  The changes logged in the day before are all
   the state that this needs, so earlier days are not read.

The tick list handled per batch is schedule metadata (at most the number
of ticks), never sample data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.time import parse_local, to_local_time
from nodepulse.plans import history, snapshots, status
from nodepulse.plans.ticks import TickSpec, visible_ticks
from nodepulse.schemas import (
    CPU_COLUMNS,
    ERROR_COLUMNS,
    INPUT_SCHEMAS,
    NODE_HEALTH_COLUMNS,
    STATUS_COLUMNS,
    TRAFFIC_COLUMNS,
    as_struct,
)
from nodepulse.sources.stored import PartitionedTable, RollingTable, SwappedTable, by_run, run_key
from nodepulse.sources.tables import Tables
from nodepulse.streaming.sources import run_to_completion, stream_table


class RawDays:
    """Tables view: streamed feeds hold the given sample days only, the rest come from the static folder."""

    def __init__(self, static: Tables, raw: dict[str, PartitionedTable], days: set[str]):
        self.spark = static.spark
        self._static, self._raw, self._days = static, raw, sorted(days)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._raw:
            return self._raw[name].rows().where(F.col("day").isin(self._days)).drop("day", "batch")
        return getattr(self._static, name)


# name -> (plan, output columns, feeds, schedule)
JOBS: dict[str, tuple[Callable, tuple, tuple[str, ...], TickSpec]] = {
    "node_health": (snapshots.node_health_snapshot, NODE_HEALTH_COLUMNS, ("response_samples", "cpu_samples"), history.NODE_HEALTH_SCHEDULE),
    "node_health_keep_unpaired": (
        partial(snapshots.node_health_snapshot, keep_unpaired=True), NODE_HEALTH_COLUMNS, ("response_samples", "cpu_samples"), history.NODE_HEALTH_SCHEDULE,
    ),
    "cpu": (snapshots.cpu_snapshot, CPU_COLUMNS, ("cpu_samples",), history.INTERFACE_SCHEDULE),
    "traffic": (snapshots.interface_traffic_snapshot, TRAFFIC_COLUMNS, ("traffic_samples",), history.INTERFACE_SCHEDULE),
    "errors": (snapshots.interface_error_snapshot, ERROR_COLUMNS, ("error_samples",), history.INTERFACE_SCHEDULE),
}


def _reach(job: str, feed: str, cfg: RunConfig) -> int:
    """How long after its time a sample can still change a tick of ``job``."""
    if job.startswith("node_health") and feed == "cpu_samples":
        return cfg.lookback_seconds + cfg.band_before_seconds
    return cfg.lookback_seconds


def local_sample_time(feed: str, cfg: RunConfig) -> Column:
    return to_local_time(F.col("sampled_at_utc"), cfg.local_offset) if feed == "traffic_samples" else F.col("sampled_at")


class TickedStream:
    """State and micro-batch logic of one continuous snapshot job under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        static: Tables,
        job: str,
        root: str,
        cfg: RunConfig | None = None,
        schedule: TickSpec | None = None,
        log_status: bool = False,
        clock: Callable[[], _dt.datetime] | None = None,
    ):
        self.spark, self.static, self.job, self.root = spark, static, job, root.rstrip("/")
        self.cfg = cfg or RunConfig()
        plan, columns, feeds, default_schedule = JOBS[job]
        self.plan, self.feeds = plan, feeds
        self.schedule = schedule or default_schedule
        self.schema = as_struct(columns)
        self.raw = {f: self._raw_table(f, None) for f in feeds}
        self.fact = by_run(spark, f"{self.root}/fact/{job}", self.schema)
        self.history = RollingTable.at(spark, f"{self.root}/history/{job}", self.schema, self.cfg.ttl_seconds)
        self.log_status = log_status and job.startswith("node_health")
        columns = as_struct(STATUS_COLUMNS)
        self.emitted = PartitionedTable(spark, f"{self.root}/state/status_changes", columns, {"day": F.to_date("changed_at")})
        self.status_log = SwappedTable(spark, f"{self.root}/state/status_log", columns)
        self.clock = clock or self._wall_clock

    def _raw_table(self, feed: str, batch_id: int | None) -> PartitionedTable:
        day = F.to_date(local_sample_time(feed, self.cfg))
        return PartitionedTable(self.spark, f"{self.root}/raw/{feed}", INPUT_SCHEMAS[feed], {"day": day, "batch": F.lit(batch_id)})

    # ---------------------------------------------------------------- schedule

    def _wall_clock(self) -> _dt.datetime:
        offset = _dt.timedelta(hours=int(self.cfg.local_offset[:3]), minutes=int(self.cfg.local_offset[0] + self.cfg.local_offset[4:6]))
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None) + offset

    def _ticks(self) -> list[_dt.datetime]:
        first, step = parse_local(self.schedule.first), _dt.timedelta(seconds=self.schedule.step_seconds)
        return [first + i * step for i in range(self.schedule.count)]

    def due_ticks(self) -> list[_dt.datetime]:
        now = self.clock()
        return [t for t in self._ticks() if t <= now]

    def unwritten_ticks(self) -> list[_dt.datetime]:
        written = self.fact.partitions()
        return [t for t in self.due_ticks() if run_key(t) not in written]

    def affected_ticks(self, batch: DataFrame) -> set[_dt.datetime]:
        ticks: set[_dt.datetime] = set()
        for feed in self.feeds:
            rows = batch.where(F.col("_feed") == feed).withColumn("_ts", local_sample_time(feed, self.cfg))
            seen = visible_ticks(rows.select("_ts"), "_ts", self.schedule, _reach(self.job, feed, self.cfg), "_tick")
            ticks |= {r[0] for r in seen.select("_tick").distinct().collect()}
        return ticks

    # ---------------------------------------------------------------- batches

    def source(self, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
        streams = [
            stream_table(self.spark, base, f, max_files_per_trigger).withColumn("_feed", F.lit(f)) for f in self.feeds
        ]
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s, allowMissingColumns=True)
        return out

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for feed in self.feeds:
                self._raw_table(feed, batch_id).write(batch.where(F.col("_feed") == feed))
            todo = self.affected_ticks(batch) | set(self.unwritten_ticks())
            todo = {t for t in todo if t <= self.clock()}
        finally:
            batch.unpersist()
        if todo:
            self.recompute(sorted(todo))

    def recompute(self, ticks: list[_dt.datetime]) -> None:
        fmt = "%Y-%m-%d %H:%M:%S"
        span = TickSpec(ticks[0].strftime(fmt), ticks[-1].strftime(fmt), self.schedule.step_seconds)
        span = span.restricted([t.strftime(fmt) for t in ticks])
        reach = _dt.timedelta(seconds=max(_reach(self.job, feed, self.cfg) for feed in self.feeds))
        ahead = _dt.timedelta(seconds=self.cfg.band_after_seconds)
        days = {str(at.date()) for t in ticks for at in (t - reach, t, t + ahead)}
        rows = self.plan(RawDays(self.static, self.raw, days), self.cfg, span)
        self.fact.write(rows, [run_key(t) for t in ticks], many=True)
        newest = max(run for _, run in self.fact.partitions())
        cutoff = _dt.datetime.strptime(newest, "%Y%m%dT%H%M%S") - _dt.timedelta(seconds=self.cfg.ttl_seconds)
        if recent := sorted({run_key(t)[0] for t in ticks if t >= cutoff}):
            stored = self.fact.rows().where(F.col("day").isin(recent) & F.col("run").isin([run_key(t)[1] for t in ticks if t >= cutoff]))
            self.history.write(stored, [t.strftime(fmt) for t in ticks if t >= cutoff], many=True)
        self.history.expire_before(cutoff)
        if self.log_status:
            self.replay_status(ticks[0])

    def replay_status(self, start: _dt.datetime) -> None:
        """Re-run the status job from the day of ``start`` on, over the ticks written so far."""
        first = start.replace(hour=0, minute=0, second=0, microsecond=0)
        day = F.col("day")
        # Of the changes logged earlier, a run sees those that the run before it kept.
        since = first - _dt.timedelta(seconds=self.cfg.ttl_seconds + self.schedule.step_seconds)
        earlier = self.emitted.rows().where((day >= str(since.date())) & (day < str(first.date()))).drop("day")
        snaps = self.fact.rows().where(day >= str(first.date()))
        emitted = history.replay_status(snaps, self.static.status_log.unionByName(earlier), self.schedule, self.cfg.ttl_seconds)
        days = {(d,) for d, _ in self.fact.partitions() if d >= str(first.date())}
        self.emitted.write(emitted, sorted(days))
        self.status_log.replace(self.final_status_log())

    # ---------------------------------------------------------------- driving

    def run(self, base: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, resuming from ``checkpoint``."""
        query = (
            self.source(base, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_to_completion(query)
        # Due ticks without any batch (idle stream) still get their rows.
        if missing := self.unwritten_ticks():
            self.recompute(missing)

    def result(self) -> DataFrame:
        return self.fact.read()

    def final_status_log(self) -> DataFrame:
        """The status log carried forward: original plus emitted rows, expired at 24 h after the last run."""
        last = max(run for _, run in self.fact.partitions())
        last = _dt.datetime.strptime(last, "%Y%m%dT%H%M%S")
        log = self.static.status_log.unionByName(self.emitted.read())
        return status.purge_expired(log, "changed_at", self.cfg.ttl_seconds, str(last))
