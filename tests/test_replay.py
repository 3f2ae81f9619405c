"""The per-node status replay equals running the single-run status job tick by tick."""

import datetime as dt
import random

from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.plans import history
from nodepulse.plans.history import replay_status, replay_status_changes
from nodepulse.plans.snapshots import node_health_snapshot
from nodepulse.plans.status import purge_expired, status_changes
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables

STEP = dt.timedelta(seconds=240)


def _tick_by_tick(t, cfg, ticks):
    log = t.status_log
    emitted = []
    first = True
    from datetime import datetime, timedelta

    tick = datetime.strptime(ticks.first, "%Y-%m-%d %H:%M:%S")
    for _ in range(ticks.count):
        as_of = tick.strftime("%Y-%m-%d %H:%M:%S")
        run = cfg.at(as_of)
        changes = status_changes(node_health_snapshot(t, run), log, as_of).collect()
        emitted += [tuple(r) for r in changes]
        if changes:
            log = log.unionByName(t.spark.createDataFrame(changes, log.schema))
        log = t.spark.createDataFrame(purge_expired(log, "changed_at", cfg.ttl_seconds, as_of).collect(), log.schema)
        first = False
        tick += timedelta(seconds=ticks.step_seconds)
    assert not first
    return sorted(emitted)


def test_replay_matches_tick_by_tick(spark, sf0001):
    t = Tables(spark, sf0001)
    cfg = RunConfig()
    ticks = TickSpec("2026-03-02 10:04:00", "2026-03-02 10:40:00", 240)
    got = sorted(tuple(r) for r in replay_status_changes(t, cfg, ticks).collect())
    assert got == _tick_by_tick(t, cfg, ticks)


def _replayed(spark, snapshots, log, ticks, ttl):
    snapshots = spark.createDataFrame(snapshots, "node_id long, ingested_at timestamp_ntz, availability double")
    log = spark.createDataFrame(log, "node_id long, status long, changed_at timestamp_ntz")
    return sorted(tuple(r) for r in replay_status(snapshots, log, ticks, ttl).select("node_id", "changed_at", "status").collect())


def test_replay_expiry_reemits_stable_nodes(spark):
    # Made-up log: node 1 was logged up 25 h before the first tick and stays up.
    first = dt.datetime(2026, 3, 2, 10)
    snapshots = [(1, first + i * STEP, 100.0) for i in range(3)]
    rows = _replayed(spark, snapshots, [(1, 100, dt.datetime(2026, 3, 1, 9))], TickSpec("2026-03-02 10:00:00", "2026-03-02 10:08:00", 240), 24 * 3600)
    # The first tick still sees the 25 h old row (no purge has run yet); the
    # purge after it removes the row, so the second tick logs the node again.
    assert rows == [(1, first + STEP, 100)]


def _plain_replay(snapshots, log, first, ttl):
    """Run after run: log what differs from the newest row seen, then remove expired rows."""
    out = []
    for node in {n for n, _, _ in snapshots}:
        rows = [(at, status) for n, status, at in log if n == node]
        runs = {}
        for _, tick, availability in (s for s in snapshots if s[0] == node):
            runs.setdefault(tick, set()).add(int(availability))
        last_tick = max(runs)
        tick = first
        while tick <= last_tick:
            seen = [r for r in rows if r[0] is None or r[0] <= tick]
            untimed = [r for r in seen if r[0] is None]
            newest = untimed or [r for r in seen if r[0] == max(r[0] for r in seen)]
            last = max((s for _, s in newest if s is not None), default=0)
            new = [(tick, s) for s in runs.get(tick, ()) if not newest or s != last]
            out += [(node, *r) for r in new]
            rows = [r for r in rows + new if r[0] is None or r[0] >= tick - ttl]
            tick += STEP
    return sorted(out)


def test_replay_of_irregular_histories_matches_a_plain_replay(spark):
    # Made-up histories: missing runs, several statuses in a run, log rows at run times,
    # between them and without a time, and rows that expire after a few runs.
    rnd = random.Random(5)
    first, count = dt.datetime(2026, 3, 2, 10), 60
    for ttl_seconds in (960, 1000, 7200):
        snapshots, log = [], []
        for node in range(120):
            stay, missing, several = rnd.choice([0.5, 0.9, 0.99]), rnd.choice([0, 0, 0.3, 0.9]), rnd.choice([0, 0.05, 0.6])
            status = rnd.choice([0, 50, 100])
            for i in range(count):
                status = status if rnd.random() < stay else rnd.choice([0, 50, 100])
                if rnd.random() >= missing:
                    snapshots.append((node, first + i * STEP, status + 0.5))
                    if rnd.random() < several:
                        snapshots.append((node, first + i * STEP, float(rnd.choice([0, 50, 100]))))
            for _ in range(rnd.choice([0, 1, 3, 12])):
                at = first + rnd.randrange(-20, count + 5) * STEP + dt.timedelta(seconds=rnd.choice([0, 0, 1, 100, 239]))
                log.append((node, rnd.choice([None, 0, 50, 100]), None if rnd.random() < 0.02 else at))
        ticks = TickSpec(str(first), str(first + (count - 1) * STEP), 240)
        got = _replayed(spark, snapshots, log, ticks, ttl_seconds)
        assert got == _plain_replay(snapshots, log, first, dt.timedelta(seconds=ttl_seconds)) and got


def test_replay_of_a_long_steady_history_logs_one_row_a_day(spark):
    # Made-up history of a year: one node that is always up.
    days = 365
    ticks = TickSpec("2025-03-01 00:00:00", str(dt.datetime(2025, 3, 1) + dt.timedelta(days=days)), 240)
    snapshots = ticks.frame(spark).select(F.lit(1).cast("long").alias("node_id"), "ingested_at", F.lit(100.0).alias("availability"))
    log = spark.createDataFrame([], "node_id long, status long, changed_at timestamp_ntz")
    rows = sorted(r.changed_at for r in replay_status(snapshots, log, ticks, 24 * 3600).collect())
    assert {b - a for a, b in zip(rows, rows[1:])} == {dt.timedelta(days=1) + 2 * STEP} and len(rows) == 363


def test_restricted_schedule_equals_full_backfill_rows(spark, sf0001):
    from nodepulse.plans.history import backfill_interface_traffic, backfill_node_health

    t = Tables(spark, sf0001)
    cfg = RunConfig()
    full = TickSpec("2026-03-02 00:04:00", "2026-03-02 12:00:00", 240)
    wanted = ["2026-03-02 00:08:00", "2026-03-02 06:00:00", "2026-03-02 11:56:00"]
    marks = [F.lit(w).cast("timestamp_ntz") for w in wanted]
    for plan, spec in ((backfill_node_health, full), (backfill_interface_traffic, TickSpec("2026-03-02 00:05:00", "2026-03-02 12:00:00", 300))):
        picks = wanted if plan is backfill_node_health else ["2026-03-02 00:10:00", "2026-03-02 06:00:00", "2026-03-02 11:55:00"]
        marks = [F.lit(w).cast("timestamp_ntz") for w in picks]
        got = sorted(map(str, plan(t, cfg, spec.restricted(picks)).collect()))
        want = sorted(map(str, plan(t, cfg, spec).where(F.col("ingested_at").isin(*marks)).collect()))
        assert got == want and got


def test_nodes_are_replayed_by_several_tasks(spark):
    """Made-up runs of nodes that never change."""
    ticks = TickSpec("2026-03-02 00:00:00", "2026-03-02 02:00:00", 240)
    batch = ticks.frame(spark).crossJoin(spark.range(40).toDF("node_id")).withColumn("status", F.lit(100).cast("long"))
    log = spark.createDataFrame([], "node_id long, status long, changed_at timestamp_ntz")
    parts = history._stretches(batch, log, ticks).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 40 and len(parts) > 1
