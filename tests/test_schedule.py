"""Runs of a period equal the same runs started one by one, and repeating them adds nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.plans import pipelines, tickets
from nodepulse.plans.schedule import run_period, run_times
from nodepulse.sources.tables import Tables


def test_run_times_are_multiples_after_the_start():
    assert run_times("2026-03-02 00:00:00", "2026-03-02 12:00:00", 240).first == "2026-03-02 00:04:00"
    late = run_times("2026-03-02 23:58:00", "2026-03-03 01:00:00", 300)
    assert (late.first, late.last_tick, late.count) == ("2026-03-03 00:00:00", "2026-03-03 01:00:00", 13)


@pytest.fixture(scope="module")
def period(spark, sf0001):
    t, wh = Tables(spark, sf0001), pipelines.Warehouse(spark, tempfile.mkdtemp(prefix="nodepulse-period-"))
    # Kept for an hour, so that runs expire inside the period.
    cfg = RunConfig(ttl_seconds=3600)
    report = [run_period(t, cfg, wh, "2026-03-02 10:00:00", "2026-03-02 12:00:00").collect() for _ in range(2)]
    return t, wh, cfg, report


def test_each_run_equals_one_started_alone(spark, period):
    t, wh, cfg, (rows, again) = period
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert len(rows) == 30 + 3 * 24 + 2
    found = {(r.job, str(r.run_at)): (r.extracted, r.filled) for r in rows}
    alone = pipelines.Warehouse(spark, tempfile.mkdtemp(prefix="nodepulse-alone-"))
    for name, at in (("node_health", "2026-03-02 11:24:00"), ("cpu", "2026-03-02 10:05:00"), ("traffic", "2026-03-02 12:00:00")):
        counts = pipelines.run_snapshot_job(t, cfg.at(at), alone, name)
        assert found[name, at] == (counts["extracted"], counts["filled"])
        stored = wh.fact(name).rows().where(F.col("run") == at.replace("-", "").replace(":", "").replace(" ", "T")).drop("day", "run")
        assert sorted(map(str, stored.collect())) == sorted(map(str, alone.fact(name).read().collect()))
    hour = RunConfig(as_of="2026-03-02 11:00:00", ticket_lookback_seconds=3600, ticket_cadence_seconds=3600)
    assert found["tickets", hour.as_of] == (tickets.ticket_facts(t, hour).count(), 0)


def test_history_holds_the_rows_that_are_kept(period):
    _, wh, _, (rows, _) = period
    for name in pipelines.SNAPSHOTS:
        own = sorted((r.run_at, r.extracted + r.filled, r.history_rows) for r in rows if r.job == name)
        for at, _, kept in own:
            assert kept == sum(n for other, n, _ in own if 0 <= (at - other).total_seconds() <= 3600)
        assert wh.history(name, 3600).read().count() == own[-1][2]
