"""Planning and audit reports on small made-up tables, with results worked out by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.plans.capacity import daily_traffic, link_capacity_outlook
from nodepulse.plans.inventory import inventory_audit
from nodepulse.plans.service_levels import tenant_sla_report
from nodepulse.plans.snapshots import _grid
from nodepulse.plans.tickets import ticket_backlog_by_age
from nodepulse.plans.ticks import TickSpec
from nodepulse.schemas import INPUT_SCHEMAS
from nodepulse.sources.stored import RollingTable

NAN = float("nan")


def table(spark, name, *rows):
    """Made-up rows of an input table; columns not given are NULL."""
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def hour(day, h=0):
    return dt.datetime(2026, 2, day, h)


def test_daily_traffic_counts_repeats_once_and_prefers_recent_hours(spark):
    def row(h, n, **more):
        return {"interface_id": 1, "hour": h, "in_bytes": n, "peak_in_bps": n, "samples": 12, **more}

    archive = table(
        spark, "traffic_archive",
        row(hour(1), 5.0), row(hour(1), 5.0), row(hour(1), 7.0), row(hour(1, 1), NAN), row(hour(2), 100.0), row(hour(3), None),
    )
    recent = table(spark, "traffic_archive", row(hour(2), 1.0))
    got = {r.day.day: (r.in_bytes, r.out_bytes, r.peak_in_bps, r.hours, r.samples) for r in daily_traffic(archive, recent).collect()}
    assert got == {1: (12.0, None, 7.0, 2, 36), 2: (1.0, None, 1.0, 1, 12), 3: (None, None, None, 1, 12)}


def test_capacity_outlook_follows_the_trend(spark):
    def row(i, day, peak):
        return {"interface_id": i, "hour": hour(day), "peak_in_bps": peak, "peak_out_bps": NAN, "samples": 1}

    rows = [row(1, 1, 10.0), row(1, 2, 20.0), row(1, 4, 40.0), row(2, 1, 90.0), row(3, 1, 50.0), row(3, 2, 40.0), row(4, 1, 1.0), row(5, 1, None)]
    speeds = [{"interface_id": i, "speed_bps": NAN if i == 4 else 100.0} for i in range(1, 6)]
    t = SimpleNamespace(traffic_archive=table(spark, "traffic_archive", *rows), iface_catalog=table(spark, "iface_catalog", *speeds))
    got = {r.interface_id: r for r in link_capacity_outlook(t).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].days, got[1].last_day) == (3, dt.date(2026, 2, 4))
    assert (got[1].utilization, got[1].growth_per_day, got[1].days_left) == pytest.approx((0.4, 0.1, 4.0))
    assert (got[2].growth_per_day, got[2].days_left) == (None, 0.0)
    assert got[3].growth_per_day == pytest.approx(-0.1) and got[3].days_left is None


def test_sla_weighs_status_by_time(spark):
    def row(node, status, *when):
        return {"node_id": node, "status": status, "changed_at": dt.datetime(2026, 3, *when) if when else None}

    log = table(
        spark, "status_log",
        # Up since before the period, down from 6:00 (NULL, then 0) to 12:00 of the next day; a tie at 12:00.
        row(1, 100, 1, 20), row(1, None, 2, 6), row(1, 0, 2, 7), row(1, 0, 3, 12), row(1, 100, 3, 12),
        # Known from noon of the second day only.
        row(2, 50, 3, 12), row(2, 0),
        # Down before the period, and only changed after it.
        row(3, 0, 1, 1), row(3, 100, 1, 2), row(4, 0, 5, 0),
    )
    props = table(spark, "node_props", {"node_id": 1, "tenant": "A"}, {"node_id": 2, "tenant": "A"})
    got = {r.tenant: tuple(r)[1:] for r in tenant_sla_report(log, props, "2026-03-02 00:00:00", "2026-03-04 00:00:00").collect()}
    assert got["A"] == pytest.approx((2, (18 * 100 + 12 * 50) / 60, 0.5, 1, 30.0))
    assert got[None] == (1, 100.0, 0.0, 0, None)


def test_audit_names_each_disagreement_once(spark):
    now = dt.datetime(2026, 3, 2)

    def sample(name, *pairs):
        return table(spark, name, *[{"interface_id": i, "node_id": n, "sampled_at": now, "sampled_at_utc": now} for i, n in pairs])

    t = SimpleNamespace(
        node_catalog=table(spark, "node_catalog", {"node_id": 1}, {"node_id": 1}, {"node_id": 2}),
        node_props=table(spark, "node_props", {"node_id": 1, "tenant": "A"}, {"node_id": 3, "tenant": " \u2003"}),
        iface_catalog=table(
            spark, "iface_catalog", {"interface_id": 10, "node_id": 1}, {"interface_id": 11}, {"interface_id": 12, "node_id": 9}
        ),
        response_samples=sample("response_samples", (None, 1), (None, 3)),
        cpu_samples=sample("cpu_samples", (None, 3), (None, 4)),
        traffic_samples=sample("traffic_samples", (10, 1), (10, 2), (10, 5), (13, 1)),
        error_samples=sample("error_samples", (11, 1)),
    )
    assert sorted(map(tuple, inventory_audit(t).collect())) == [
        ("interface", 10, "other_node"),
        ("interface", 11, "no_node"),
        ("interface", 12, "never_reports"),
        ("interface", 12, "no_node"),
        ("interface", 13, "uncatalogued"),
        ("node", 2, "never_reports"),
        ("node", 3, "no_tenant"),
        ("node", 3, "uncatalogued"),
        ("node", 4, "no_tenant"),
        ("node", 4, "uncatalogued"),
    ]


def test_backlog_has_every_bucket(spark):
    cfg = RunConfig()
    now = int(dt.datetime(2026, 3, 2, 18, tzinfo=dt.timezone.utc).timestamp())

    def ticket(number, hours, closed=None, organization=cfg.organizations[0]):
        return {"incident_number": number, "submit_date": now - int(hours * 3600), "closed_date": closed, "organization": organization}

    rows = [
        ticket("a", 24), ticket("a", 24), ticket("b", 30.5, now + 1), ticket("c", 5, now), ticket("d", -1),
        ticket("e", 0), ticket("f", 1000), ticket("g", 1000, organization="other"),
    ]
    t = SimpleNamespace(spark=spark, help_desk=table(spark, "help_desk", *rows))
    got = sorted(map(tuple, ticket_backlog_by_age(t, cfg).collect()))
    assert got == [(0, 1, 0.0), (4, 0, None), (24, 2, 30.5), (168, 0, None), (720, 1, 1000.0)]


def test_expected_runs_of_all_entities_are_spread_over_tasks(spark):
    """Made-up catalog with repeated rows in one file."""
    nodes = table(spark, "node_catalog", *({"node_id": i % 50} for i in range(60))).coalesce(1)
    grid = _grid(nodes, ["node_id"], TickSpec("2026-03-02 00:00:00", "2026-03-02 02:00:00", 60))
    assert grid.count() == grid.distinct().count() == 50 * 121
    assert grid.groupBy(F.spark_partition_id()).count().count() > 1


def test_many_runs_are_dealt_to_more_tasks_than_few(spark, tmp_path):
    """Made-up nodes and runs; the name of a stored file holds the number of its task."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ticks = TickSpec("2026-03-02 00:00:00", "2026-03-02 02:00:00", 60)
    grid = _grid(table(spark, "node_catalog", *({"node_id": i} for i in range(50))), ["node_id"], ticks)
    assert grid.groupBy(F.spark_partition_id()).count().count() > tasks
    stored = RollingTable.at(spark, str(tmp_path / "history"), grid.schema, 24 * 3600)
    stored.write(grid, ticks.times, many=True)
    assert stored.read().count() == 50 * 121
    writers = stored.read().select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()
    assert writers > 4 * tasks
