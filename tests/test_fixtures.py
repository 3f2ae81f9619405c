"""Edge cases on small made-up tables: look-back bounds, ties, bands, silence, status rules, scalars."""

import datetime as dt

from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import (
    coerce_long,
    criticality_id,
    duration_hours,
    fault_type_id,
    sanitize_text,
    site_id_number,
    site_id_text,
    strip_quotes,
    truncate_to_long,
)
from nodepulse.plans.snapshots import node_health_snapshot
from nodepulse.plans.status import status_changes
from nodepulse.schemas import INPUT_SCHEMAS

T = dt.datetime(2026, 3, 2, 12, 0, 0)
CFG = RunConfig(as_of="2026-03-02 12:00:00")


class FrameTables:
    """In-memory stand-in for :class:`nodepulse.sources.tables.Tables`."""

    def __init__(self, spark, **frames):
        self.spark = spark
        for name, rows in frames.items():
            setattr(self, name, spark.createDataFrame(rows, INPUT_SCHEMAS[name]))


def _resp(node, offset, loss=0.0, avail=100.0):
    return (node, T - dt.timedelta(seconds=offset), 1.5, 9.5, 4.5, loss, avail, 1.0)


def _cpu(node, offset):
    return (node, T - dt.timedelta(seconds=offset), 10.9, 80.2, 40.5, 1000.7, 1.0, 2.0, 1.5, 50.0, 2.0)


def _tables(spark):
    props = [(n, "SRE", "x") for n in range(1, 10) if n != 8] + [(8, "OTHER", "x")]
    catalog = [(n, f"n{n}", None) for n in range(1, 9)]
    response = [
        _resp(1, 300), _resp(1, 60),
        _resp(2, 60), _resp(2, 60),
        _resp(3, 360),
        _resp(4, 200),
        _resp(5, 200),
        _resp(7, 300),
        _resp(8, 10),
        _resp(9, 10),
    ]
    cpu = [
        _cpu(1, 60), _cpu(2, 60), _cpu(3, 360), _cpu(4, 349), _cpu(4, 51),
        _cpu(5, 350), _cpu(5, 50), _cpu(6, 10), _cpu(7, 440), _cpu(8, 10), _cpu(9, 10),
    ]
    return FrameTables(spark, node_props=props, node_catalog=catalog, response_samples=response, cpu_samples=cpu)


def test_node_health_edge_cases(spark):
    rows = node_health_snapshot(_tables(spark), CFG).collect()
    real = sorted((r.node_id, r.sampled_at, r.cpu_sampled_at) for r in rows if not r.is_filled)
    filled = sorted(r.node_id for r in rows if r.is_filled)
    assert len(rows) == 11
    assert filled == [3, 5, 6, 8]
    assert [n for n, _, _ in real] == [1, 2, 2, 4, 4, 7, 9]
    assert all(s == T - dt.timedelta(seconds=60) for n, s, _ in real if n == 1)
    silent = [r for r in rows if r.node_id == 6][0]
    assert (silent.percent_loss, silent.availability, silent.sampled_at, silent.cpu_sampled_at) == (100, 0.0, T, T)
    one = [r for r in rows if r.node_id == 1][0]
    assert (one.min_load, one.max_load, one.avg_load, one.total_memory) == (10, 80, 40, 1000)
    assert (one.min_response_time, one.max_response_time, one.avg_response_time) == (1, 9, 4)


def test_keep_unpaired_reports_the_responding_node(spark):
    rows = node_health_snapshot(_tables(spark), CFG, keep_unpaired=True).collect()
    five = [r for r in rows if r.node_id == 5]
    assert len(five) == 1 and not five[0].is_filled and five[0].cpu_sampled_at is None and five[0].max_load is None


def _batch(spark, rows):
    return spark.createDataFrame(rows, "node_id long, availability double")


def _log(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["status_log"])


def test_status_change_rules(spark):
    old = T - dt.timedelta(hours=1)
    older = T - dt.timedelta(hours=2)
    log = _log(
        spark,
        [
            (1, 100, old), (2, 100, old), (3, 99, old), (4, 0, older), (4, 100, old),
            (6, 100, old), (7, None, old), (8, 100, old),
        ],
    )
    batch = _batch(
        spark,
        [(1, 100.0), (2, 99.9), (3, 99.2), (4, 0.0), (5, 100.0), (6, None), (7, 0.0), (8, 99.2), (8, 99.7)],
    )
    got = sorted((r.node_id, r.status) for r in status_changes(batch, log, CFG.as_of).collect())
    assert got == [(2, 99), (4, 0), (5, 100), (6, 0), (8, 99)]


def _eval(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_site_id_rules(spark):
    cases = [
        ("CID: ID 1234567 down", "123456", 123456),
        ("CID: ID-12-34", "1234", 1234),
        ("site ID 04567", "045", 45),
        ("CAIDA 77 enlace ID 123", "77", 77),
        ("ID sin numero aun 555", "", 0),
        ("port 8, id 9, vlan 1020", "891", 891),
        ("no digits", "", 0),
        (None, None, 0),
    ]
    texts = _eval(spark, site_id_text, [c[0] for c in cases], "string")
    numbers = _eval(spark, lambda c: site_id_number(site_id_text(c)), [c[0] for c in cases], "string")
    assert texts == [c[1] for c in cases]
    assert numbers == [c[2] for c in cases]


def test_scalar_rules(spark):
    assert _eval(spark, sanitize_text, ["Caída, ñ-1: ok"], "string") == ["Cada 1: ok"]
    assert _eval(spark, strip_quotes, ["it's \"up\"", None], "string") == ["its up", None]
    df = spark.createDataFrame([(0, 5400), (0, -10), (0, None)], "s long, c long")
    assert [r[0] for r in df.select(duration_hours(F.col("s"), F.col("c"))).collect()] == [1.5, 0.0, 0.0]
    assert _eval(spark, fault_type_id, ["Física", "Fisica", "Revision", "Revisión", None], "string") == [2, 5, 4, 5, 5]
    assert _eval(spark, criticality_id, [1000, 2000, 3000, 4000, None], "int") == [1, 2, 3, 1, 1]
    assert _eval(spark, truncate_to_long, [2.9, -2.9, float("nan"), None], "double") == [2, -2, None, None]
    assert _eval(spark, coerce_long, ["99.5", "x", "", None], "string") == [99, 0, 0, 0]
