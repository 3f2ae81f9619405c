"""Approximate reports stay within their stated error of brute-force exact answers."""

import math

import pytest

from nodepulse import jobs
from tests.conftest import duck

TRAFFIC_LOCAL = "CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR"
SPAN = "BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-03 06:00:00'"


def _close_count(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_reporting_nodes_hourly(spark, base):
    got = {(r.feed, r.hour): r.nodes for r in jobs.approx_reporting_nodes_hourly(spark, base).collect()}
    con = duck(base)
    exact = {}
    for feed, table, ts in [
        ("response", "response_samples", "sampled_at"),
        ("cpu", "cpu_samples", "sampled_at"),
        ("traffic", "traffic_samples", TRAFFIC_LOCAL),
        ("errors", "error_samples", "sampled_at"),
    ]:
        sql = (
            f"SELECT date_trunc('hour', t) AS h, count(DISTINCT node_id) FROM "
            f"(SELECT node_id, {ts} AS t FROM {table}) WHERE t {SPAN} GROUP BY 1"
        )
        for h, n in con.execute(sql).fetchall():
            exact[(feed, h)] = n
    assert set(got) == set(exact)
    assert all(_close_count(got[k], exact[k]) for k in exact)


def test_interfaces_per_node(spark, base):
    got = {r.node_id: r.interfaces for r in jobs.approx_interfaces_per_node(spark, base).collect()}
    exact = dict(duck(base).execute("SELECT node_id, count(DISTINCT interface_id) FROM traffic_samples GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(_close_count(got[k], exact[k]) for k in exact)


def _rank_ok(value, values, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(positions) and any(abs(p - target) <= tol for p in positions)


def test_response_time_quantiles(spark, base):
    got = jobs.approx_response_time_quantiles(spark, base).collect()
    rows = duck(base).execute(
        f"SELECT node_id, CAST(sampled_at AS DATE), list(avg_response_time ORDER BY avg_response_time) "
        f"FROM response_samples WHERE sampled_at {SPAN} AND avg_response_time IS NOT NULL "
        f"AND NOT isnan(avg_response_time) GROUP BY 1, 2"
    ).fetchall()
    exact = {(n, d): v for n, d, v in rows}
    assert {(r.node_id, r.day) for r in got} == set(exact)
    for r in got:
        values = exact[(r.node_id, r.day)]
        assert r.samples == len(values)
        assert _rank_ok(r.p50, values, 0.5) and _rank_ok(r.p95, values, 0.95)


def test_p95_bps_daily(spark, base):
    got = jobs.interface_p95_bps_daily(spark, base).collect()
    rows = duck(base).execute(
        f"SELECT interface_id, CAST(t AS DATE), count(*), "
        f"list(i ORDER BY i) FILTER (WHERE i IS NOT NULL AND NOT isnan(i)), "
        f"list(o ORDER BY o) FILTER (WHERE o IS NOT NULL AND NOT isnan(o)) "
        f"FROM (SELECT interface_id, in_avg_bps AS i, out_avg_bps AS o, {TRAFFIC_LOCAL} AS t FROM traffic_samples) "
        f"WHERE t {SPAN} GROUP BY 1, 2"
    ).fetchall()
    exact = {(k, d): (n, i or [], o or []) for k, d, n, i, o in rows if (i or o)}
    assert {(r.interface_id, r.day) for r in got} == set(exact)
    for r in got:
        n, ins, outs = exact[(r.interface_id, r.day)]
        assert r.samples == n
        assert (r.p95_in is None) == (not ins) and (r.p95_out is None) == (not outs)
        assert not ins or _rank_ok(r.p95_in, ins, 0.95)
        assert not outs or _rank_ok(r.p95_out, outs, 0.95)


def test_heavy_interfaces(spark, base):
    got = {(r.day, r.interface_id): r.share_estimate for r in jobs.approx_heavy_interfaces(spark, base).collect()}
    rows = duck(base).execute(
        f"WITH b AS (SELECT CAST(t AS DATE) AS day, interface_id, "
        f"COALESCE(CASE WHEN isnan(i) THEN NULL ELSE i END, 0) + COALESCE(CASE WHEN isnan(o) THEN NULL ELSE o END, 0) AS bytes "
        f"FROM (SELECT interface_id, in_total_bytes AS i, out_total_bytes AS o, {TRAFFIC_LOCAL} AS t FROM traffic_samples) "
        f"WHERE t {SPAN}), per AS (SELECT day, interface_id, sum(bytes) AS b FROM b GROUP BY 1, 2) "
        f"SELECT day, interface_id, b / sum(b) OVER (PARTITION BY day) FROM per"
    ).fetchall()
    exact = {(d, k): s for d, k, s in rows}
    for key, share in exact.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005
