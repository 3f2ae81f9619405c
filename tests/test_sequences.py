"""Chunked run and gap detection equals a plain ordered scan, across chunk boundaries."""

import datetime as dt
import random

from pyspark.sql import functions as F

from nodepulse.operators.sequences import consecutive_gaps, islands

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _series(seed=7, keys=(1, 2, 3), n=300):
    rnd = random.Random(seed)
    rows = []
    for k in keys:
        t = T0
        for _ in range(n if k == 1 else n // 10):
            t += dt.timedelta(seconds=rnd.choice([5, 20, 40, 61, 130, 400]), microseconds=rnd.randrange(0, 999_999))
            rows.append((k, t, rnd.random() < 0.6, rnd.random() * 100))
    return rows


def _expected_islands(rows, joins_seconds=None):
    out = []
    by_key = {}
    for k, t, m, v in sorted(rows):
        by_key.setdefault(k, []).append((t, m, v))
    for k, seq in by_key.items():
        cur = None
        prev_t = None
        for t, m, v in seq:
            linked = cur is not None and (joins_seconds is None or (t - prev_t).total_seconds() <= joins_seconds)
            if m and linked:
                cur[2] = t
                cur[3] += 1
                cur[4] = max(cur[4], v)
            elif m:
                if cur:
                    out.append(tuple(cur))
                cur = [k, t, t, 1, v]
            else:
                if cur:
                    out.append(tuple(cur))
                cur = None
            prev_t = t
        if cur:
            out.append(tuple(cur))
    return sorted(out)


def test_islands_match_plain_scan(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, m boolean, v double")
    got = islands(df, ["k"], "ts", F.col("m"), aggregates={"peak": ("max", F.col("v"))}, chunk_seconds=60)
    got = sorted((r.k, r.first_ts, r.last_ts, r.rows, r.peak) for r in got.collect())
    assert got == _expected_islands(rows)


def test_sessions_with_join_rule_match_plain_scan(spark):
    rows = [(k, t, True, v) for k, t, _, v in _series(seed=3)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, m boolean, v double")

    def within(prev, cur):
        return (F.unix_micros(cur.cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) <= 100 * 1_000_000

    got = islands(df, ["k"], "ts", F.col("m"), joins=within, aggregates={"peak": ("max", F.col("v"))}, chunk_seconds=120)
    got = sorted((r.k, r.first_ts, r.last_ts, r.rows, r.peak) for r in got.collect())
    assert got == _expected_islands(rows, joins_seconds=100)


def test_gaps_match_plain_scan(spark):
    rows = _series(seed=11)
    df = spark.createDataFrame([(k, t) for k, t, _, _ in rows], "k long, ts timestamp_ntz")
    got = sorted(tuple(r) for r in consecutive_gaps(df, ["k"], "ts", 100, chunk_seconds=90).collect())
    want = []
    by_key = {}
    for k, t, _, _ in sorted(rows):
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        for a, b in zip(ts, ts[1:]):
            if (b - a) > dt.timedelta(seconds=100):
                want.append((k, a, b, int((b - a).total_seconds())))
    assert got == sorted(want)
