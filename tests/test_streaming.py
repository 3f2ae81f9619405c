"""Each stream, fed in arrival order over several files and restarted midway, equals its batch job."""

import datetime
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.plans import history, lookups, snapshots, status, tickets
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables
from nodepulse.streaming import continuous, ticked
from tests.conftest import normalized

FEEDS = ("response_samples", "cpu_samples", "traffic_samples", "error_samples", "help_desk")
STATIC = ("node_props", "node_catalog", "iface_catalog", "status_log")
SCHEDULE = TickSpec("2026-03-02 00:04:00", "2026-03-02 08:00:00", 240)
IF_SCHEDULE = TickSpec("2026-03-02 00:05:00", "2026-03-02 08:00:00", 300)


def _write_parts(src, dest_dir, parts, first, last):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest_dir, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def split(sf0001):
    """Copies of the tables as folders; the feeds in four files, only the first two present at first."""
    dest = tempfile.mkdtemp(prefix="nodepulse-stream-")
    for name in STATIC:
        _write_parts(os.path.join(sf0001, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"), 1, 0, 1)
    for name in FEEDS:
        _write_parts(os.path.join(sf0001, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"), 4, 0, 2)

    def complete():
        for name in FEEDS:
            _write_parts(os.path.join(sf0001, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"), 4, 2, 4)

    return dest, complete


def _same(a, b):
    assert normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


def test_streams_resume_and_equal_batch(spark, split, sf0001):
    base, complete = split
    root = tempfile.mkdtemp(prefix="nodepulse-streams-")
    t = Tables(spark, base)
    nh = ticked.TickedStream(spark, t, "node_health", f"{root}/nh", schedule=SCHEDULE, log_status=True)
    cpu = ticked.TickedStream(spark, t, "cpu", f"{root}/cpu", schedule=IF_SCHEDULE)
    pairs = continuous.PairStream(spark, f"{root}/pairs")
    sess = continuous.SessionStream(spark, f"{root}/sessions")
    bursts = continuous.ErrorBurstStream(spark, f"{root}/bursts", threshold=10.0)
    facts = f"{root}/tickets"

    def run_all():
        nh.run(base, f"{root}/nh/_ck", max_files_per_trigger=1)
        cpu.run(base, f"{root}/cpu/_ck", max_files_per_trigger=1)
        pairs.run(base, f"{root}/pairs/_ck", max_files=1)
        sess.run(base, f"{root}/sessions/_ck", max_files=1)
        bursts.run(base, f"{root}/bursts/_ck", max_files=1)
        return continuous.stream_ticket_facts(spark, base, facts, f"{root}/tickets_ck")

    run_all()
    complete()
    ticket_rows = run_all()

    full = Tables(spark, sf0001)
    cfg = RunConfig()
    _same(nh.result(), history.backfill_node_health(full, cfg, SCHEDULE))
    _same(nh.emitted.read(), history.replay_status_changes(full, cfg, SCHEDULE))
    _same(cpu.result(), snapshots.cpu_snapshot(full, cfg, IF_SCHEDULE))
    _same(pairs.result(), lookups.response_cpu_band_join(full, cfg))
    expected_tickets = tickets.tenant_tickets(full.help_desk, cfg).select(*tickets.fact_columns(cfg, None))
    _same(ticket_rows, expected_tickets)

    ts = F.col("sampled_at")
    in_range = full.response_samples.where(
        (ts >= F.lit(continuous.SESSION_START).cast("timestamp_ntz")) & (ts <= F.lit(continuous.SESSION_END).cast("timestamp_ntz"))
    )
    _same(sess.result(), continuous.sessions(in_range, cfg.lookback_seconds))
    _same(bursts.result(), _batch_bursts(full, 10.0))
    assert len(nh.fact.partitions()) == SCHEDULE.count
    _same(nh.history.read(), nh.result())
    replayed = t.status_log.unionByName(nh.emitted.read())
    _same(nh.status_log.read(), status.purge_expired(replayed, "changed_at", cfg.ttl_seconds, SCHEDULE.last_tick))


def _batch_bursts(t, threshold):
    from nodepulse.config import SPAN_END, SPAN_START
    from nodepulse.functions.scalars import nan_to_null

    rows = t.error_samples.where(
        (F.col("sampled_at") >= F.lit(SPAN_START).cast("timestamp_ntz")) & (F.col("sampled_at") <= F.lit(SPAN_END).cast("timestamp_ntz"))
    )
    zero = F.lit(0.0)
    errs = sum(F.coalesce(nan_to_null(F.col(c)), zero) for c in ("in_errors", "out_errors", "crc_align_errors"))
    start = F.window(F.col("sampled_at").cast("timestamp"), "300 seconds").start.cast("timestamp_ntz")
    agg = rows.groupBy("interface_id", start.alias("window_start")).agg(F.sum(errs).alias("errors"), F.count(F.lit(1)).alias("samples"))
    return agg.where(F.col("errors") >= threshold)


def test_late_rows_extend_and_bridge_sessions(spark):
    # Made-up response rows: two sessions, then late rows that first extend and then join them.
    import datetime as dt

    from nodepulse.schemas import INPUT_SCHEMAS

    t0 = dt.datetime(2026, 3, 2, 1, 0, 0)

    def rows(*offsets, node=7):
        return spark.createDataFrame(
            [(node, t0 + dt.timedelta(seconds=o), 1.0, 2.0, 1.5, 0.0, 100.0, 1.0) for o in offsets],
            INPUT_SCHEMAS["response_samples"],
        )

    stream = continuous.SessionStream(spark, tempfile.mkdtemp(prefix="nodepulse-sessions-"))
    stream.process(rows(0, 100, 1000, 1100, node=7).unionByName(rows(0, node=8)), 0)
    assert sorted((r.node_id, r.samples) for r in stream.result().collect()) == [(7, 2), (7, 2), (8, 1)]
    stream.process(rows(400), 1)
    got = sorted((r.session_start, r.session_end, r.samples) for r in stream.result().where("node_id = 7").collect())
    assert got == [(t0, t0 + dt.timedelta(seconds=400), 3), (t0 + dt.timedelta(seconds=1000), t0 + dt.timedelta(seconds=1100), 2)]
    stream.process(rows(700), 2)
    got = [(r.session_start, r.session_end, r.samples) for r in stream.result().where("node_id = 7").collect()]
    assert got == [(t0, t0 + dt.timedelta(seconds=1100), 6)]
    assert stream.result().where("node_id = 8").count() == 1


def test_pairs_survive_batches_of_one_feed_and_empty_ones(spark):
    """Made-up rows: the responses of a node arrive first, nothing next, and its CPU rows last."""
    stream = continuous.PairStream(spark, tempfile.mkdtemp(prefix="nodepulse-pairs-"))
    columns = "_feed string, node_id long, sampled_at timestamp_ntz, avg_response_time double, availability double, cpu_sampled_at timestamp_ntz, avg_load double, percent_memory_used double"
    first, later = datetime.datetime(2026, 3, 2, 23, 59, 0), datetime.datetime(2026, 3, 3, 0, 1, 0)
    stream.process(spark.createDataFrame([("r", 1, first, 5.0, 100.0, None, None, None)], columns), 0)
    stream.process(spark.createDataFrame([], columns), 1)
    stream.process(spark.createDataFrame([("c", 1, None, None, None, later, 7.0, 8.0)], columns), 2)
    assert [tuple(r) for r in stream.result().collect()] == [(1, first, later, 5.0, 100.0, 7.0, 8.0)]


def test_pairs_are_stored_by_the_tasks_that_find_them(spark):
    """Made-up rows: bringing all pairs of a batch together would move far more than the samples."""
    stream = continuous.PairStream(spark, tempfile.mkdtemp(prefix="nodepulse-pairs-"))
    at = "timestamp_ntz'2026-03-02 12:00:00'"
    responses = spark.range(400).selectExpr("'r' _feed", "id node_id", f"{at} sampled_at", "5D avg_response_time", "100D availability")
    loads = spark.range(400).selectExpr("'c' _feed", "id node_id", f"{at} cpu_sampled_at", "7D avg_load", "8D percent_memory_used")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # A repeated batch replaces its pairs.
            stream.process(responses.unionByName(loads, allowMissingColumns=True), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert stream.result().count() == 400
    assert stream.pairs.read().select(F.input_file_name()).distinct().count() > 1
