"""Sink behaviour: idempotent reruns, expiry, atomic refresh, exports and validation."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from nodepulse.config import RunConfig
from nodepulse.plans import people, pipelines, snapshots, status
from nodepulse.plans.pipelines import Warehouse
from nodepulse.schemas import INPUT_SCHEMAS, NODE_HEALTH_COLUMNS, as_struct
from nodepulse.sources.files import read_csv_back
from nodepulse.sources.stored import SwappedTable, by_run, run_key
from nodepulse.sources.tables import SchemaMismatch, Tables


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="nodepulse-wh-"))


def test_rerun_replaces_its_rows(spark, sf0001, warehouse):
    t, cfg = Tables(spark, sf0001), RunConfig()
    pipelines.seed_status_log(warehouse, t.status_log)
    first = pipelines.run_snapshot_job(t, cfg, warehouse, "node_health")
    again = pipelines.run_snapshot_job(t, cfg, warehouse, "node_health")
    assert first["rows"] == again["rows"] > 0
    assert warehouse.fact("node_health").read().count() == first["rows"]
    assert warehouse.history("node_health").read().count() == first["rows"]
    assert again["changed"] == first["changed"]
    log_rows = warehouse.status_log().read().where(F.col("changed_at") == F.lit(cfg.as_of).cast("timestamp_ntz"))
    assert log_rows.count() == first["changed"]


def test_history_expires_whole_runs(spark, sf0001, warehouse):
    t = Tables(spark, sf0001)
    early = RunConfig(as_of="2026-03-02 01:00:00")
    late = RunConfig(as_of="2026-03-03 01:00:01")
    for cfg in (early, late):
        pipelines.run_snapshot_job(t, cfg, warehouse, "cpu")
    kept = warehouse.history("cpu").read().select("ingested_at").distinct().collect()
    assert [r.ingested_at for r in kept] == [dt.datetime(2026, 3, 3, 1, 0, 1)]
    assert warehouse.fact("cpu").partitions() == {run_key(early.as_of), run_key(late.as_of)}


def test_expiry_keeps_boundary_and_null_rows(spark, warehouse):
    # Made-up status rows around a 24 h cut-off.
    rows = spark.createDataFrame(
        [(1, 100, "2026-03-02 12:00:00"), (2, 0, "2026-03-02 11:59:59.999999"), (3, 50, None), (4, 100, "2026-03-03 11:00:00")],
        "node_id long, status long, changed_at string",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    pipelines.seed_status_log(warehouse, rows)
    kept = pipelines.rewrite_status_log(warehouse.status_log(), lambda log: status.purge_expired(log, "changed_at", 86400, "2026-03-03 12:00:00"))
    assert sorted(r.node_id for r in kept.collect()) == [1, 3, 4]


def test_refresh_failure_keeps_previous_result(spark, sf0001, warehouse):
    t, cfg = Tables(spark, sf0001), RunConfig()
    view = warehouse.result("view", "node_health", NODE_HEALTH_COLUMNS)
    before = pipelines.refresh_view(view, lambda: snapshots.node_health_snapshot(t, cfg)).count()

    def broken():
        return snapshots.node_health_snapshot(t, cfg).withColumn("node_id", F.raise_error(F.lit("refresh failed")))

    with pytest.raises(Exception):
        pipelines.refresh_view(view, broken)
    assert view.read().count() == before


def test_reconcile_export_round_trips(spark, sf0001):
    t = Tables(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="nodepulse-csv-"), "flagged")
    counts = pipelines.run_reconcile_job(t, out)
    flagged = people.reconcile(t.bp_records, t.bp_master)
    back = read_csv_back(spark, out, flagged.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, flagged.collect()), key=str)
    total = {r.revision: r.rows for r in counts.collect()}
    assert total.get("SI", 0) == flagged.where(F.col("revision") == "SI").count()


def test_reconcile_keeps_quotes_and_spaces(spark):
    # Made-up review rows with quotes and padding that the export must keep.
    records = spark.createDataFrame(
        [(" 3000000001", 'Ana "La" Ruiz', None, "x", "1.0", "d")], "bp string, full_name string, branch string, product string, amount string, review_date string"
    )
    master = spark.createDataFrame([("3000000001", "A")], "customer_number string, segment string")
    out = os.path.join(tempfile.mkdtemp(prefix="nodepulse-csv-"), "flagged")
    flagged = people.reconcile(records, master)
    pipelines.write_csv(flagged, out)
    back = read_csv_back(spark, out, flagged.schema).collect()[0]
    assert back.bp == " 3000000001" and back.full_name == 'Ana "La" Ruiz' and back.branch == "SIN INFORMACION"
    assert back.revision is None


def test_leads_fail_on_junk_and_write_nothing(spark, warehouse):
    # Made-up lead with a digit-text field that is not a whole number.
    leads = spark.createDataFrame(
        [(1, "a", None, None, None, "12x", *[None] * 9, dt.datetime(2026, 3, 2))], INPUT_SCHEMAS["leads"]
    )

    class OneTable:
        def __init__(self, df):
            self.leads, self.spark = df, df.sparkSession

    with pytest.raises(Exception):
        pipelines.run_leads_job(OneTable(leads), warehouse)
    assert not SwappedTable(spark, warehouse.path("typed", "leads"), people.clean_leads(leads).schema).exists()


def test_ticket_job_rejects_short_lookback(spark, sf0001, warehouse):
    t = Tables(spark, sf0001)
    with pytest.raises(ValueError):
        pipelines.run_ticket_job(t, RunConfig(ticket_lookback_seconds=300, ticket_cadence_seconds=3600), warehouse)
    out = pipelines.run_ticket_job(t, RunConfig(as_of="2026-03-02 12:00:00", ticket_lookback_seconds=3600, ticket_cadence_seconds=3600), warehouse)
    assert out["rows"] >= out["without_site"] >= 0


def test_append_rows_adds_and_empty_batch_adds_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="nodepulse-append-"), "t")
    from nodepulse.sources.sinks import append_rows

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    append_rows(rows, path)
    append_rows(rows.limit(0), path)
    append_rows(rows, path, fields=["id", "v"])
    assert spark.read.parquet(path).count() == 4


def test_empty_batch_replaces_audit_copy(spark, warehouse):
    from nodepulse.sources.sinks import write_batch_audit

    schema = spark.createDataFrame([], "id long, ingested_at timestamp_ntz").schema
    audit = SwappedTable(spark, warehouse.path("audit", "x"), schema)
    assert write_batch_audit(spark.createDataFrame([(1, dt.datetime(2026, 3, 2))], schema), audit).count() == 1
    assert write_batch_audit(spark.createDataFrame([], schema), audit).count() == 0


def test_rerun_that_finds_nothing_replaces_its_rows(spark, warehouse):
    from nodepulse.sources.sinks import dual_write

    at = dt.datetime(2026, 3, 2, 12)
    tables = warehouse.fact("node_health"), warehouse.history("node_health")
    dual_write(_health(spark, (1, at), (2, at)), *tables, str(at))
    dual_write(_health(spark), *tables, str(at))
    assert [t.read().count() for t in tables] == [0, 0] and tables[0].partitions() == {run_key(at)}


def test_rerun_of_status_job_logs_nothing_new(spark, sf0001, warehouse):
    """Nodes last logged over a day ago are purged by the run, and a rerun must not take them for new."""
    t, cfg = Tables(spark, sf0001), RunConfig()
    health = pipelines.SNAPSHOTS["node_health"][0](t, cfg)
    old = status.new_statuses(health).withColumn("changed_at", F.expr("timestamp_ntz '2026-03-01 11:00:00'"))
    pipelines.seed_status_log(warehouse, old)
    assert pipelines.run_snapshot_job(t, cfg, warehouse, "node_health")["changed"] == 0
    assert pipelines.run_snapshot_job(t, cfg, warehouse, "node_health")["changed"] == 0
    assert warehouse.status_log().read().count() == 0


def _health(spark, *rows):
    """Made-up node health rows of some run times; other columns are NULL."""
    schema = as_struct(NODE_HEALTH_COLUMNS)
    return spark.createDataFrame([tuple({"node_id": n, "ingested_at": at}.get(f.name) for f in schema) for n, at in rows], schema)


def test_backfill_rerun_replaces_only_its_run_times(spark, warehouse):
    early, late = dt.datetime(2026, 3, 2, 0, 4), dt.datetime(2026, 3, 3, 0, 8)
    table = pipelines.backfill_history(warehouse, "node_health", _health(spark, (1, early), (2, early), (1, late)))
    pipelines.backfill_history(warehouse, "node_health", _health(spark, (3, late), (4, late)))
    assert sorted(r.node_id for r in table.read().collect()) == [1, 2, 3, 4]
    table.expire_before(pipelines.expiry_cutoff(RunConfig(as_of="2026-03-03 00:08:00")))
    assert sorted(r.node_id for r in table.read().collect()) == [3, 4]


def test_large_run_is_written_by_several_tasks(spark, warehouse):
    at = F.lit("2026-03-02 00:04:00").cast("timestamp_ntz")
    schema = as_struct((("v", LongType()), ("ingested_at", TimestampNTZType())))
    table = by_run(spark, warehouse.path("fact", "large"), schema)
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        table.write(spark.range(200_000, numPartitions=8).select(F.xxhash64("id").alias("v"), at.alias("ingested_at")))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert table.read().count() == 200_000 and len(table.read().inputFiles()) > 1


def test_replay_stores_changes_and_log(spark, warehouse):
    def log(*rows):
        return spark.createDataFrame(rows, INPUT_SCHEMAS["status_log"])

    old, new = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2, 12)
    for _ in range(2):
        emitted = pipelines.replay_status_job(warehouse, log((1, 100, old), (2, 0, None)), log((1, 0, new)), "2026-03-02 12:00:00", 86400)
        assert [tuple(r) for r in emitted.collect()] == [(1, 0, new)]
        assert sorted(r.node_id for r in warehouse.status_log().read().collect()) == [1, 2]


def test_merging_the_same_changes_again_alters_nothing(spark, warehouse):
    columns = INPUT_SCHEMAS["status_log"]
    old, now = dt.datetime(2026, 3, 1), "2026-03-02 12:00:00"
    state = SwappedTable(spark, warehouse.path("state", "node_status"), columns)
    state.replace(spark.createDataFrame([(1, 100, old), (2, None, old)], columns))
    changes = spark.createDataFrame([(1, 0, None), (1, 50, None), (3, 100, None)], columns)
    once = sorted(map(tuple, pipelines.merge_status_state_job(state, changes, now).collect()))
    at = dt.datetime(2026, 3, 2, 12)
    assert once == [(1, 50, at), (2, None, old), (3, 100, at)]
    assert sorted(map(tuple, pipelines.merge_status_state_job(state, changes, now).collect())) == once


@pytest.mark.parametrize("change", [("avg_response_time", "mean_response_time", "double"), ("weight", "weight", "string")])
def test_ingest_fails_if_one_of_several_files_differs(spark, change):
    base = tempfile.mkdtemp(prefix="nodepulse-raw-")
    good = spark.createDataFrame([(1, dt.datetime(2026, 3, 2), *[1.0] * 6)], INPUT_SCHEMAS["response_samples"]).coalesce(1)
    old, new, kind = change
    for part in (good, good.withColumn(old, F.col(old).cast(kind)).withColumnRenamed(old, new)):
        part.write.mode("append").parquet(f"{base}/response_samples.parquet")
    with pytest.raises(SchemaMismatch):
        pipelines.ingest_response_samples(spark, base, f"{base}/typed")
    assert not os.path.exists(f"{base}/typed")
