"""Entry points: each job or report as a function of ``(spark, base)``.

``base`` is a folder holding one Parquet dataset per input table.  Runs use
the default :class:`~nodepulse.config.RunConfig`; call the functions in
:mod:`nodepulse.plans` directly to pass other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse import schemas
from nodepulse.config import SPAN_END, SPAN_START, RunConfig
from nodepulse.plans import capacity, history, inventory, learning, lookups, outages, people, pipelines, reports, schedule, service_levels, sketches, snapshots, status, tickets, timeline
from nodepulse.session import scratch_path
from nodepulse.streaming import continuous, ticked
from nodepulse.sources.tables import Tables


def _warehouse(spark: SparkSession, label: str) -> pipelines.Warehouse:
    """A fresh warehouse for one run's tables."""
    return pipelines.Warehouse(spark, scratch_path(spark, label))


def node_health_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.node_health_snapshot(Tables(spark, base), RunConfig())


def node_health_snapshot_keep_unpaired(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.node_health_snapshot(Tables(spark, base), RunConfig(), keep_unpaired=True)


def cpu_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.cpu_snapshot(Tables(spark, base), RunConfig())


def interface_traffic_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.interface_traffic_snapshot(Tables(spark, base), RunConfig())


def interface_error_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.interface_error_snapshot(Tables(spark, base), RunConfig())


def feed_counts(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.feed_counts(Tables(spark, base), RunConfig())


def latest_response_per_node(spark: SparkSession, base: str) -> DataFrame:
    return lookups.latest_response_per_node(Tables(spark, base), RunConfig())


def node_last_seen(spark: SparkSession, base: str) -> DataFrame:
    return lookups.node_last_seen(Tables(spark, base), RunConfig())


def response_cpu_band_join(spark: SparkSession, base: str) -> DataFrame:
    return lookups.response_cpu_band_join(Tables(spark, base), RunConfig())


def silent_nodes(spark: SparkSession, base: str) -> DataFrame:
    return lookups.silent_nodes(Tables(spark, base), RunConfig())


def silent_interfaces(spark: SparkSession, base: str) -> DataFrame:
    return lookups.silent_interfaces(Tables(spark, base), RunConfig())


def current_node_status(spark: SparkSession, base: str) -> DataFrame:
    return status.current_node_status(Tables(spark, base).status_log)


def node_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return status.node_status_changes(Tables(spark, base), RunConfig())


def node_health_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    return status.node_health_batch_counts(Tables(spark, base), RunConfig())


def purge_status_log(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the stored status log without rows older than a day."""
    t, cfg, wh = Tables(spark, base), RunConfig(), _warehouse(spark, "purge-status-log")
    pipelines.seed_status_log(wh, t.status_log)
    return pipelines.rewrite_status_log(
        wh.status_log(), lambda log: status.purge_expired(log, "changed_at", cfg.ttl_seconds, cfg.as_of)
    )


def delete_foreign_node_status(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the stored status log without nodes of other tenants."""
    t, cfg, wh = Tables(spark, base), RunConfig(), _warehouse(spark, "delete-foreign-status")
    pipelines.seed_status_log(wh, t.status_log)
    return pipelines.rewrite_status_log(wh.status_log(), lambda log: status.delete_foreign_status(log, t.node_props, cfg.tenant))


def merge_node_status_state(spark: SparkSession, base: str) -> DataFrame:
    """Store each node's current status, then merge a run's changes into it."""
    t, cfg, wh = Tables(spark, base), RunConfig(), _warehouse(spark, "merge-status-state")
    state = wh.result("state", "node_status", schemas.STATUS_COLUMNS)
    state.replace(status.current_node_status(t.status_log))
    return pipelines.merge_status_state_job(state, status.node_status_changes(t, cfg), cfg.as_of)


def ticket_facts(spark: SparkSession, base: str) -> DataFrame:
    return tickets.ticket_facts(Tables(spark, base), RunConfig())


def site_ids_from_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return tickets.site_ids_from_descriptions(Tables(spark, base), RunConfig())


def tickets_without_site(spark: SparkSession, base: str) -> DataFrame:
    return tickets.tickets_without_site(Tables(spark, base), RunConfig())


def fault_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return tickets.fault_category_counts(Tables(spark, base), RunConfig())


def newest_tenant_tickets(spark: SparkSession, base: str) -> DataFrame:
    return tickets.newest_tenant_tickets(Tables(spark, base), RunConfig())


def ticket_duration_by_fault_type(spark: SparkSession, base: str) -> DataFrame:
    return tickets.ticket_duration_by_fault_type(Tables(spark, base), RunConfig())


def ticket_outage_by_site(spark: SparkSession, base: str) -> DataFrame:
    return tickets.ticket_outage_by_site(Tables(spark, base), RunConfig())


def ticket_volume_hourly(spark: SparkSession, base: str) -> DataFrame:
    return tickets.ticket_volume_hourly(Tables(spark, base), RunConfig())


def clean_leads(spark: SparkSession, base: str) -> DataFrame:
    return people.clean_leads(Tables(spark, base).leads)


def reconcile_bp(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return people.reconcile(t.bp_records, t.bp_master)


def interface_traffic_hourly(spark: SparkSession, base: str) -> DataFrame:
    return reports.interface_traffic_hourly(Tables(spark, base), RunConfig())


def top_talker_interfaces(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_talker_interfaces(Tables(spark, base), RunConfig())


def interface_errors_hourly(spark: SparkSession, base: str) -> DataFrame:
    return reports.interface_errors_hourly(Tables(spark, base), RunConfig())


def interface_utilization_peaks(spark: SparkSession, base: str) -> DataFrame:
    return reports.interface_utilization_peaks(Tables(spark, base), RunConfig())


def tenant_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    return reports.tenant_health_hourly(Tables(spark, base), RunConfig())


def node_availability_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.node_availability_daily(Tables(spark, base), RunConfig())


def node_outage_intervals(spark: SparkSession, base: str) -> DataFrame:
    return reports.node_outage_intervals(Tables(spark, base), RunConfig())


def node_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return reports.node_reporting_gaps(Tables(spark, base), RunConfig())


def memory_pressure_nodes(spark: SparkSession, base: str) -> DataFrame:
    return reports.memory_pressure_nodes(Tables(spark, base), RunConfig())


def response_time_outliers(spark: SparkSession, base: str) -> DataFrame:
    return reports.response_time_outliers(Tables(spark, base), RunConfig())


def sample_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.sample_quality_report(Tables(spark, base), RunConfig())


def approx_reporting_nodes_hourly(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_reporting_nodes_hourly(Tables(spark, base), RunConfig())


def approx_interfaces_per_node(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_interfaces_per_node(Tables(spark, base), RunConfig())


def approx_response_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_response_time_quantiles(Tables(spark, base), RunConfig())


def interface_p95_bps_daily(spark: SparkSession, base: str) -> DataFrame:
    return sketches.interface_p95_bps_daily(Tables(spark, base), RunConfig())


def approx_heavy_interfaces(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_heavy_interfaces(Tables(spark, base), RunConfig())


def backfill_node_health(spark: SparkSession, base: str) -> DataFrame:
    rows = history.backfill_node_health(Tables(spark, base), RunConfig())
    return pipelines.backfill_history(_warehouse(spark, "backfill-node-health"), "node_health", rows, history.NODE_HEALTH_SCHEDULE.times).read()


def backfill_interface_traffic(spark: SparkSession, base: str) -> DataFrame:
    rows = history.backfill_interface_traffic(Tables(spark, base), RunConfig())
    return pipelines.backfill_history(_warehouse(spark, "backfill-traffic"), "traffic", rows, history.INTERFACE_SCHEDULE.times).read()


def history_retention_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Build the node health history of the whole schedule, then drop run times over a day before its end."""
    cfg = RunConfig(as_of=history.NODE_HEALTH_SCHEDULE.last_tick)
    rows = history.backfill_node_health(Tables(spark, base), cfg)
    table = pipelines.backfill_history(_warehouse(spark, "retention-sweep"), "node_health", rows, history.NODE_HEALTH_SCHEDULE.times)
    table.expire_before(pipelines.expiry_cutoff(cfg))
    return table.read()


def replay_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Status changes of every run time; the log that they leave is stored beside them."""
    t, cfg, wh = Tables(spark, base), RunConfig(), _warehouse(spark, "replay-status")
    emitted = history.replay_status_changes(t, cfg)
    return pipelines.replay_status_job(wh, t.status_log, emitted, history.NODE_HEALTH_SCHEDULE.last_tick, cfg.ttl_seconds)


def flapping_nodes(spark: SparkSession, base: str) -> DataFrame:
    return history.flapping_nodes(Tables(spark, base), RunConfig())


def refresh_node_health_view(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the stored node health result in a fresh warehouse and read it back."""
    t, cfg = Tables(spark, base), RunConfig()
    wh = pipelines.Warehouse(spark, scratch_path(spark, "refresh-node-health"))
    view = wh.result("view", "node_health", schemas.NODE_HEALTH_COLUMNS)
    return pipelines.refresh_view(view, lambda: snapshots.node_health_snapshot(t, cfg))


def batch_audit_copy(spark: SparkSession, base: str) -> DataFrame:
    """Run the four snapshot jobs into a fresh warehouse and count each audit copy."""
    t, cfg = Tables(spark, base), RunConfig()
    wh = pipelines.Warehouse(spark, scratch_path(spark, "batch-audit"))
    counts = None
    for name in pipelines.SNAPSHOTS:
        pipelines.run_snapshot_job(t, cfg, wh, name)
        c = wh.audit(name).read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("target"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def scheduled_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run all polling and ticket jobs over the telemetry span into a fresh warehouse and report each run."""
    return schedule.run_period(Tables(spark, base), RunConfig(), _warehouse(spark, "scheduled-runs"), SPAN_START, SPAN_END)


def ingest_response_samples(spark: SparkSession, base: str) -> DataFrame:
    """Load the response feed into a typed table in a fresh folder and read it back."""
    out = scratch_path(spark, "ingest-response")
    pipelines.ingest_response_samples(spark, base, out)
    return spark.read.parquet(out).select(*schemas.INPUT_SCHEMAS["response_samples"].fieldNames())


def _ticked(spark: SparkSession, base: str, job: str, log_status: bool = False) -> ticked.TickedStream:
    root = scratch_path(spark, f"stream-{job}")
    stream = ticked.TickedStream(spark, Tables(spark, base), job, root, log_status=log_status)
    stream.run(base, f"{root}/_checkpoint")
    return stream


def stream_node_health(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "node_health").result()


def stream_cpu_response_health(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "node_health_keep_unpaired", log_status=True).result()


def stream_cpu_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "cpu").result()


def stream_traffic_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "traffic").result()


def stream_error_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "errors").result()


def stream_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return _ticked(spark, base, "node_health", log_status=True).emitted.read()


def stream_response_cpu_pairs(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-pairs")
    return continuous.PairStream(spark, root).run(base, f"{root}/_checkpoint")


def stream_ticket_facts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-tickets")
    return continuous.stream_ticket_facts(spark, base, f"{root}/facts", f"{root}/_checkpoint")


def stream_node_sessions(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-sessions")
    return continuous.SessionStream(spark, root).run(base, f"{root}/_checkpoint")


def stream_error_bursts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-bursts")
    return continuous.ErrorBurstStream(spark, root).run(base, f"{root}/_checkpoint")


def traffic_forecast(spark: SparkSession, base: str) -> DataFrame:
    return learning.traffic_forecast(Tables(spark, base), RunConfig())


def traffic_anomaly_detector(spark: SparkSession, base: str) -> DataFrame:
    return learning.traffic_anomaly_detector(Tables(spark, base), RunConfig())


def ticket_fault_classifier(spark: SparkSession, base: str) -> DataFrame:
    return learning.ticket_fault_classifier(Tables(spark, base), RunConfig())


def node_outage_predictor(spark: SparkSession, base: str) -> DataFrame:
    return learning.node_outage_predictor(Tables(spark, base), RunConfig())


def final_status_log(spark: SparkSession, base: str) -> DataFrame:
    """The status log kept after replaying the status job over the node health schedule."""
    t, cfg = Tables(spark, base), RunConfig()
    return history.final_status_log(t, cfg, history.replay_status_changes(t, cfg))


def interface_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    return capacity.interface_traffic_daily(Tables(spark, base), RunConfig())


def link_capacity_outlook(spark: SparkSession, base: str) -> DataFrame:
    return capacity.link_capacity_outlook(Tables(spark, base))


def tenant_sla_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return service_levels.tenant_sla_report(t.status_log, t.node_props)


def inventory_audit(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_audit(Tables(spark, base))


def ticket_backlog_by_age(spark: SparkSession, base: str) -> DataFrame:
    return tickets.ticket_backlog_by_age(Tables(spark, base), RunConfig())


def repeat_incidents(spark: SparkSession, base: str) -> DataFrame:
    return tickets.repeat_incidents(Tables(spark, base), RunConfig())


def mass_outages(spark: SparkSession, base: str) -> DataFrame:
    return outages.mass_outages(Tables(spark, base), RunConfig())


def nodes_failing_together(spark: SparkSession, base: str) -> DataFrame:
    return outages.nodes_failing_together(Tables(spark, base), RunConfig())


def node_timeline(spark: SparkSession, base: str) -> DataFrame:
    return timeline.node_timeline(Tables(spark, base), RunConfig())


def load_audit(spark: SparkSession, base: str) -> DataFrame:
    return timeline.load_audit(Tables(spark, base), RunConfig())
