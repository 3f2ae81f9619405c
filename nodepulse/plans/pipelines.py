"""Scheduled jobs with their sinks.

Each job resolves one ``as_of``, composes the lazy plan, persists the batch
once (it feeds several sinks), and writes to tables under a warehouse folder.
A retry of the same run replaces its own partition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import nan_to_null, site_id_text
from nodepulse.functions.time import ntz, parse_local
from nodepulse.operators.upsert import update_by_key
from nodepulse.plans import people, snapshots, status, tickets
from nodepulse.schemas import (
    CPU_COLUMNS,
    ERROR_COLUMNS,
    INPUT_SCHEMAS,
    NODE_HEALTH_COLUMNS,
    REJECTED_REVIEW_COLUMNS,
    REVIEW_COLUMNS,
    STATUS_COLUMNS,
    TICKET_COLUMNS,
    TRAFFIC_COLUMNS,
    as_struct,
)
from nodepulse.sources.files import read_delimited, write_csv
from nodepulse.sources.sinks import dual_write, write_batch_audit
from nodepulse.sources.stored import PartitionedTable, RollingTable, SwappedTable, by_run, run_key
from nodepulse.sources.tables import Tables, check_every_file, read_table, table_path

SNAPSHOTS = {
    "node_health": (snapshots.node_health_snapshot, NODE_HEALTH_COLUMNS),
    "cpu": (snapshots.cpu_snapshot, CPU_COLUMNS),
    "traffic": (snapshots.interface_traffic_snapshot, TRAFFIC_COLUMNS),
    "errors": (snapshots.interface_error_snapshot, ERROR_COLUMNS),
}


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the job tables: ``{root}/{kind}/{name}``."""

    spark: SparkSession
    root: str

    def path(self, kind: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}/{name}"

    def result(self, kind: str, name: str, columns) -> SwappedTable:
        return SwappedTable(self.spark, self.path(kind, name), as_struct(columns))

    def fact(self, name: str) -> PartitionedTable:
        return by_run(self.spark, self.path("fact", name), as_struct(SNAPSHOTS[name][1]))

    def history(self, name: str, keep_seconds: int = RunConfig.ttl_seconds) -> RollingTable:
        return RollingTable.at(self.spark, self.path("history", name), as_struct(SNAPSHOTS[name][1]), keep_seconds)

    def tickets(self) -> PartitionedTable:
        return by_run(self.spark, self.path("fact", "tickets"), as_struct(TICKET_COLUMNS), "created_at")

    def reviews(self) -> SwappedTable:
        return self.result("typed", "reviews", REVIEW_COLUMNS)

    def rejected_reviews(self) -> SwappedTable:
        return self.result("rejected", "reviews", REJECTED_REVIEW_COLUMNS)

    def audit(self, name: str) -> SwappedTable:
        return self.result("audit", name, SNAPSHOTS[name][1])

    def status_log(self) -> SwappedTable:
        """Changes of the last 24 hours, a few rows a node, so each run stores the log anew."""
        return self.result("state", "status_log", STATUS_COLUMNS)


def expiry_cutoff(cfg: RunConfig) -> _dt.datetime:
    return parse_local(cfg.as_of) - _dt.timedelta(seconds=cfg.ttl_seconds)


def seed_status_log(wh: Warehouse, log: DataFrame) -> None:
    """Load an existing status log as the starting state (once, before the first run)."""
    if not wh.status_log().exists():
        wh.status_log().replace(log)


def run_snapshot_job(t: Tables, cfg: RunConfig, wh: Warehouse, name: str) -> dict[str, int]:
    """One run of a snapshot job: fact append, history append and purge, audit copy.

    For node health, status changes are logged against the warehouse status log,
    which is purged at 24 h once everything else is stored.  A run that was
    already stored logs nothing new: the log it compared with is purged by then.
    ``extracted`` and ``filled`` are counted while the batch is written.
    """
    compute, _ = SNAPSHOTS[name]
    batch = compute(t, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    counts = Observation()
    try:
        result = {}
        log = wh.status_log()
        if name == "node_health" and run_key(cfg.as_of) not in wh.fact(name).partitions():
            known = log.read()
            log.replace(known.unionByName(status.status_changes(batch, known, cfg.as_of)))
        filled = F.count_if("is_filled")
        dual_write(batch.observe(counts, (F.count(F.lit(1)) - filled).alias("extracted"), filled.alias("filled")), wh.fact(name), wh.history(name, cfg.ttl_seconds), cfg.as_of)
        wh.history(name, cfg.ttl_seconds).expire_before(expiry_cutoff(cfg))
        write_batch_audit(batch, wh.audit(name))
        if name == "node_health":
            kept = log.replace(status.purge_expired(log.read(), "changed_at", cfg.ttl_seconds, cfg.as_of))
            result["changed"] = kept.where(F.col("changed_at") == ntz(cfg.as_of)).count()
        return {"rows": sum(counts.get.values()), **counts.get, **result}
    finally:
        batch.unpersist()


def backfill_history(wh: Warehouse, name: str, rows: DataFrame, runs: list[str] = ()) -> RollingTable:
    """Store snapshots of many run times in a job's history, each run time replacing only its own rows.

    Those of ``runs`` (run times) without rows are emptied.
    """
    table = wh.history(name)
    table.write(rows, runs, many=True)
    return table


def replay_status_job(wh: Warehouse, log: DataFrame, emitted: DataFrame, last_run: str, ttl_seconds: int) -> DataFrame:
    """Store the status changes of a replay, and the log that it leaves; returns the changes."""
    emitted = wh.result("state", "status_changes", STATUS_COLUMNS).replace(emitted)
    wh.status_log().replace(status.purge_expired(log.unionByName(emitted), "changed_at", ttl_seconds, last_run))
    return emitted


def run_ticket_job(t: Tables, cfg: RunConfig, wh: Warehouse) -> dict[str, int]:
    """Append the run's ticket facts; report how many had no site id before defaulting."""
    tickets.check_cadence(cfg)
    rows = tickets.run_window(tickets.tenant_tickets(t.help_desk, cfg), cfg)
    site = F.col("_site")
    facts = rows.select(*tickets.fact_columns(cfg, ntz(cfg.as_of)), site_id_text(F.col("description")).alias("_site"))
    counts = Observation()
    facts = facts.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(site.isNull() | (site == "")).alias("without_site"))
    wh.tickets().write(facts, [run_key(cfg.as_of)])
    return counts.get


def run_update_job(table: SwappedTable, changes: DataFrame, key: str, order_by: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the rows whose key has a change, the last one winning, and swap the table in whole."""
    return table.replace(update_by_key(table.read(), changes, key, order_by, columns))


def run_leads_job(t: Tables, wh: Warehouse) -> int:
    """Type the leads table; any digit-text value that is not a whole number fails the job first."""
    typed = people.clean_leads(t.leads)
    return SwappedTable(t.spark, wh.path("typed", "leads"), typed.schema).replace(typed).count()


def run_reconcile_job(t: Tables, out_path: str) -> DataFrame:
    """Export the flagged review file as CSV and return the count per revision value."""
    flagged = people.reconcile(t.bp_records, t.bp_master)
    write_csv(flagged, out_path)
    return people.revision_counts(flagged)


def import_review_file(spark: SparkSession, path: str, master: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Load a ``|``-delimited review file: accepted records typed and flagged, rejected ones beside them with the reason.

    Both tables are replaced whole.  Returns how many records were accepted,
    rejected and found in the master list, counted while they are written.
    """
    records = read_delimited(spark, path, INPUT_SCHEMAS["bp_records"])
    checked = people.checked_reviews(records).persist(StorageLevel.MEMORY_AND_DISK)
    accepted, rejected = people.accepted_reviews(checked, master), people.rejected_reviews(checked)
    kept, aside = Observation(), Observation()
    try:
        wh.rejected_reviews().replace(rejected.observe(aside, F.count(F.lit(1)).alias("rejected")))
        wh.reviews().replace(accepted.observe(kept, F.count(F.lit(1)).alias("accepted"), F.count_if("in_master").alias("matched")))
        return {**kept.get, **aside.get}
    finally:
        checked.unpersist()


def ingest_response_samples(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Typed response feed with NaN measures as NULL, optionally written partitioned by local sample date.

    A renamed or retyped column in any file fails the job before anything is written.
    """
    check_every_file(spark, table_path(base, "response_samples"), INPUT_SCHEMAS["response_samples"])
    raw = read_table(spark, base, "response_samples", validate=False)
    typed = raw.withColumns({c: nan_to_null(F.col(c)) for c in raw.columns if c not in ("node_id", "sampled_at")})
    if out_path is not None:
        typed.withColumn("sample_date", F.to_date("sampled_at")).write.mode("errorifexists").partitionBy(
            "sample_date"
        ).parquet(out_path)
    return typed


def refresh_view(table: SwappedTable, compute) -> DataFrame:
    """Recompute a stored result with ``compute()`` and swap it in whole; on failure the previous result stays."""
    return table.replace(compute())


def merge_status_state_job(state: SwappedTable, changes: DataFrame, as_of: str) -> DataFrame:
    """Upsert the current-status table with a run's changes and swap it in whole."""
    return state.replace(status.merge_status_state(state.read(), changes, as_of))


def rewrite_status_log(log_table: SwappedTable, transform) -> DataFrame:
    """Replace the status log with ``transform(current log)``, only once it is complete."""
    return log_table.replace(transform(log_table.read()))
