"""Node status log: current state, change detection, expiry, deletion and upsert.

The status log holds ``(node_id, status, changed_at)`` rows appended by the
node health job whenever a node's availability (truncated to a whole
percent) differs from its last logged status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import truncate_to_long
from nodepulse.functions.time import ntz, shift_time
from nodepulse.operators.aggregates import current_state
from nodepulse.operators.joins import attach_previous_state
from nodepulse.plans.snapshots import node_health_snapshot
from nodepulse.schemas import STATUS_COLUMNS
from nodepulse.sources.tables import Tables

STATUS_NAMES = [name for name, _ in STATUS_COLUMNS]


def current_node_status(log: DataFrame) -> DataFrame:
    """One row per node: a NULL-time row if any, else one at the newest time.

    Among tied rows the largest status is taken (NULL last), a fixed rule so
    reruns agree.
    """
    return current_state(log, ["node_id"], "changed_at", F.col("status").desc_nulls_last()).select(*STATUS_NAMES)


def visible_log(log: DataFrame, as_of: str) -> DataFrame:
    """Log rows a run at ``as_of`` may see: changed at or before it, or with no time."""
    c = F.col("changed_at")
    return log.where(c.isNull() | (c <= ntz(as_of)))


def new_statuses(batch: DataFrame) -> DataFrame:
    """Distinct (node, status) of a node health batch: availability truncated, NULL/NaN as 0.

    Truncation comes before de-duplication, so 99.2 and 99.7 give one 99.
    """
    status = F.coalesce(truncate_to_long(F.col("availability")), F.lit(0).cast("long"))
    return batch.select("node_id", status.alias("status")).distinct()


def new_statuses_by_run(batch: DataFrame) -> DataFrame:
    """The same for the batches of many runs, with the run time ``ingested_at``."""
    status = F.coalesce(truncate_to_long(F.col("availability")), F.lit(0).cast("long"))
    return batch.select("node_id", "ingested_at", status.alias("status")).distinct()


def status_changes(batch: DataFrame, log: DataFrame, as_of: str) -> DataFrame:
    """Rows to log: each new (node, status) whose node has no log row or another last status.

    A logged NULL status counts as 0.  ``changed_at`` of emitted rows is ``as_of``.
    """
    last = current_node_status(visible_log(log, as_of)).select(
        "node_id", F.coalesce("status", F.lit(0).cast("long")).alias("_last"), F.lit(True).alias("_logged")
    )
    joined = attach_previous_state(new_statuses(batch), last, "node_id")
    changed = F.col("_logged").isNull() | (F.col("status") != F.col("_last"))
    return joined.where(changed).select("node_id", "status", ntz(as_of).alias("changed_at"))


def node_status_changes(t: Tables, cfg: RunConfig) -> DataFrame:
    return status_changes(node_health_snapshot(t, cfg), t.status_log, cfg.as_of)


def purge_expired(df: DataFrame, ts: str, ttl_seconds: int, as_of: str) -> DataFrame:
    """Rows with ``ts >= as_of - ttl`` or a NULL ``ts`` (a row exactly ``ttl`` old stays)."""
    c = F.col(ts)
    return df.where(c.isNull() | (c >= shift_time(ntz(as_of), -ttl_seconds)))


def delete_by_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose ``key`` is not among ``keys`` (repeats kept)."""
    return target.join(keys.select(key), key, "left_anti")


def delete_foreign_status(log: DataFrame, props: DataFrame, tenant: str) -> DataFrame:
    """Status rows of nodes not known to belong to another tenant."""
    foreign = props.where(F.col("tenant").isNotNull() & (F.col("tenant") != F.lit(tenant)))
    return delete_by_keys(log, foreign, "node_id")


def merge_status_state(state: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """Upsert one-row-per-node state with a run's changes (largest status wins per node)."""
    winners = changes.groupBy("node_id").agg(F.max("status").alias("_new"))
    merged = state.join(winners, "node_id", "full_outer")
    hit = F.col("_new").isNotNull()
    return merged.select(
        "node_id",
        F.when(hit, F.col("_new")).otherwise(F.col("status")).alias("status"),
        F.when(hit, ntz(as_of)).otherwise(F.col("changed_at")).alias("changed_at"),
    )


def node_health_batch_counts(t: Tables, cfg: RunConfig) -> DataFrame:
    """Counters of one node health run: extracted, missing, total and status changes."""
    batch = node_health_snapshot(t, cfg)
    kind = F.when(F.col("is_filled"), F.lit("missing")).otherwise(F.lit("extracted"))
    tagged = batch.select(kind.alias("kind")).unionByName(
        status_changes(batch, t.status_log, cfg.as_of).select(F.lit("changed").alias("kind"))
    )
    k = F.col("kind")
    return tagged.agg(
        F.count_if(k == "extracted").cast("long").alias("extracted"),
        F.count_if(k == "missing").cast("long").alias("missing"),
        F.count_if(k != "changed").cast("long").alias("total"),
        F.count_if(k == "changed").cast("long").alias("changed"),
    )
