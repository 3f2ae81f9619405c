"""Failures that many nodes share: mass outages, and pairs of nodes that fail together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import SPAN_END, RunConfig
from nodepulse.functions.time import epoch_to_local
from nodepulse.operators.joins import band_join
from nodepulse.operators.sequences import islands, with_next_time
from nodepulse.plans.reports import node_outage_intervals
from nodepulse.plans.service_levels import status_spans
from nodepulse.plans.tickets import tenant_tickets
from nodepulse.sources.tables import Tables


def _hour(c: Column, less_micros: int = 0) -> Column:
    return F.floor((F.unix_micros(c.cast("timestamp")) - less_micros) / 3_600_000_000)


def _by_hour(df: DataFrame, since: str, until: str) -> DataFrame:
    """Each interval once per hour that it touches, so intervals meet in equi-joins."""
    return df.withColumn("hour", F.explode(F.sequence(_hour(F.col(since)), _hour(F.col(until), 1))))


def nodes_down(spans: DataFrame) -> DataFrame:
    """How many nodes are down from each moment of change until the next: ``at, next_at, down``.

    Running totals are built within an hour and carried over from the hours before.
    """
    edges = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    moments = spans.select(F.inline(edges)).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", _hour(F.col("at")))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("total"))
    hours = hours.select("hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    moments = moments.withColumn("within", within).join(hours, "hour")
    return with_next_time(moments.select("at", (F.col("within") + F.col("carried")).alias("down")), [], "at", "next_at")


def mass_outages(
    t: Tables, cfg: RunConfig, percent: int = 15, start: str = "2026-03-01 00:00:00", end: str = SPAN_END
) -> DataFrame:
    """Stretches with at least ``percent`` of the tenant's nodes down at every moment.

    A node is down while its last logged status is 0.  Each stretch comes with the
    most nodes down at once, all nodes down at some moment of it, and the tenant's
    incidents submitted meanwhile.
    """
    nodes = t.node_props.where(F.col("tenant") == cfg.tenant).select("node_id").distinct()
    log = t.status_log.join(nodes, "node_id", "left_semi")
    spans = status_spans(log, start, end).where((F.col("status") == 0) & (F.col("until") > F.col("since")))
    spans = spans.select("node_id", "since", "until")
    least = nodes.agg(F.count(F.lit(1)) * percent).scalar()
    edges = {"ended_at": ("max", F.col("next_at")), "peak_nodes": ("max", F.col("down"))}
    found = islands(nodes_down(spans), [], "at", F.col("down") * 100 >= least, aggregates=edges)
    found = found.select(F.col("first_ts").alias("started_at"), "ended_at", "peak_nodes")

    hourly = _by_hour(found, "started_at", "ended_at")
    overlap = (F.col("since") < F.col("ended_at")) & (F.col("until") > F.col("started_at"))
    down = hourly.join(_by_hour(spans, "since", "until"), "hour").where(overlap)
    down = down.groupBy("started_at").agg(F.count_distinct("node_id").alias("nodes"))
    incidents = tenant_tickets(t.help_desk, cfg).select("incident_number", "submit_date").dropDuplicates(["incident_number"])
    incidents = incidents.select(epoch_to_local(F.col("submit_date"), cfg.local_offset).alias("at")).withColumn("hour", _hour(F.col("at")))
    meanwhile = (F.col("at") >= F.col("started_at")) & (F.col("at") < F.col("ended_at"))
    reported = hourly.join(incidents, "hour").where(meanwhile).groupBy("started_at").agg(F.count(F.lit(1)).alias("tickets"))
    return found.join(down, "started_at").join(reported, "started_at", "left").select(
        "started_at", "ended_at", "peak_nodes", "nodes", F.coalesce("tickets", F.lit(0)).alias("tickets")
    )


def nodes_failing_together(
    t: Tables, cfg: RunConfig, within_seconds: int = 300, min_together: int = 2, splits: int = 16
) -> DataFrame:
    """Pairs of nodes whose outages repeatedly start within seconds of each other.

    Nodes with too few failures are left out before pairing.  Failures meet by
    time; those of one moment are split over ``splits`` join groups, as very many
    nodes can fail at once.
    """
    failures = node_outage_intervals(t, cfg).select("node_id", "started_at")
    totals = failures.groupBy("node_id").agg(F.count(F.lit(1)).alias("failures")).where(F.col("failures") >= min_together)
    failures = failures.join(totals, "node_id")
    a, b = (failures.select(*[F.col(c).alias(f"{c}_{side}") for c in failures.columns]) for side in "ab")
    a = a.withColumn("split", F.pmod(F.xxhash64("node_id_a"), F.lit(splits)))
    b = b.withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    pairs = band_join(
        a, b, ["split"], "started_at_a", "started_at_b", within_seconds, within_seconds,
        extra=F.col("node_id_a") < F.col("node_id_b"),
    )
    together = F.least(F.count_distinct("started_at_a"), F.count_distinct("started_at_b"))
    pairs = pairs.groupBy("node_id_a", "node_id_b", "failures_a", "failures_b").agg(together.alias("together"))
    overlap = F.col("together") / (F.col("failures_a") + F.col("failures_b") - F.col("together"))
    return pairs.where(F.col("together") >= min_together).select(
        F.col("node_id_a").alias("node_a"), F.col("node_id_b").alias("node_b"), "failures_a", "failures_b", "together", overlap.alias("overlap")
    )
