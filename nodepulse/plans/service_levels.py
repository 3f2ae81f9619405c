"""Availability of each tenant's nodes over a period, from the status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import SPAN_END
from nodepulse.functions.time import ntz
from nodepulse.operators.sequences import islands

HOUR = 3600 * 1_000_000


def status_spans(log: DataFrame, start: str, end: str) -> DataFrame:
    """Each status of a node with the part of the period in which it held.

    A status holds until the node's next row.  That row is looked up within a day,
    and across days among each day's first rows, so a node with a long log is
    spread over many tasks.
    """
    rows = log.where(F.col("changed_at") < ntz(end)).groupBy("node_id", "changed_at").agg(
        F.max(F.coalesce("status", F.lit(0).cast("long"))).alias("status")
    )
    rows = rows.withColumn("day", F.to_date("changed_at"))
    days = rows.groupBy("node_id", "day").agg(F.min("changed_at").alias("first"))
    later = F.lead("first").over(Window.partitionBy("node_id").orderBy("day"))
    days = days.select("node_id", "day", later.alias("next_day"))
    following = F.lead("changed_at").over(Window.partitionBy("node_id", "day").orderBy("changed_at"))
    until = F.coalesce("following", "next_day", ntz(end))
    return rows.withColumn("following", following).join(days, ["node_id", "day"]).select(
        "node_id", "changed_at", "status", F.greatest("changed_at", ntz(start)).alias("since"), until.alias("until")
    )


def tenant_sla_report(
    log: DataFrame, props: DataFrame, start: str = "2026-03-01 00:00:00", end: str = SPAN_END
) -> DataFrame:
    """Per tenant: time-weighted availability, share of time down, outages and their mean length.

    Time before a node's first row is unknown and counts nowhere.  Nodes without
    properties are reported under tenant NULL.
    """

    def micros(a: str, b: str):
        return F.unix_micros(F.col(b).cast("timestamp")) - F.unix_micros(F.col(a).cast("timestamp"))

    spans = status_spans(log, start, end)
    held = F.greatest(micros("since", "until"), F.lit(0))
    known = spans.groupBy("node_id").agg(
        F.sum(held).alias("known"),
        F.sum(held * F.col("status").cast("double")).alias("weighted"),
        F.sum(F.when(F.col("status") == 0, held).otherwise(0)).alias("down"),
    )
    edges = {"since": ("min", F.col("since")), "until": ("max", F.col("until"))}
    stretches = islands(spans, ["node_id"], "changed_at", F.col("status") == 0, aggregates=edges)
    outages = stretches.where("until > since").groupBy("node_id").agg(
        F.count(F.lit(1)).alias("outages"), F.sum(micros("since", "until")).alias("outage_time")
    )
    nodes = known.where("known > 0").join(outages, "node_id", "left").join(props.select("node_id", "tenant"), "node_id", "left")
    total = nodes.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("nodes"),
        (F.sum("weighted") / F.sum("known")).alias("availability"),
        (F.sum("down") / F.sum("known")).alias("down_share"),
        F.coalesce(F.sum("outages"), F.lit(0)).alias("outages"),
        F.sum("outage_time").alias("outage_time"),
    )
    mean = F.try_divide(F.col("outage_time") / HOUR, F.col("outages"))
    return total.select("tenant", "nodes", "availability", "down_share", "outages", mean.alias("mean_outage_hours"))
