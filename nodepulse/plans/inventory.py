"""Entities on which catalogs, tenant properties and reporting feeds disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.sources.tables import Tables


def _issues(rows: DataFrame, entity: str, key: str, **found: Column) -> DataFrame:
    """One row per entity and issue whose condition holds in any of its rows."""
    named = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in found.items()]))
    return rows.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.explode(named).alias("issue")).distinct()


def inventory_audit(t: Tables) -> DataFrame:
    """Nodes and interfaces that the jobs would silently drop or report down, with the reason.

    The feeds are reduced to their distinct ids before anything is joined.
    """
    nodes = t.node_catalog.select("node_id").distinct().withColumn("listed", F.lit(True))
    reporting = t.response_samples.select("node_id").union(t.cpu_samples.select("node_id")).distinct()
    blank = F.col("tenant").isNull() | F.col("tenant").rlike(r"(?U)^\s*$")
    tenants = t.node_props.groupBy("node_id").agg(F.bool_or(blank).alias("blank"))
    seen_nodes = reporting.withColumn("reports", F.lit(True)).join(nodes, "node_id", "full_outer").join(tenants, "node_id", "left")
    listed, reports = F.col("listed").isNotNull(), F.col("reports").isNotNull()
    node_issues = _issues(
        seen_nodes, "node", "node_id",
        uncatalogued=reports & ~listed,
        never_reports=listed & ~reports,
        no_tenant=reports & F.coalesce("blank", F.lit(True)),
    )
    owners = t.iface_catalog.select("interface_id", F.col("node_id").alias("owner")).distinct().withColumn("listed", F.lit(True))
    owners = owners.join(nodes.select(F.col("node_id").alias("owner"), F.lit(True).alias("owner_listed")), "owner", "left")
    pair = ["interface_id", "node_id"]
    sources = t.traffic_samples.select(*pair).union(t.error_samples.select(*pair)).distinct().withColumn("reports", F.lit(True))
    interface_issues = _issues(
        sources.join(owners, "interface_id", "full_outer"), "interface", "interface_id",
        uncatalogued=reports & ~listed,
        never_reports=listed & ~reports,
        no_node=listed & F.col("owner_listed").isNull(),
        other_node=listed & (F.col("owner") != F.col("node_id")),
    )
    return node_issues.union(interface_issues)
