"""Help-desk incidents: tenant selection, cleaning and coding into fact rows, and reports.

Ticket times are epoch seconds (UTC); the fact row shows them as local
wall-clock text.  Every column is a native expression, so the whole fact
row is one projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import (
    criticality_id,
    duration_hours,
    fault_type_id,
    nan_to_null,
    positive_flag,
    sanitize_text,
    site_id_number,
    site_id_text,
    strip_quotes,
    ticket_type_id,
    truncate_to_long,
)
from nodepulse.functions.time import epoch_of_local, epoch_to_local, format_epoch, stamp_now
from nodepulse.operators.aggregates import value_counts
from nodepulse.operators.filters import filter_tenant
from nodepulse.plans.ticks import TickSpec
from nodepulse.sources.tables import Tables


def check_cadence(cfg: RunConfig) -> None:
    """Reject a ticket look-back shorter than the run cadence: it would skip tickets."""
    if cfg.ticket_lookback_seconds < cfg.ticket_cadence_seconds:
        raise ValueError(
            f"ticket look-back {cfg.ticket_lookback_seconds}s is shorter than the cadence "
            f"{cfg.ticket_cadence_seconds}s; tickets between runs would be missed"
        )


def tenant_tickets(help_desk: DataFrame, cfg: RunConfig) -> DataFrame:
    """Incidents of the tenant organisations, matched exactly."""
    return filter_tenant(help_desk, "organization", cfg.organizations)


def run_window(tickets: DataFrame, cfg: RunConfig) -> DataFrame:
    """Incidents submitted in ``[E - lookback, E]`` where E is ``as_of`` in epoch seconds."""
    end = epoch_of_local(cfg.as_of, cfg.local_offset)
    s = F.col("submit_date")
    return tickets.where((s >= F.lit(end - cfg.ticket_lookback_seconds)) & (s <= F.lit(end)))


def fact_columns(cfg: RunConfig, created_at: Column | None) -> list[Column]:
    """The ticket fact row, in target order; ``created_at`` is omitted when None."""
    site = site_id_text(F.col("description"))
    cols = [
        F.col("submitter").alias("reported_by"),
        F.col("incident_number").alias("report_number"),
        F.col("incident_number").alias("provider_report_number"),
        F.col("responsible_party"),
        F.col("assignee"),
        sanitize_text(F.col("description")).alias("detail"),
        strip_quotes(F.col("resolution")).alias("activity"),
    ]
    if created_at is not None:
        cols.append(created_at.alias("created_at"))
    cols += [
        F.col("status"),
        F.col("priority"),
        F.col("impact").alias("severity"),
        F.col("fault_category"),
        positive_flag(F.col("outage_minutes")).alias("has_outage"),
        positive_flag(F.col("reconciled_minutes")).alias("is_attributable"),
        F.col("status").alias("status_id"),
        fault_type_id(F.col("fault_category")).alias("fault_type_id"),
        F.lit(1).alias("request_type_id"),
        ticket_type_id(F.col("resolution_category")).alias("ticket_type_id"),
        criticality_id(F.col("impact")).alias("criticality_id"),
        site_id_number(site).alias("site_id"),
        format_epoch(F.col("submit_date"), cfg.local_offset).alias("started_at"),
        format_epoch(F.col("closed_date"), cfg.local_offset).alias("ended_at"),
        duration_hours(F.col("submit_date"), F.col("closed_date")).alias("duration_hours"),
        truncate_to_long(F.col("outage_minutes")).alias("outage_minutes"),
        truncate_to_long(F.col("attributable_minutes")).alias("attributable_minutes"),
        truncate_to_long(F.col("reconciled_minutes")).alias("reconciled_minutes"),
    ]
    return cols


def ticket_facts(t: Tables, cfg: RunConfig) -> DataFrame:
    """Recent tenant incidents as coded fact rows, newest submit first."""
    check_cadence(cfg)
    rows = run_window(tenant_tickets(t.help_desk, cfg), cfg)
    return rows.orderBy(F.col("submit_date").desc()).select(*fact_columns(cfg, stamp_now(cfg.as_of)))


def ticket_facts_of_runs(t: Tables, cfg: RunConfig, ticks: TickSpec) -> DataFrame:
    """The fact rows of every run of a schedule; a ticket is in each run whose window holds it."""
    check_cadence(cfg)
    first, step = epoch_of_local(ticks.first, cfg.local_offset), ticks.step_seconds
    since = F.col("submit_date") - F.lit(first)
    lowest = F.greatest(F.ceil(since / step), F.lit(0)).cast("long")
    highest = F.least(F.floor((since + cfg.ticket_lookback_seconds) / step), F.lit(ticks.count - 1)).cast("long")
    last = first + (ticks.count - 1) * step
    rows = tenant_tickets(t.help_desk, cfg).where(F.col("submit_date").between(first - cfg.ticket_lookback_seconds, last))
    runs = rows.where(lowest <= highest).withColumn("_run", F.explode(F.sequence(lowest, highest)))
    return runs.select(*fact_columns(cfg, ticks.tick_at(F.col("_run"))))


def site_ids_from_descriptions(t: Tables, cfg: RunConfig) -> DataFrame:
    """The site id each incident description names, as digit text and as a number."""
    site = site_id_text(F.col("description"))
    return t.help_desk.select("incident_number", site.alias("site_text"), site_id_number(site).alias("site_id"))


def tickets_without_site(t: Tables, cfg: RunConfig) -> DataFrame:
    """Tenant incidents of the run window, and how many name no site."""
    rows = run_window(tenant_tickets(t.help_desk, cfg), cfg)
    site = site_id_text(F.col("description"))
    return rows.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(site.isNull() | (site == F.lit(""))).alias("without_site"),
    )


def fault_category_counts(t: Tables, cfg: RunConfig) -> DataFrame:
    """Tenant incidents per exact fault category, largest first (NULL left out)."""
    return value_counts(tenant_tickets(t.help_desk, cfg), "fault_category", "tickets")


def newest_tenant_tickets(t: Tables, cfg: RunConfig, n: int = 5) -> DataFrame:
    """The ``n`` most recently submitted tenant incidents (a distributed top-k)."""
    rows = tenant_tickets(t.help_desk, cfg)
    return rows.orderBy(F.col("submit_date").desc(), F.col("incident_number")).limit(n).select(
        "incident_number", "submit_date", "organization", "status"
    )


def ticket_duration_by_fault_type(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per fault type code: incidents, closed incidents, mean and max resolution hours of closed ones."""
    rows = tenant_tickets(t.help_desk, cfg).dropDuplicates(["incident_number"])
    closed = F.col("closed_date").isNotNull()
    hours = F.when(closed, duration_hours(F.col("submit_date"), F.col("closed_date")))
    return rows.groupBy(fault_type_id(F.col("fault_category")).alias("fault_type_id")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(closed).alias("closed"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def ticket_outage_by_site(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per extracted site id: incidents and summed outage and attributable minutes."""
    rows = tenant_tickets(t.help_desk, cfg).distinct()
    site = site_id_number(site_id_text(F.col("description")))
    zero = F.lit(0.0)
    return rows.groupBy(site.alias("site_id")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum(nan_to_null(F.col("outage_minutes"))), zero).alias("outage_minutes"),
        F.coalesce(F.sum(nan_to_null(F.col("attributable_minutes"))), zero).alias("attributable_minutes"),
    )


def ticket_volume_hourly(t: Tables, cfg: RunConfig) -> DataFrame:
    """Incidents submitted per organisation and local hour, and how many are still open."""
    rows = t.help_desk.distinct()
    hour = F.date_trunc("hour", epoch_to_local(F.col("submit_date"), cfg.local_offset)).cast("timestamp_ntz")
    return rows.groupBy("organization", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("closed_date").isNull()).alias("open"),
    )


def ticket_backlog_by_age(t: Tables, cfg: RunConfig, min_age_hours: tuple[int, ...] = (0, 4, 24, 168, 720)) -> DataFrame:
    """Tenant incidents open at the run time per age bucket, empty buckets included."""
    end = epoch_of_local(cfg.as_of, cfg.local_offset)
    rows = tenant_tickets(t.help_desk, cfg).select("incident_number", "submit_date", "closed_date")
    closed = F.col("closed_date")
    still_open = rows.dropDuplicates(["incident_number"]).where((F.col("submit_date") <= end) & (closed.isNull() | (closed > end)))
    hours = (F.lit(end) - F.col("submit_date")) / 3600
    bounds = F.array(*[F.lit(h) for h in min_age_hours])
    bucket = F.array_max(F.filter(bounds, lambda bound: bound <= F.col("hours")))
    counted = still_open.select(hours.alias("hours")).groupBy(bucket.alias("min_age_hours")).agg(
        F.count(F.lit(1)).alias("tickets"), F.max("hours").alias("oldest_hours")
    )
    every = t.spark.range(1).select(F.explode(bounds).alias("min_age_hours"))
    return every.join(counted, "min_age_hours", "left").select(
        "min_age_hours", F.coalesce("tickets", F.lit(0)).alias("tickets"), "oldest_hours"
    )


def repeat_incidents(t: Tables, cfg: RunConfig, within_days: int = 7) -> DataFrame:
    """Tenant incidents submitted for a site within days after an earlier one there was closed.

    Each comes with the earlier incident closed last.  That one is the best of all
    closed so far, so it is kept as a running minimum within a day and carried over
    from the days before; incidents of a site are never paired with each other.
    """
    rows = tenant_tickets(t.help_desk, cfg).select(
        "incident_number", site_id_number(site_id_text(F.col("description"))).alias("site_id"), "submit_date", "closed_date",
        fault_type_id(F.col("fault_category")).alias("fault"),
    )
    rows = rows.where(F.col("site_id") != 0).dropDuplicates(["incident_number"])
    order = F.struct((-F.col("closed_date")).alias("closed"), (-F.col("submit_date")).alias("submitted"), "incident_number", "fault")
    # An incident counts as earlier from the second after its own submission on.
    closed = rows.where(F.col("closed_date").isNotNull()).select(
        "site_id", F.greatest("closed_date", F.col("submit_date") + 1).alias("at"), order.alias("done")
    )
    events = rows.withColumn("at", F.col("submit_date")).unionByName(closed, allowMissingColumns=True)
    events = events.withColumn("day", F.floor(F.col("at") / 86400))
    before = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("site_id", "day").agg(F.min("done").alias("best"))
    days = days.select("site_id", "day", F.min("best").over(before).alias("carried"))
    today = F.min("done").over(Window.partitionBy("site_id", "day").orderBy("at"))
    asked = events.withColumn("today", today).where(F.col("incident_number").isNotNull()).join(days, ["site_id", "day"])
    asked = asked.withColumn("last", F.least("today", "carried")).withColumn("passed", F.col("submit_date") + F.col("last.closed"))
    return asked.where(F.col("passed") <= within_days * 86400).select(
        "incident_number", "site_id", F.col("last.incident_number").alias("previous_incident"),
        (F.col("passed") / 3600).alias("hours_since_closed"), (F.col("fault") == F.col("last.fault")).alias("same_fault"),
    )
