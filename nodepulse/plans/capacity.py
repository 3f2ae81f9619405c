"""Capacity planning over months of archived hourly traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import nan_to_null
from nodepulse.plans.reports import dedupe_by_group, interface_traffic_hourly
from nodepulse.sources.tables import Tables

TOTALS = ("in_bytes", "out_bytes", "in_pkts", "out_pkts")
PEAKS = ("peak_in_bps", "peak_out_bps")


def daily_traffic(archive: DataFrame, recent: DataFrame) -> DataFrame:
    """Per interface and local day, totals and peaks of archived and recent hourly rows.

    An hour that ``recent`` has replaces the archived one.  Rows are first summed
    up per hour, where they lie already, so ``hours`` needs no distinct count.
    """
    key = ["interface_id", "hour"]
    older = dedupe_by_group(archive, key).join(recent.select(*key), key, "left_anti")
    sums = [F.sum(nan_to_null(F.col(c))).alias(c) for c in TOTALS]
    peaks = [F.max(nan_to_null(F.col(c))).alias(c) for c in PEAKS]
    samples = F.sum("samples").alias("samples")
    hourly = older.unionByName(recent).groupBy(*key).agg(*sums, *peaks, samples)
    return hourly.groupBy("interface_id", F.to_date("hour").alias("day")).agg(
        *sums, *peaks, F.count(F.lit(1)).alias("hours"), samples
    )


def interface_traffic_daily(t: Tables, cfg: RunConfig) -> DataFrame:
    return daily_traffic(t.traffic_archive, interface_traffic_hourly(t, cfg))


def link_capacity_outlook(t: Tables, limit: float = 0.8, horizon_days: int = 3650) -> DataFrame:
    """Per link, the trend of its daily peak utilisation and the days left until it reaches ``limit``.

    ``days_left`` is NULL where the trend does not rise or takes over ``horizon_days``.
    """
    peak = F.greatest(*[nan_to_null(F.col(c)) for c in PEAKS])
    daily = t.traffic_archive.groupBy("interface_id", F.to_date("hour").alias("day")).agg(F.max(peak).alias("peak"))
    speeds = t.iface_catalog.where((F.col("speed_bps") > 0) & ~F.isnan("speed_bps")).select("interface_id", "speed_bps")
    used = daily.where("peak is not null").join(speeds, "interface_id").select(
        "interface_id", "day", F.unix_date("day").alias("x"), (F.col("peak") / F.col("speed_bps")).alias("y")
    )
    trend = used.groupBy("interface_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("day").alias("last_day"),
        F.regr_slope("y", "x").alias("growth_per_day"),
        F.avg("y").alias("mean"),
        (F.max("x") - F.avg("x")).alias("ahead"),
    )
    level = F.col("mean") + F.coalesce(F.col("growth_per_day") * F.col("ahead"), F.lit(0.0))
    left = F.try_divide(F.lit(limit) - F.col("utilization"), F.col("growth_per_day"))
    days_left = F.when(F.col("utilization") >= limit, 0.0).when((F.col("growth_per_day") > 0) & (left <= horizon_days), left)
    return trend.withColumn("utilization", level).select(
        "interface_id", "days", "last_day", "utilization", "growth_per_day", days_left.alias("days_left")
    )
