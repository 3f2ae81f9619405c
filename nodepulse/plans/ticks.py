"""Run schedules: which runs (ticks) a sample is visible to.

A run at tick ``t`` sees samples with ``t - lookback < ts <= t``.  For a
schedule ``first, first + step, ..., last`` each sample is visible to a
short, bounded range of ticks (``ceil(lookback / step)`` at most), so many
runs are computed at once by exploding each sample into its ticks and
keying everything by ``(ingested_at, entity)``: an equi-join, never a cross
join of samples with ticks.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.functions.time import ntz, parse_local

_MICROS = 1_000_000


@dataclass(frozen=True)
class TickSpec:
    """Ticks ``first, first + step, ...`` up to and including ``last`` (local wall clock)."""

    first: str
    last: str
    step_seconds: int
    only: tuple[int, ...] | None = None

    def restricted(self, wanted: list[str]) -> "TickSpec":
        """The same schedule limited to the given ticks (which must lie on it)."""
        first = parse_local(self.first)
        idx = []
        for w in wanted:
            offset = (parse_local(w) - first).total_seconds()
            if offset % self.step_seconds:
                raise ValueError(f"{w} is not on the schedule")
            idx.append(int(offset // self.step_seconds))
        return TickSpec(self.first, self.last, self.step_seconds, tuple(sorted(set(idx))))

    @classmethod
    def single(cls, as_of: str) -> "TickSpec":
        return cls(as_of, as_of, 1)

    @property
    def count(self) -> int:
        span = (parse_local(self.last) - parse_local(self.first)).total_seconds()
        if span < 0:
            raise ValueError("last tick precedes the first")
        return int(span // self.step_seconds) + 1

    @property
    def times(self) -> list[str]:
        """All ticks from the first to the last on the schedule."""
        first, step = parse_local(self.first), _dt.timedelta(seconds=self.step_seconds)
        return [(first + i * step).strftime("%Y-%m-%d %H:%M:%S") for i in range(self.count)]

    @property
    def last_tick(self) -> str:
        """The last tick actually on the schedule (``last`` rounded down to a step)."""
        t = parse_local(self.first) + _dt.timedelta(seconds=(self.count - 1) * self.step_seconds)
        return t.strftime("%Y-%m-%d %H:%M:%S")

    def tick_at(self, index: Column) -> Column:
        """Tick timestamp of a tick index column."""
        return ntz(self.first) + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), (index * F.lit(self.step_seconds)).cast("decimal(18,6)")
        )

    def frame(self, spark: SparkSession, name: str = "ingested_at") -> DataFrame:
        """One row per tick (a generated range, distributed like any DataFrame)."""
        return spark.range(0, self.count).select(self.tick_at(F.col("id")).alias(name))


def _micros_ntz(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def visible_ticks(df: DataFrame, ts: str, ticks: TickSpec, lookback_seconds: int, name: str = "ingested_at") -> DataFrame:
    """Each row once per tick that sees it, with the tick in column ``name``.

    Rows seen by no tick are dropped.  The outer bounds are applied to the
    bare column first so they are pushed down to the scan.
    """
    lower = ntz(ticks.first) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lookback_seconds))
    upper = ntz(ticks.last_tick)
    bounded = df.where((F.col(ts) > lower) & (F.col(ts) <= upper))
    if ticks.count == 1:
        return bounded.withColumn(name, ntz(ticks.first))
    step = ticks.step_seconds * _MICROS
    d = _micros_ntz(F.col(ts)) - _micros_ntz(ntz(ticks.first))
    k_min = F.greatest(F.ceil(d / F.lit(step)), F.lit(0))
    k_max = F.least(F.ceil((d + F.lit(lookback_seconds * _MICROS)) / F.lit(step)) - 1, F.lit(ticks.count - 1))
    k_min, k_max = k_min.cast("long"), k_max.cast("long")
    seen_by = F.when(k_min <= k_max, F.sequence(k_min, k_max)).otherwise(F.array().cast("array<bigint>"))
    exploded = bounded.withColumn("_tick_index", F.explode(seen_by))
    if ticks.only is not None:
        exploded = exploded.where(F.col("_tick_index").isin(list(ticks.only)))
    return exploded.withColumn(name, ticks.tick_at(F.col("_tick_index"))).drop("_tick_index")


def entity_ticks(entities: DataFrame, ticks: TickSpec, name: str = "ingested_at") -> DataFrame:
    """Every entity row once per tick: the expected (entity, run) grid for gap filling."""
    if ticks.count == 1:
        return entities.withColumn(name, ntz(ticks.first))
    if ticks.only is not None:
        idx = F.explode(F.array(*[F.lit(i).cast("long") for i in ticks.only]))
    else:
        idx = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ticks.count - 1).cast("long")))
    return entities.withColumn("_tick_index", idx).withColumn(name, ticks.tick_at(F.col("_tick_index"))).drop("_tick_index")
