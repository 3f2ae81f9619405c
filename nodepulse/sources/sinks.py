"""Sinks of the snapshot jobs: appends, fact-plus-history writes and batch audit copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nodepulse.sources.stored import PartitionedTable, RollingTable, SwappedTable, run_key


def append_rows(df: DataFrame, path: str, fields: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Append a batch to a plain table; an empty batch appends nothing (no key check)."""
    out = df.select(*fields) if fields else df
    out.write.mode("append").format(fmt).save(path)


def dual_write(batch: DataFrame, fact: PartitionedTable, history: RollingTable, as_of: str) -> None:
    """Write a run to the fact table and to its rolling history.

    A retry of the same run replaces that run in both tables, also if it finds nothing.
    """
    fact.write(batch, [run_key(as_of)])
    history.write(batch, [as_of])


def write_batch_audit(batch: DataFrame, audit: SwappedTable) -> DataFrame:
    """Replace the audit copy of a target with exactly this batch (empty batches included)."""
    return audit.replace(batch)
