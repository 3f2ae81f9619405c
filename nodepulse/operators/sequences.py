"""Ordered-sequence operators that stay parallel on a hot key.

Runs, gaps and sessions need each key's rows in time order.  A plain window
partitioned by key sends a key's whole history to one task, which fails
when one node carries a large share of all rows.  These operators cut the
time axis into chunks, work inside ``(key, chunk)`` windows in parallel,
and then stitch only what touches chunk boundaries: per key that is at most
two islands (or one first/last pair) per non-empty chunk, bounded by the
length of the period, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Combiners for island aggregates: each is associative, so partial results of
# the chunks of one island merge into the island's result.
_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def _chunk(ts: str, chunk_seconds: int) -> Column:
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    return F.floor(micros / F.lit(chunk_seconds * 1_000_000))


def islands(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    member: Column,
    joins: Callable[[Column, Column], Column] | None = None,
    aggregates: Mapping[str, tuple[str, Column]] | None = None,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Maximal runs of consecutive member rows per key, in ``ts`` order.

    ``df`` must have one row per ``(keys, ts)``.  Two consecutive rows belong
    to the same island when both are members and ``joins(prev_ts, ts)`` holds
    (always, when ``joins`` is None); a non-member row ends an island.
    ``aggregates`` maps output names to ``(combiner, expression)`` with
    combiner ``sum``, ``max`` or ``min``.

    Returns ``keys, first_ts, last_ts, rows`` and the aggregates.
    """
    aggregates = dict(aggregates or {})
    keys = list(keys)
    base = df.select(
        *keys, ts, member.alias("_member"), *[expr.alias(f"_a_{n}") for n, (_, expr) in aggregates.items()]
    ).withColumn("_chunk", _chunk(ts, chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    prev_member = F.lag("_member").over(w)
    prev_ts = F.lag(ts).over(w)
    linked = prev_member & (joins(prev_ts, F.col(ts)) if joins is not None else F.lit(True))
    staged = (
        base.withColumn("_pos", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_chunk")))
        .withColumn("_start", F.col("_member") & F.coalesce(~linked, F.lit(True)))
        .withColumn("_local", F.sum(F.col("_start").cast("int")).over(w))
        .where(F.col("_member"))
    )
    local = staged.groupBy(*keys, "_chunk", "_local").agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        (F.min("_pos") == 1).alias("_at_start"),
        (F.max("_pos") == F.max("_n")).alias("_at_end"),
        *[_COMBINE[c](F.col(f"_a_{n}")).alias(n) for n, (c, _) in aggregates.items()],
    )
    out_cols = [*keys, "first_ts", "last_ts", "rows", *aggregates]
    interior = local.where(~F.col("_at_start") & ~F.col("_at_end")).select(*out_cols)

    # Chunk order per key, counting every non-empty chunk (members or not).
    chunks = base.select(*keys, "_chunk").distinct()
    chunks = chunks.withColumn("_idx", F.row_number().over(Window.partitionBy(*keys).orderBy("_chunk")))
    edge = local.where(F.col("_at_start") | F.col("_at_end")).join(chunks, [*keys, "_chunk"])
    we = Window.partitionBy(*keys).orderBy("first_ts")
    prev_end, prev_idx, prev_last = F.lag("_at_end").over(we), F.lag("_idx").over(we), F.lag("last_ts").over(we)
    merge = F.col("_at_start") & prev_end & (prev_idx == F.col("_idx") - 1)
    if joins is not None:
        merge = merge & joins(prev_last, F.col("first_ts"))
    grouped = edge.withColumn("_new", F.coalesce(~merge, F.lit(True)).cast("int")).withColumn(
        "_grp", F.sum("_new").over(we)
    )
    stitched = grouped.groupBy(*keys, "_grp").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("rows").alias("rows"),
        *[_COMBINE[c](F.col(n)).alias(n) for n, (c, _) in aggregates.items()],
    )
    return interior.unionByName(stitched.select(*out_cols))


def consecutive_gaps(
    df: DataFrame, keys: Sequence[str], ts: str, min_gap_seconds: int, chunk_seconds: int = 3600
) -> DataFrame:
    """Consecutive distinct times per key more than ``min_gap_seconds`` apart.

    Returns ``keys, gap_start, gap_end, gap_seconds``.  Pairs inside a chunk
    come from a ``(key, chunk)`` window; pairs across chunks from the first
    and last time of consecutive non-empty chunks.
    """
    keys = list(keys)
    times = df.select(*keys, ts).distinct().withColumn("_chunk", _chunk(ts, chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    inside = times.select(*keys, F.lag(ts).over(w).alias("gap_start"), F.col(ts).alias("gap_end"))
    bounds = times.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    across = bounds.select(*keys, F.lag("_last").over(wc).alias("gap_start"), F.col("_first").alias("gap_end"))
    pairs = inside.unionByName(across).where(F.col("gap_start").isNotNull())
    micros = F.unix_micros(F.col("gap_end").cast("timestamp")) - F.unix_micros(F.col("gap_start").cast("timestamp"))
    return pairs.where(micros > F.lit(min_gap_seconds * 1_000_000)).select(
        *keys, "gap_start", "gap_end", F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds")
    )


def with_next_time(df: DataFrame, keys: Sequence[str], ts: str, name: str, chunk_seconds: int = 3600) -> DataFrame:
    """``df``, which has one row per ``(keys, ts)``, with each key's following ``ts`` (NULL after the last).

    It is looked up within a chunk, and across chunks among their first times.
    """
    rows = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    firsts = rows.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk"))
    rows = rows.withColumn("_inside", F.lead(ts).over(Window.partitionBy(*keys, "_chunk").orderBy(ts)))
    rows = rows.join(firsts.select(*keys, "_chunk", later.alias("_later")), [*keys, "_chunk"])
    return rows.withColumn(name, F.coalesce("_inside", "_later")).drop("_chunk", "_inside", "_later")
