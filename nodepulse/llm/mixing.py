"""Mix sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all
sources equal) and 1 (the natural shares), normalised.  The exponent is found by
bisection so that the weights have a wanted entropy, or so that no source is
repeated more often than allowed.  The weights are then realised as passes over
each source: every pass is a fresh permutation of the source's blocks, and the
last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.tables import written

# Midpoints tried by one aggregation over the sources, and how often.
MIDPOINTS = 15
ROUNDS = 6


@dataclass(frozen=True)
class Mixture:
    """What the sources' weights are made of: ``share ** exponent / norm``."""

    exponent: float
    norm: float
    tokens: int
    budget: float


def word_count(text: Column) -> Column:
    """Words of a text, the token measure used unless the caller has a better one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Spread:
    """What one exponent makes of the sources: the weights' norm and entropy, and the extremes of ``share ** (exponent - 1)``."""

    norm: float
    nats: float
    most: float
    least: float


def _spreads(sources: DataFrame, total: int, exponents: list[float]) -> list[Spread]:
    share = F.col("tokens") / F.lit(float(total))
    columns = []
    for i, a in enumerate(exponents):
        power, ratio = F.pow(share, F.lit(a)), F.pow(share, F.lit(a - 1))
        columns += [
            F.sum(power).alias(f"norm{i}"),
            F.sum(power * F.log(power)).alias(f"log{i}"),
            F.max(ratio).alias(f"most{i}"),
            F.min(ratio).alias(f"least{i}"),
        ]
    row = sources.agg(*columns).first()
    return [
        Spread(row[f"norm{i}"], math.log(row[f"norm{i}"]) - row[f"log{i}"] / row[f"norm{i}"], row[f"most{i}"], row[f"least{i}"])
        for i in range(len(exponents))
    ]


def fit_mixture(
    sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None, budget: float | None = None
) -> Mixture:
    """Bisect the exponent for ``sources`` (``source, tokens``, all positive).

    With ``entropy`` (a fraction of the greatest possible entropy) the weights
    get that entropy, or the natural one if that is higher.  With ``max_repeats``
    the weights are as even as the limit on passes over a source allows.
    Without a ``budget`` in tokens, it is the least with which every document of
    every source is used at least once.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    row = sources.agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).first()
    total, n = row["tokens"], row["n"]
    if not total:
        return Mixture(1.0, 1.0, 0, 0.0)
    if budget is not None and max_repeats is not None and budget > max_repeats * total:
        raise ValueError("the budget needs more repeats than max_repeats allows")

    def allowed(s: Spread) -> bool:
        if entropy is not None:
            return s.nats <= entropy * math.log(n)
        return (s.most / s.least if budget is None else budget / total * s.most / s.norm) <= max_repeats

    # Entropy and repeats both fall as the exponent grows: find the least allowed one.
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / (MIDPOINTS + 1) for i in range(MIDPOINTS + 1)]
        within = [a for a, spread in zip(points, _spreads(sources, total, points)) if allowed(spread)]
        high = min(within, default=high)
        low = max(a for a in points if a < high or a == points[0])
        if high == low:
            break
    [spread] = _spreads(sources, total, [high])
    return Mixture(high, spread.norm, total, total * spread.norm / spread.least if budget is None else budget)


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = None,
    entropy: float | None = None,
    budget: float | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus as one row per use of a document.

    Columns: ``doc_id, source, tokens, pass`` (from 0), ``block_rank`` (place of
    the document's block in that pass) and ``place`` (order inside the block).
    A document is used when the tokens before it in its source's pass are below
    the budget, so a source ends at most one document over.

    A NULL source counts as the source ``''``; a NULL text has no tokens; a
    source without any token has no weight and is left out.  Repeated rows are
    documents of their own.  Other columns are not read.
    """
    size = word_count(F.col("text")) if tokens is None else tokens
    place = F.xxhash64(F.col(doc_id), F.lit(seed))
    sizes = written(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source), F.lit("")).alias("source"), size.alias("tokens"), place.alias("place")
        ).withColumn("block", F.pmod("place", F.lit(blocks)).cast("int")),
        "sizes",
    )
    filled = written(sizes.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")), "blocks")
    sources = written(
        filled.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).where("tokens > 0"), "sources"
    )
    mixture = fit_mixture(sources, max_repeats, entropy, budget)
    share = F.col("tokens") / F.lit(float(max(mixture.tokens, 1)))
    # Rounding keeps a source of exactly k passes from gaining a stray document.
    passes = F.round(F.lit(mixture.budget / mixture.norm) * F.pow(share, F.lit(mixture.exponent)) / F.col("tokens"), 9)
    turns = sources.select("source", "tokens", passes.alias("passes")).select(
        "source",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))).alias("pass"),
        (F.col("passes") * F.col("tokens")).alias("quota"),
        F.col("tokens").alias("source_tokens"),
    )
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "pass", "block", F.lit(seed)), "block")
    before = F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    schedule = (
        filled.join(turns, "source")
        .withColumn("block_rank", F.row_number().over(order))
        .withColumn("room", F.col("quota") - F.col("pass") * F.col("source_tokens") - before)
        .where("room > 0")
        .select("source", "block", "pass", "block_rank", "room", (F.col("room") < F.col("block_tokens")).alias("cut"))
    )
    used = sizes.join(schedule, ["source", "block"])
    inside = Window.partitionBy("source", "block", "pass").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = used.where("cut").withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).where("before < room")
    columns = ["doc_id", "source", "tokens", "pass", "block_rank", "place"]
    return used.where("not cut").select(columns).unionByName(cut.select(columns))
