"""Document fingerprints by SimHash, and search among them by Hamming distance.

Every word's hash votes on 64 bits with a weight: the word's length, since long
words say more about a text than the short ones all texts share.  Texts that
share most words get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.tables import written

BITS = 64
# Two bits' votes are summed in one 64-bit number, 32 bits apart.
HALF = 32
BOTH = (1 << HALF) + 1
MAX_WEIGHT = 20
# Of five blocks of bits, three differing bits leave at least two untouched.
RADIUS, BLOCKS = 3, 5


def word_votes(words: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprint of each group of ``words`` (``keys, word``), 0 without words."""
    weight = F.least(F.length("word"), F.lit(MAX_WEIGHT)).cast("long")
    words = words.select(*keys, F.coalesce(F.xxhash64("word"), F.lit(0)).alias("hash"), F.coalesce(weight, F.lit(0)).alias("weight"))
    votes = [
        F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(BOTH)) * F.col("weight")).alias(f"vote{i}") for i in range(HALF)
    ]
    summed = words.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    print_ = F.lit(0).cast("long")
    for i in range(HALF):
        low, high = F.col(f"vote{i}").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(f"vote{i}", HALF)
        for bit, vote in ((i, low), (i + HALF, high)):
            value = 1 << bit if bit < BITS - 1 else -(1 << bit)
            print_ = print_.bitwiseOR(F.when(vote * 2 > F.col("total"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return summed.select(*keys, print_.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _block_masks() -> list[int]:
    """A mask for each way to choose the blocks that must be equal."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - RADIUS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, fingerprint, n``: all fingerprints within ``RADIUS`` bits of each query.

    ``prints`` has distinct ``fingerprint`` and ``n``, ``queries`` distinct
    ``query``.  Each choice of blocks is a table of its own, keyed by those
    blocks; a pair found in several tables is returned from the first.
    """
    masks = _block_masks()
    tables = F.array(*[F.struct(F.lit(i).alias("number"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)])

    def keyed(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("table", F.explode(tables)).select(
            *df.columns, F.col("table.number").alias("number"), F.col(column).bitwiseAND(F.col("table.mask")).alias("key")
        )

    left, right = keyed(queries, "query"), keyed(prints, "fingerprint")
    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m).cast("long")) == 0, F.lit(i)) for i, m in enumerate(masks)])
    match = (left["number"] == right["number"]) & (left["key"] == right["key"])
    return left.join(right, match & (F.bit_count(differing) <= RADIUS) & (first == left["number"])).select("query", "fingerprint", "n")


def next_in_order(ids: DataFrame) -> DataFrame:
    """Each row of ``ids`` (with a ``doc_id``) with ``next_id``, the next smaller one; after the smallest comes the largest.

    Ids are sorted in ranges; only one row for each range is sorted together.
    """
    ranged = written(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ranges")
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    down = Window.orderBy(F.desc("range"))
    everywhere = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("range", F.coalesce(F.lead("top").over(down), F.first("top").over(everywhere)).alias("after"))
    inside = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    return (
        ranged.withColumn("next_id", F.lead("doc_id").over(inside))
        .join(tops, "range")
        .withColumn("next_id", F.coalesce("next_id", "after"))
        .drop("range", "after")
    )


def edit_stability(docs: DataFrame, query_every: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints move when the last third of a text is replaced.

    The edited text ends with the beginning of the next document's, in
    descending order of ids.  Columns: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next`` and ``n_near``: for
    ids divisible by ``query_every`` the number of other documents whose
    fingerprints differ in at most ``RADIUS`` bits, else NULL.

    A NULL text counts as empty, with fingerprint 0.  Rows without an id are
    left out; equal rows give one row; other columns are not read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(
        "doc_id is not null"
    )
    links = written(next_in_order(texts.select("doc_id", F.length("text").cast("long").alias("n_chars")).distinct()), "order")
    needs = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("edited_id"), F.expr("n_chars div 3").alias("need"))
    ends = texts.join(needs, "doc_id").select(F.col("edited_id").alias("doc_id"), F.expr("substring(text, 1, int(need))").alias("end"))
    start = F.expr("substring(text, 1, length(text) - length(text) div 3)")
    edited = texts.join(ends, "doc_id").select("doc_id", "text", F.concat(start, "end").alias("edited"))
    versions = edited.select(
        "doc_id",
        F.unhex(F.sha2("edited", 256)).alias("sha"),
        F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("v"),
    )
    words = versions.select("doc_id", "sha", F.col("v.edited").alias("edited"), F.explode(F.split("v.text", r"\s+")).alias("word"))
    prints = written(word_votes(words, ["doc_id", "sha", "edited"]), "votes")

    own = prints.where("not edited").select("doc_id", "sha", "fingerprint")
    moved = prints.where("edited").select("doc_id", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    counted = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    asked = own.where(F.col("doc_id") % query_every == 0).select(F.col("fingerprint").alias("query")).distinct()
    near = near_fingerprints(counted, asked).groupBy("query").agg((F.sum("n") - 1).alias("near"))
    return (
        links.join(own, "doc_id")
        .join(moved, "doc_id")
        .join(following, "next_id")
        .join(near, F.col("fingerprint") == F.col("query"), "left")
        .select(
            "doc_id",
            "n_chars",
            F.lower(F.hex("sha")).alias("edited_sha256"),
            hex_digits(F.col("fingerprint")).alias("fingerprint"),
            hex_digits(F.col("edited_fingerprint")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
            F.when(F.col("doc_id") % query_every == 0, F.col("near")).alias("n_near"),
        )
    )
