"""Exact nearest neighbours by inner product, as a join of blocks of vectors.

Vectors are rounded to 8-bit integers.  The products of a tile of queries and
candidates then bound every true product from both sides.  Only pairs whose upper
bound reaches a query's k-th best lower bound are computed in double precision,
and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS = 1024, 16384
TILE = 2048


class Rounded:
    """Vectors as ``scale * int8`` with the length of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        largest = np.abs(self.exact).max(axis=1, initial=0.0)
        self.scale = np.where(largest > 0, largest, 1.0) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.lost = np.linalg.norm(self.exact - near, axis=1)
        self.size = np.linalg.norm(near, axis=1) + self.lost


def _best_pairs(query_ids: np.ndarray, queries: Rounded, ids: np.ndarray, candidates: Rounded, k: int) -> list[list[tuple[float, int]]]:
    """Per query the k best ``(score, -id)``, best first."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    # Small integers multiply exactly as floats, which use the fast matrix product.
    left = queries.codes.astype(np.float32)
    for start in range(0, len(ids), TILE):
        part = slice(start, start + TILE)
        product = (left @ candidates.codes[part].astype(np.float32).T).astype(np.float64)
        product *= queries.scale[:, None] * candidates.scale[part]
        slack = queries.lost[:, None] * candidates.size[part] + queries.size[:, None] * candidates.lost[part]
        slack += 1e-9 * queries.size[:, None] * candidates.size[part]
        own = query_ids[:, None] == ids[part]
        lower = np.where(own, -np.inf, product - slack)
        if lower.shape[1] >= k:
            floor = np.maximum(floor, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((product + slack >= floor[:, None]) & ~own)
        for some in range(0, len(rows), 100_000):
            r, c = rows[some : some + 100_000], columns[some : some + 100_000] + start
            scores = (queries.exact[r] * candidates.exact[c]).sum(axis=1)
            for row, item in zip(r.tolist(), zip(scores.tolist(), (-ids[c]).tolist())):
                heap = heaps[row]
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
        floor = np.array([max(f, h[0][0]) if len(h) == k else f for f, h in zip(floor, heaps)])
    return [sorted(heap, reverse=True) for heap in heaps]


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows with an id and a finite vector that isn't zero, with the ``width`` of the vector."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("width", F.size("vector"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the largest inner product for each query.

    Candidates are the vectors as long as the query, but for its own id; equal
    scores go to the smaller id; with fewer than k candidates all are returned.
    Vectors that are NULL, empty or zero, or hold a NULL or non-finite number,
    take no part, nor do those without an id.  Ids are expected once; repeated
    rows are candidates of their own.  Other columns are not read.
    """
    candidates, wanted = usable_vectors(vectors, vec_id, vector), usable_vectors(queries, vec_id, vector)
    across, down = max(1, -(-candidates.count() // CANDIDATE_ROWS)), max(1, -(-wanted.count() // QUERY_ROWS))
    own_column = F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int")
    own_row = F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = wanted.select("vec_id", "vector", "width", own_row.alias("down"), every(across).alias("across"))
    candidates = candidates.select("vec_id", "vector", "width", own_column.alias("across"), every(down).alias("down"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> tuple[np.ndarray, Rounded]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["vec_id"].to_numpy(), Rounded(flat.reshape(table.num_rows, -1) if len(flat) else np.zeros((0, 1)))

        rows = []
        if left.num_rows and right.num_rows:
            query_ids, q = matrix(left)
            ids, c = matrix(right)
            for query, best in zip(query_ids.tolist(), _best_pairs(query_ids, q, ids, c, k)):
                rows += [(query, -i, score) for score, i in best]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = (
        wanted.groupBy("width", "down", "across")
        .cogroup(candidates.groupBy("width", "down", "across"))
        .applyInArrow(tile, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
