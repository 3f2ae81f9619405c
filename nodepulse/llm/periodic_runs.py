"""Find and collapse stretches of text in which the same words come round again and again.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are
identical) that holds its period at least four times and that no neighbouring word
extends.  Periods are treated by octaves, ``h`` to ``2h - 1``.  For each octave the
text is cut into overlapping tiles with a boundary every ``2h`` words, so that any
run of the octave crosses a boundary with ``h`` matching words behind it.  How far
the words at a boundary agree with those one period on, to both sides, are the
values of two Z-functions; they are found for the octave's periods only.

Tiles are solved on their own and yield fragments.  Fragments are shuffled by
document and period, and those that touch are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.tables import small_batches, written

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words in a tile without its overlap (more only where a period needs it), and cells compared at once.
TILE, CELLS = 1 << 20, 1 << 21

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _mix(values: np.ndarray) -> np.ndarray:
    # The summand keeps zeros from vanishing in sums.
    values = (values + np.uint64(0xD1B54A32D192ED03)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def _agreement(words: np.ndarray, at: np.ndarray, period: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the words at ``at + steps`` equal those one period on, before the first that doesn't."""
    found = np.empty(len(at), np.int64)
    some = max(1, CELLS // len(steps))
    for i in range(0, len(at), some):
        here = at[i : i + some, None] + steps
        equal = words[here] == words[here + period[i : i + some, None]]
        found[i : i + some] = np.where(equal.all(axis=1), len(steps), equal.argmin(axis=1))
    return found


def _solve_tile(words: np.ndarray, hashes: np.ndarray, first: int, last: int, half: int) -> np.ndarray:
    """Fragments (period, begin, end) of periods ``half`` to ``2 half - 1`` at the boundaries from ``first`` to ``last``.

    Words from ``begin`` to ``end`` equal those one period on.  ``hashes`` are those of the ``half`` words from each place on.
    """
    size = 2 * half
    blocks = hashes[first:last].reshape(-1, size)
    row, column = np.nonzero(blocks[:, half:] == blocks[:, :1])
    if not len(row):
        return np.zeros((0, 3), np.int64)
    at, period = first + row * size, half + column
    if half > 1:
        # A period made of a smaller one is left to the octave of that.
        rows, own = np.unique(row, return_inverse=True)
        small = blocks[rows, 1:half] == blocks[rows, :1]
        small = np.where(small.any(axis=1), small.argmax(axis=1) + 1, size)[own]
        whole = small <= period // 2
        for step in (np.minimum(half, period - small), period - small):
            place = at + np.where(whole, step, 0)
            whole &= hashes[place] == hashes[place + np.where(whole, small, 0)]
        at, period = at[~whole], period[~whole]
    ahead = _agreement(words, at, period, np.arange(size + half))
    behind = _agreement(words, at, period, -1 - np.arange(size))
    return _joined(np.stack([period, at - behind, at + ahead], axis=1))


def _joined(fragments: np.ndarray) -> np.ndarray:
    """Fragments of one period that touch, made one."""
    if not len(fragments):
        return fragments
    fragments = fragments[np.lexsort((fragments[:, 1], fragments[:, 0]))]
    period, begin, end = fragments.T
    fresh = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (begin[1:] > end[:-1])]))
    last = np.append(fresh[1:], len(fragments)) - 1
    return np.stack([period[fresh], begin[fresh], end[last]], axis=1)


def find_fragments(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the (period, begin, end) of every fragment in texts given as word numbers."""
    longest = max(map(len, texts), default=0)
    # Numbers that occur once part the texts, and surround them as far as a boundary looks.
    margin = 2 * longest + 4
    lone = -1 - np.arange(2 * margin + len(texts))
    parts, begins, place = [lone[: margin]], [], margin
    for i, words in enumerate(texts):
        begins.append(place)
        parts += [words, lone[2 * margin + i :][:1]]
        place += len(words) + 1
    words = np.concatenate([*parts, lone[margin : 2 * margin]])
    hashes, half, found = _mix(words.astype(np.uint64)), 1, [np.zeros((0, 3), np.int64)]
    while half * LEAST_PERIODS <= longest:
        size = 2 * half
        step = max(1, TILE // size) * size
        stop = -(-place // size) * size
        first = margin // size * size
        for begin in range(first, stop, step):
            found.append(_solve_tile(words, hashes, begin, min(begin + step, stop), half))
        hashes = _mix(hashes[:-half] + _mix(hashes[half:]))
        half = size
    fragments = np.concatenate(found)
    owner = np.searchsorted(begins, fragments[:, 1], side="right") - 1
    fragments[:, 1:] -= np.array([*begins, 0])[owner, None]
    return owner, fragments


def _numbered(text: str) -> np.ndarray:
    """For each word, the place where it first occurs, so that equal words have equal numbers."""
    # Splitting bytes parts them at ASCII white space only.
    words = text.encode().split()
    return np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, runs``: every row of ``docs`` as a struct, and the runs of its text by start, then period.

    A run has ``start`` (a word's number, from 0), ``length`` and ``period`` in
    words; words are parted by ASCII white space.  A NULL or empty text has no
    runs.  Rows may repeat or lack an id, and other columns are kept whatever
    their names.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ("period", "begin", "end")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, fragments = find_fragments([_numbered(t) for t in batch.column(2).to_pylist()])
            keys = [batch.column(i).take(pa.array(owner)) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, fragments.T)], ["doc_id", "text_hash", *names])

    fragments = rows.where("text is not null").mapInArrow(
        solved, f"doc_id {kind}, text_hash long, period long, begin long, end long"
    )
    before = Window.partitionBy("doc_id", "text_hash", "period").orderBy("begin", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (
        fragments.withColumn("fresh", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("long"))
        .withColumn("run", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "period", "run")
        .agg(F.min("begin").alias("start"), (F.max("end") - F.min("begin") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), F.col("period") * LEAST_PERIODS))
    )
    # A stretch also repeats at multiples of its smallest period.
    runs = stitched.groupBy("doc_id", "text_hash", "start", "length").agg(F.min("period").alias("period"))
    listed = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "period", "length")).alias("runs"))
    listed = written(listed.select(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"), "runs"), "runs")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.struct("*").alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash"))
    in_order = F.transform(F.array_sort("runs"), lambda r: F.struct(r["start"], r["length"], r["period"])).cast(f"array<{RUN}>")
    none = F.array().cast(f"array<{RUN}>")
    # Broadcasting the runs would only work for a small corpus, so texts are shuffled once at any size.
    return keyed.join(listed.hint("merge"), same, "left").select("doc", F.coalesce(in_order, none).alias("runs"))


def collapsed_text(text: Column, runs: Column) -> Column:
    """The text's words joined by single spaces, of each run only the first period; a NULL text is empty."""

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, found):
            words = (text or "").encode().split()
            if len(own):
                keep = np.ones(len(words), bool)
                for run in own:
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            out.append(b" ".join(words).decode())
        return pd.Series(out, dtype=object)

    return collapse(text, runs)
