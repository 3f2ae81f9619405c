"""Pack token sequences into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence.  Only the histogram of
piece lengths decides the packing: lengths are placed longest first, each into
the open patterns with the most room, whole counts at a time.  Patterns are then
joined back to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.tables import small_batches, written
from nodepulse.llm.word_ids import worker_encoder


@dataclass
class Slots:
    """Where pieces of one length go: ranks from ``first_rank`` on to sequences from ``first_sequence`` on."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], size: int) -> tuple[list[Slots], int]:
    """Place all pieces of a length histogram; returns the slots and the number of sequences.

    A pattern is a run of neighbouring sequences with the same lengths in them,
    so splitting one keeps both parts runs.  Each step uses up a pattern or ends a
    length, so the slots grow with the lengths and not with the pieces.
    """
    open_patterns: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, count)
    slots: list[Slots] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, size
        while left:
            if room < length:
                # No pattern has room for the piece: as many new sequences as the rest fills.
                count, room = -(-left // (size // length)), size
                open_patterns[room].append((sequences, count))
                sequences += count
            if not open_patterns[room]:
                room -= 1
                continue
            first, count = open_patterns[room].pop()
            used = min(left, count)
            if used < count:
                open_patterns[room].append((first + used, count - used))
            open_patterns[room - length].append((first, used))
            slots.append(Slots(length, rank, used, first, size - room))
            rank, left = rank + used, left - used
    return slots, sequences


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int, doc_id: str, text: str) -> DataFrame:
    """Pieces of at most ``size`` ids, each with its rank among this task's pieces of its length."""
    small_batches(docs.sparkSession)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = worker_encoder(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((key, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [batch.schema.field(0).type, *[pa.int64()] * 6])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"]
                )
        # The worker lives on and runs other steps, which need the memory.
        encoder.forget()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in ("start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"))
    return rows.mapInArrow(per_task, f"doc_id {kind}, {numbers}")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A document is its ids and then ``end_id``, so a NULL or empty text is one
    piece of one id.  Repeated rows and NULL ids are packed like any other row;
    other columns are not read.  Without documents there are no sequences.
    """
    pieces = written(cut_documents(docs, tokenizer, end_id, size, doc_id, text), "pieces")
    per_task = written(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    # At most one row per length reaches the driver.
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, _ = pack_histogram(histogram, size)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s.length, s.first_rank, s.first_rank + s.count, s.first_sequence, s.offset) for s in slots],
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    order = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("task_rank"))
    fits = (ranked["length"] == table["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(table), fits).select(
        "doc_id",
        "start",
        ranked["length"],
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
