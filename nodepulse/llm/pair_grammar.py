"""Store token ids compactly by replacing frequent pairs with new symbols.

Documents are written in ascending order of their id, in shards.  In each shard
the most frequent pairs of neighbouring symbols are replaced by new symbols,
again and again, so that a symbol may stand for a long run of ids.  A shard keeps
the pair behind each new symbol and how many ids it expands to, so the ids at
any position can be read without expanding what comes before.

A shard is one row of a Parquet table: ``part, shard`` give its place in the
order, ``doc_ids`` and ``doc_tokens`` list its documents, and ``rules``,
``lengths`` and ``symbols`` hold little-endian unsigned integers (32-bit pairs
and lengths; symbols of 16 bits, or 32 where ``wide``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodepulse.llm.tables import small_batches
from nodepulse.llm.word_ids import joined_ranges, worker_encoder

SHARD_TOKENS = 2_000_000
# Each round counts all pairs once and replaces up to this many.  Replacing rarer ones makes shards larger, by more rules and wider symbols.
PAIRS_PER_ROUND, LEAST_COUNT = 5000, 16
SLOT_BITS = 17


@dataclass
class Grammar:
    """Symbols from ``first`` on stand for the pairs in ``rules``; ``lengths`` are the ids they expand to."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def compress(ids: np.ndarray, vocabulary: int) -> Grammar:
    """Replace pairs in ``ids`` (all below ``vocabulary``) until none is frequent."""
    symbols = ids.astype(np.uint32)
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    while len(symbols) > 1:
        narrow = vocabulary + len(rules) <= 1 << 16
        if narrow:
            pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        else:
            pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        ranked = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        counts = np.diff(np.append(starts, len(ranked)))
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:PAIRS_PER_ROUND]]
        if not len(frequent):
            break
        chosen = ranked[starts[frequent]].astype(np.uint64)
        # A table of slots finds a pair's symbol; of pairs with one slot the most frequent stays.
        _, first = np.unique(_slot(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        slots = np.full(1 << SLOT_BITS, -1, np.int64)
        slots[_slot(chosen)] = np.arange(len(chosen))
        rule = slots[_slot(pairs.astype(np.uint64))]
        at = np.flatnonzero(rule >= 0)
        at = at[chosen[rule[at]] == pairs[at]]
        # Neighbouring pairs overlap: take every second one of a run.
        run = np.concatenate([[True], np.diff(at) != 1])
        begin = np.flatnonzero(run)
        place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
        at = at[place % 2 == 0]
        new = vocabulary + len(rules)
        half = np.uint64(16 if narrow else 32)
        added = np.stack([chosen >> half, chosen & np.uint64((1 << int(half)) - 1)], axis=1).astype(np.uint32)
        symbols[at] = new + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        sizes = np.concatenate([np.ones(vocabulary, np.uint32), lengths])
        rules, lengths = np.concatenate([rules, added]), np.concatenate([lengths, sizes[added].sum(axis=1, dtype=np.uint32)])
    return Grammar(vocabulary, rules, lengths, symbols)


def expand(grammar: Grammar, start: int = 0, count: int | None = None) -> np.ndarray:
    """The ids from position ``start`` on, ``count`` of them or all."""
    sizes = np.concatenate([np.ones(grammar.first, np.int64), grammar.lengths.astype(np.int64)])
    symbols = grammar.symbols
    ends = np.cumsum(sizes[symbols])
    stop = int(ends[-1]) if len(ends) else 0
    stop = stop if count is None else min(stop, start + count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = start - int(ends[a] - sizes[symbols[a]])
    symbols = symbols[a:b].astype(np.int64)
    # Each new symbol is expanded once, behind the ids that stand for themselves.
    table = np.concatenate([np.arange(grammar.first), _expanded_rules(grammar)])
    places = np.cumsum(sizes) - sizes
    return table[joined_ranges(places[symbols], sizes[symbols])][skipped : skipped + stop - start].astype(np.uint32)


def _expanded_rules(grammar: Grammar) -> np.ndarray:
    """The ids that all new symbols stand for, one symbol after the other."""
    symbols = grammar.rules.ravel().astype(np.int64)
    while (new := symbols >= grammar.first).any():
        wide = np.repeat(symbols, new + 1)
        second = np.cumsum(new + 1)[new] - 1
        pairs = grammar.rules[symbols[new] - grammar.first]
        wide[second - 1], wide[second] = pairs[:, 0], pairs[:, 1]
        symbols = wide
    return symbols


def _shard_row(schema: pa.Schema, part: int, shard: int, keys: list, ids: list[np.ndarray], vocabulary: int) -> pa.RecordBatch:
    grammar = compress(np.concatenate(ids), vocabulary)
    wide = vocabulary + len(grammar.rules) > 1 << 16
    values = [
        part,
        shard,
        sum(map(len, ids)),
        keys,
        [len(x) for x in ids],
        vocabulary,
        grammar.rules.astype("<u4").tobytes(),
        grammar.lengths.astype("<u4").tobytes(),
        wide,
        grammar.symbols.astype("<u4" if wide else "<u2").tobytes(),
    ]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def write_token_shards(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, end it with ``end_id`` and write the shards as a new table at ``path``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A NULL text has only its end id.  Rows equal in id are ordered by text, a
    NULL id comes first; other columns are not read.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        end, keys, ids, size, schema = np.array([end_id], np.uint32), [], [], 0, None
        for batch in batches:
            schema = schema or pa.schema(
                [
                    ("part", pa.int32()),
                    ("shard", pa.int32()),
                    ("tokens", pa.int64()),
                    ("doc_ids", pa.list_(batch.schema.field(0).type)),
                    ("doc_tokens", pa.list_(pa.int64())),
                    ("vocabulary", pa.int32()),
                    ("rules", pa.binary()),
                    ("lengths", pa.binary()),
                    ("wide", pa.bool_()),
                    ("symbols", pa.binary()),
                ]
            )
            for key, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(key)
                ids.append(np.concatenate([own, end]))
                size += len(own) + 1
                if size >= SHARD_TOKENS:
                    yield _shard_row(schema, part, shard, keys, ids, vocabulary)
                    keys, ids, size, shard = [], [], 0, shard + 1
        if keys:
            yield _shard_row(schema, part, shard, keys, ids, vocabulary)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        per_task,
        f"part int, shard int, tokens long, doc_ids array<{kind}>, doc_tokens array<long>, vocabulary int, "
        "rules binary, lengths binary, wide boolean, symbols binary",
    ).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the ids in the files.

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                grammar = Grammar(
                    row["vocabulary"],
                    np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                    np.frombuffer(row["lengths"], "<u4"),
                    np.frombuffer(row["symbols"], "<u4" if row["wide"] else "<u2"),
                )
                ids = expand(grammar).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["shard"]] * n, pa.int32()),
                        batch.column("doc_ids")[i].values,
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    docs = shards.mapInArrow(per_task, f"part int, shard int, doc_id {kind}, inside long, n_tokens long, ids_crc32 long")
    # Positions of the shards: first inside each part, then of the parts.
    before = (Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*before)), F.lit(0))
    starts = shards.select("part", "shard", inside.alias("shard_start")).join(parts, "part")
    return docs.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
