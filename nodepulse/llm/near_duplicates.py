"""Group near-duplicate documents by SimHash and Golay-code fuzzy hashing.

Fingerprints are 64 bits.  Of four 16-bit quarters, 3 differing bits leave one
untouched.  The other 48 bits are a 23-bit segment and a 25-bit rest: either the
segment has at most 2 of the differences, and then both fingerprints lie near a
common codeword of the Golay code, or it has all 3, and then the rest is equal.
So two fingerprints within 3 bits always share a key made of an equal quarter
and a codeword index or rest.  Pairs with a common key are verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.components import connected_components
from nodepulse.llm.hamming_codes import DATA_BITS, WORD_BITS, codeword_index, near_codeword_indices
from nodepulse.llm.tables import small_batches, written

HASH_SEED = 42
MAX_DISTANCE = 3
QUARTER = 16
# Fingerprints of one key that are compared with each other in one task.
BLOCK = 4096


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash: a bit is set when over half of the shingles' hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - words_per_shingle + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])[:n]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[-n:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > n).tobytes())


def fingerprints(docs: DataFrame, words_per_shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row with an id."""
    small_batches(docs.sparkSession)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    return rows.mapInArrow(per_batch, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices into ``values`` and the keys under which each is to be found."""
    values = values.astype(np.uint64)
    rows, keys = [], []
    every = np.arange(len(values))
    for quarter in range(4):
        turned = np.uint64(QUARTER * quarter)
        word = (values >> turned) | (values << np.uint64((64 - QUARTER * quarter) % 64)) if quarter else values
        equal = (word & np.uint64(0xFFFF)) << np.uint64(40) | np.uint64(quarter) << np.uint64(56)
        segment = (word >> np.uint64(QUARTER)) & np.uint64((1 << WORD_BITS) - 1)
        rest = word >> np.uint64(QUARTER + WORD_BITS)
        near = near_codeword_indices(segment)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :1]
        rows.append(np.repeat(every, first.sum(axis=1)))
        keys.append((equal[:, None] | near.astype(np.uint64))[first])
        # The rest has 25 bits; with them all equal, the nearest codeword of the segment isn't needed.
        rows.append(every)
        keys.append(equal | rest | np.uint64(1 << 60))
    return np.concatenate(rows), np.concatenate(keys)


def _spanning_links(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``MAX_DISTANCE`` bits that connect what is connected inside each group."""
    order = np.argsort(groups, kind="stable")
    values, groups = values[order], groups[order]
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    a, b = [], []
    # Small groups: compare every row with the next, the one after, and so on, all groups at once.
    small = np.repeat(sizes <= 32, sizes)
    where, own = np.flatnonzero(small), groups[small]
    for step in range(1, 32):
        left = where[:-step] if len(where) > step else where[:0]
        same = own[:-step] == own[step:] if len(where) > step else np.zeros(0, bool)
        if not same.any():
            break
        left, right = left[same], where[step:][same]
        close = np.bitwise_count(values[left] ^ values[right]) <= MAX_DISTANCE
        a.append(values[left[close]])
        b.append(values[right[close]])
    # Large groups: walk from row to row, so that each row is linked once.
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        left = values[start : start + size]
        while len(left):
            front, left = left[:1], left[1:]
            while len(front) and len(left):
                seed, front = front[0], front[1:]
                close = np.bitwise_count(left ^ seed) <= MAX_DISTANCE
                reached, left = left[close], left[~close]
                a.append(np.full(len(reached), seed))
                b.append(reached)
                front = np.concatenate([front, reached])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` between different fingerprints, enough to connect all within ``MAX_DISTANCE`` bits.

    A key with more than ``BLOCK`` fingerprints is split into blocks, and each
    pair of blocks is compared in a group of its own.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values[rows])], ["key", "value"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            table = pa.Table.from_batches(found)
            groups = table["group"].to_numpy()
            a, b = _spanning_links(table["value"].to_numpy().view(np.uint64), groups)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = written(distinct.select("fingerprint").mapInArrow(keyed, "key long, value long"), "keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(other, "own"), F.greatest(other, "own"))
    )
    grouped = (
        keys.join(shared, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("value", F.explode(pairs).alias("group"))
    )
    return grouped.repartition("group").mapInArrow(linked, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most 3 bits are linked; a
    component is named by the smallest document id reachable over links.  A NULL
    text counts as empty and has fingerprint 0, which is linked like any other.
    Repeated rows each get their row; rows without an id are left out; other
    columns are not read.
    """
    prints = written(fingerprints(docs, words_per_shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    components = connected_components(fingerprint_links(distinct))
    named = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = written(named, "components")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_fingerprint = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
