"""Find and remove every long string that occurs more than once in a corpus.

A *window* is any string of ``span`` bytes inside one document.  Of the short
substrings in a window, the one with the least hash is its anchor, so equal
windows have equal anchors at the same place.  Neighbouring windows mostly share
their anchor, and only the anchors, a few for every hundred bytes, are shuffled.

Windows around one anchor form a *context*.  Contexts found twice are repeated in
whole.  Where an anchor has different contexts, their suffixes from the anchor on
are sorted (see ``suffix_sort``): windows are equal when the suffixes agree for
long enough to the right, which neighbours in the sorted order show, and the
bytes to the left are equal too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.suffix_sort import PrefixHashes, Suffixes
from nodepulse.llm.tables import small_batches, written

SPAN = 200
ANCHOR = 64
# Bytes of text hashed together, and contexts sorted together.
CHUNK, CONTEXTS = 1 << 22, 20_000

ANCHOR_COLUMNS = "start long, windows long, anchor long, key long, context long"


def find_anchors(text: np.ndarray, ends: np.ndarray, span: int, anchor: int) -> dict[str, np.ndarray]:
    """Anchors of joined documents that end at ``ends``, with the windows each stands for.

    ``start`` is the first window, ``anchor`` the anchor's distance from it, and
    ``key`` and ``context`` are hashes of the anchor and of all its windows' bytes.
    """
    names = ("start", "windows", "anchor", "key", "context")
    begins = np.concatenate([[0], ends[:-1]])
    long_enough = ends - begins >= span
    if not long_enough.any():
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = PrefixHashes(text)
    keys = hashes.of_length(anchor)
    rank = keys ^ (keys >> np.uint64(29))
    rank *= np.uint64(0xBF58476D1CE4E5B9)
    # The high half orders the anchors, the low half finds the first of the least.
    least = (rank >> np.uint64(32)) << np.uint64(32) | np.arange(len(rank), dtype=np.uint64)
    width, covered = span - anchor + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    change = np.zeros(len(text) + 1, np.int64)
    change[begins[long_enough]] += 1
    change[ends[long_enough] - span + 1] -= 1
    windows = np.flatnonzero(np.cumsum(change)[: len(least)])
    at = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Documents that touch never share an anchor: windows lie inside one document.
    first = np.flatnonzero(np.concatenate([[True], np.diff(at) != 0]))
    start, at = windows[first], at[first]
    count = np.diff(np.append(first, len(windows)))
    return dict(zip(names, (start, count, at - start, keys[at].view(np.int64), hashes.of(start, start + count - 1 + span).view(np.int64))))


def _anchor_batches(batches: Iterator[pa.RecordBatch], span: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Anchors of every text; texts longer than a chunk are read in overlapping parts."""

    def found(keys: list, offsets: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) for p in parts])
        columns = find_anchors(np.frombuffer(b"".join(parts), np.uint8), ends, span, anchor)
        owner = np.searchsorted(ends, columns["start"], side="right")
        columns["start"] = columns["start"] - (ends - [len(p) for p in parts])[owner] + np.array(offsets)[owner]
        ids = pa.array(keys, kind).take(pa.array(owner))
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])

    for batch in batches:
        kind = batch.schema.field(0).type
        keys, offsets, parts, size = [], [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            for offset in range(0, max(1, len(data) - span + 1), CHUNK):
                part = data[offset : offset + CHUNK + span - 1]
                keys.append(key), offsets.append(offset), parts.append(part)
                size += len(part)
                if size >= CHUNK:
                    yield found(keys, offsets, parts)
                    keys, offsets, parts, size = [], [], [], 0
        if parts:
            yield found(keys, offsets, parts)


def repeated_windows(contexts: list[bytes], anchors: np.ndarray, windows: np.ndarray, span: int) -> np.ndarray:
    """For each context and window in it, whether an equal window is in another context."""
    text = np.frombuffer(b"".join(contexts), np.uint8)
    ends = np.cumsum([len(c) for c in contexts])
    begins = ends - [len(c) for c in contexts]
    hashes = PrefixHashes(text)
    middles = begins + anchors
    suffixes = Suffixes(text, hashes, middles, ends)
    order = suffixes.sort()
    shared = suffixes.neighbours(order)
    repeated = np.zeros((len(contexts), int(windows.max(initial=0))), bool)
    for left in range(int(anchors.max(initial=0)) + 1):
        # The window that begins this far left of the anchor, where a context has it.
        window = anchors - left
        runs = np.cumsum(shared < span - left)
        has = (window >= 0) & (window < windows)
        mine = np.flatnonzero(has[order])
        who = order[mine]
        before = hashes.of(middles[who] - left, middles[who])
        ranked = np.lexsort((before, runs[mine]))
        fresh = np.ones(len(who), bool)
        fresh[1:] = (np.diff(runs[mine][ranked]) != 0) | (before[ranked][1:] != before[ranked][:-1])
        group = np.cumsum(fresh) - 1
        several = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1) if len(who) else np.zeros(0, np.int64)
        if not len(several):
            continue
        # Equal hashes are verified: compare the bytes with those of the group's first.
        heads = who[ranked][np.flatnonzero(fresh)][group[several]]
        who = who[ranked][several]
        back = np.arange(-left, 0)
        same = (text[middles[who][:, None] + back] == text[middles[heads][:, None] + back]).all(axis=1)
        repeated[who[same], window[who[same]]] = True
    return repeated


def _sort_contexts(table: pa.Table, span: int) -> pa.Table:
    """Repeated stretches of the contexts of one sort.

    Rows with ``digest`` are windows of an anchor whose contexts are spread over
    several sorts; equal digests from two sorts make these repeated as well.
    """
    rows: list[tuple] = []
    if table.num_rows:
        contexts = table["bytes"].to_pylist()
        anchors, windows = table["anchor"].to_numpy(), table["windows"].to_numpy()
        ids, starts = table["doc_id"].to_pylist(), table["start"].to_pylist()
        single, split = table["single"].to_pylist(), table["split"].to_pylist()
        repeated = repeated_windows(contexts, anchors, windows, span)
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        for i, a, b in zip(*np.nonzero(edges == 1), np.nonzero(edges == -1)[1]):
            if single[i]:
                rows.append((ids[i], starts[i] + int(a), starts[i] + int(b) - 1 + span, None))
        for i in np.flatnonzero(split):
            for j in range(windows[i]):
                digest = hashlib.blake2b(contexts[i][j : j + span], digest_size=16).digest()
                rows.append((ids[i], starts[i] + j, starts[i] + j + span, digest))
    columns = zip(*rows) if rows else ([],) * 4
    kinds = (table.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "end", "digest"])


def repeated_spans(docs: DataFrame, span: int = SPAN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans``: the byte ranges covered by windows that begin at two places or more.

    Ranges ``(start, end)`` of UTF-8 bytes may overlap; documents without any are
    left out.  Ids are expected once: rows equal in id and text count as copies
    of each other.  Rows without id or text are left out; other columns are not
    read.
    """
    anchor = min(ANCHOR, span)
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    anchors = texts.mapInArrow(lambda batches: _anchor_batches(batches, span, anchor), f"doc_id {kind}, {ANCHOR_COLUMNS}")

    keys = anchors.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), (F.min("context") == F.max("context")).alias("whole")
    )
    # Written first, so that both sides of the join are shuffled for it and Spark can split a hot key.
    keys = written(keys.where("n > 1").select("key", "whole"), "keys")
    shared = written(anchors.join(keys, "key"), "anchors")
    covered = [F.col("doc_id"), F.col("start"), (F.col("start") + F.col("windows") - 1 + span).alias("end")]

    # Different contexts of one anchor: one of each is compared with the others.
    mixed = shared.where("not whole")
    place = F.struct("doc_id", "start", "windows", "anchor")
    contexts = written(mixed.groupBy("key", "context").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")), "contexts")
    known = mixed.join(contexts.where("n > 1").select("key", "context"), ["key", "context"])
    sorts = max(1, -(-contexts.count() // CONTEXTS))
    spread = contexts.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / CONTEXTS).cast("int").alias("sorts"))
    wanted = (
        contexts.join(spread, "key")
        .select(
            "place.doc_id",
            F.struct(
                "place.start",
                "place.windows",
                "place.anchor",
                (F.col("n") == 1).alias("single"),
                (F.col("sorts") > 1).alias("split"),
                F.pmod(F.xxhash64("key", F.pmod("context", "sorts")), F.lit(sorts)).alias("sort"),
            ).alias("wanted"),
        )
        .groupBy("doc_id")
        .agg(F.collect_list("wanted").alias("wanted"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = pa.array(np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy()))
            flat = batch.column(2).flatten()
            fields = {flat.type.field(i).name: flat.field(i) for i in range(flat.type.num_fields)}
            data = [t.encode() for t in batch.column(1).to_pylist()]
            sizes = zip(owner.to_pylist(), fields["start"].to_pylist(), fields["windows"].to_pylist())
            pieces = [data[i][start : start + windows - 1 + span] for i, start, windows in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), *fields.values(), pa.array(pieces, pa.binary())], ["doc_id", *fields, "bytes"]
            )

    pieces = texts.join(wanted, "doc_id").mapInArrow(
        cut, f"doc_id {kind}, start long, windows long, anchor long, single boolean, split boolean, sort long, bytes binary"
    )
    found = written(
        pieces.groupBy("sort").applyInArrow(
            lambda table: _sort_contexts(table, span), f"doc_id {kind}, start long, end long, digest binary"
        ),
        "repeats",
    )
    across = found.where("digest is not null")
    twice = across.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    spans = (
        shared.where("whole")
        .select(covered)
        .unionByName(known.select(covered))
        .unionByName(found.where("digest is null").drop("digest"))
        .unionByName(across.join(twice, "digest").drop("digest"))
    )
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """A struct ``kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans`` (runs removed) for each text."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, ranges):
            data = (text or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            for start, end in sorted((r["start"], min(r["end"], len(data))) for r in (own if own is not None else ())):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs, removed, at = runs + 1, removed + end - start, end
                elif end > at:
                    removed, at = removed + end - at, end
            kept.append(data[at:])
            rows.append((b"".join(kept), len(data), removed, runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Otherwise a filter on the result would cut every text a second time, in a Python worker of its own.
    return cut.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, span: int = SPAN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, cut``: every row of ``docs`` as a struct, and what is left of its text (see ``without_spans``).

    A NULL text counts as empty.  All columns of ``docs`` are kept, whatever
    their names, as are rows without an id.
    """
    spans = repeated_spans(docs, span, doc_id, text).select(F.col("doc_id").alias("span_id"), "spans")
    rows = docs.select(F.col(doc_id).alias("row_id"), F.struct("*").alias("doc"))
    joined = rows.join(spans, F.col("row_id") == F.col("span_id"), "left")
    return joined.select("doc", without_spans(F.col("doc")[text], F.col("spans")).alias("cut"))
