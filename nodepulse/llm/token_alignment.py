"""Align the tokens that two tokenizers make of the same texts.

Each token covers a range of a text's bytes.  For a batch of documents, a binary
search finds for every token start the other side's token that covers it.  Two
ranges overlap exactly when one starts inside the other, so both directions together
give all overlaps.  Where tokens of both sides end at the same byte, they close a
group that stands for the same piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nodepulse.llm.tables import small_batches, written
from nodepulse.llm.word_ids import joined_ranges, plain_text_encoder

# Characters that are aligned together, and links whose pairs of ids are counted together before they are shuffled.
# Aligning takes some hundred bytes for each character.
CHARS_PER_MERGE, LINKS_PER_BLOCK = 1 << 17, 1 << 20
PLACES = "array<struct<a: int, b: int>>"
BLOCKS = "block long, docs array<{}>, n_links array<int>, pairs array<long>, times array<int>, places binary"


class Spellings:
    """The bytes behind each id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = tokens, np.array([len(x) for x in tokens])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        return self._data[joined_ranges(self._starts[ids], self.sizes[ids])].tobytes()


class BytePairs(Spellings):
    """A byte-level tokenizer file: ids of texts, and the bytes behind each id."""

    def __init__(self, path: str):
        self.encoder = plain_text_encoder(path)
        # Printable characters stand for themselves, the other bytes for characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        tokenizer = self.encoder.tokenizer
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        super().__init__([bytes(byte[c] for c in t) if t and byte.keys() >= set(t) else (t or "").encode() for t in tokens])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encoder.encode(texts)


class Pieces(Spellings):
    """A sentence-piece model file, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        super().__init__(
            [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode([t[1:] for t in texts], num_threads=1)]


@cache
def worker_tokenizer(path: str) -> BytePairs | Pieces:
    """The tokenizer that all tasks of one Python worker share."""
    return Pieces(path) if path.endswith(".model") else BytePairs(path)


@dataclass
class Side:
    """One tokenizer's tokens of a batch: ids, the document and the byte at which each starts and ends."""

    ids: np.ndarray
    counts: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _side(ids: list[np.ndarray], sizes: np.ndarray) -> Side:
    flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int64)
    counts = np.array([len(x) for x in ids], np.int64)
    end = np.cumsum(sizes[flat])
    return Side(flat, counts, np.repeat(np.arange(len(ids)), counts), end - sizes[flat], end)


def align(texts: list[str | None], a: BytePairs | Pieces, b: BytePairs | Pieces) -> tuple[Side, Side, np.ndarray, np.ndarray]:
    """Tokens of both sides, the overlaps as pairs of token numbers, and the bytes where groups end.

    Texts are read with a space before them.  Those whose tokens don't add up to
    the same bytes on both sides have no tokens.
    """
    spaced = [" " + t if t else "" for t in texts]
    both = [a.encode(spaced), b.encode(spaced)]
    for i, text in enumerate(spaced):
        data = text.encode()
        if not text or any(t.spell(ids[i]) != data for t, ids in zip((a, b), both)):
            both[0][i] = both[1][i] = np.zeros(0, np.uint32)
    left, right = (_side(ids, t.sizes) for t, ids in zip((a, b), both))
    # Places run on from document to document, and both sides have the same bytes of each, so a search never leaves a document.
    over = [
        np.stack([np.arange(len(left.ids)), np.searchsorted(right.start, left.start, side="right") - 1], axis=1),
        np.stack([np.searchsorted(left.start, right.start, side="right") - 1, np.arange(len(right.ids))], axis=1),
    ]
    # Tokens that start together are found from both sides.
    new = left.start[over[1][:, 0]] != right.start[over[1][:, 1]]
    links = np.concatenate([over[0], over[1][new]])
    links = links[np.lexsort((links[:, 1], links[:, 0]))]
    return left, right, links, np.intersect1d(left.end, right.end, assume_unique=True)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by about ``CHARS_PER_MERGE`` characters of their texts."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // CHARS_PER_MERGE)) + 1
    for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(first, last - first)


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _places(a: np.ndarray, b: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32())], ["a", "b"])


def _notation(left: Side, right: Side, closed: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Each document's groups as text, like ``11,12|7;13|8,9``; ``closed`` are the tokens before each group's end."""
    order, ends = np.empty(len(left.ids) + len(right.ids), np.int64), np.empty(len(left.ids) + len(right.ids), np.uint8)
    sides = ((left, closed[0], np.concatenate([[0], closed[1]]), "|"), (right, closed[1], closed[0], ";"))
    ids = np.concatenate([left.ids, right.ids])
    for side, own, others, mark in sides:
        group = np.repeat(np.arange(len(own)), np.diff(own, prepend=0))
        place = np.arange(len(group)) + others[group]
        order[place] = np.arange(len(group)) + (len(left.ids) if side is right else 0)
        ends[place] = ord(",")
        ends[place[own - 1]] = ord(mark)
    ids = ids[order]
    # Each number is spelled once, with leading zeros that are not shown.
    numbers = np.arange(ids.max(initial=0) + 1, dtype=np.int32)[:, None]
    powers = 10 ** np.arange(len(str(len(numbers) - 1)), dtype=np.int32)[::-1]
    digits = np.concatenate([(numbers // powers % 10 + ord("0")).astype(np.uint8)[ids], ends[:, None]], axis=1)
    shown = np.concatenate([(numbers >= powers)[ids], np.ones((len(ids), 1), bool)], axis=1)
    shown[:, -2] = True
    # The last group of a document has no mark behind it.
    last = np.cumsum(left.counts + right.counts)
    shown[last[left.counts > 0] - 1, -1] = False
    offsets = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], last])]
    return pa.StringArray.from_buffers(len(last), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(digits[shown]))


def _aligned_batches(batches: Iterator[pa.RecordBatch], a: str, b: str) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`aligned_tokens` for batches of ids and texts."""
    for batch in (part for whole in batches for part in _parts(whole)):
        left, right, links, ends = align(batch.column(1).to_pylist(), worker_tokenizer(a), worker_tokenizer(b))
        first_a, first_b = (np.cumsum(s.counts) - s.counts for s in (left, right))
        closed = np.searchsorted(left.end, ends, side="right"), np.searchsorted(right.end, ends, side="right")
        of_link, of_group = left.doc[links[:, 0]], left.doc[closed[0] - 1] if len(ends) else ends
        columns = [
            batch.column(0),
            _lists(left.counts, pa.array(left.ids, pa.int32())),
            _lists(right.counts, pa.array(right.ids, pa.int32())),
            _lists(np.bincount(of_group, minlength=batch.num_rows), _places(closed[0] - first_a[of_group], closed[1] - first_b[of_group])),
            _lists(np.bincount(of_link, minlength=batch.num_rows), _places(links[:, 0] - first_a[of_link], links[:, 1] - first_b[of_link])),
            _notation(left, right, closed),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a_ids", "b_ids", "groups", "links", "notation"])


def aligned_tokens(docs: DataFrame, a: str, b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, a_ids, b_ids, groups, links, notation`` of every row of ``docs``.

    ``a`` and ``b`` are paths of tokenizer files that every executor can read.
    ``links`` holds the places in ``a_ids`` and ``b_ids`` of tokens that overlap,
    ``groups`` how many tokens of each side lie before the end of each group, and
    ``notation`` the ids of all groups as text, like ``11,12|7;13|8,9``.  A NULL or
    empty text, or one that a tokenizer changes, has no tokens.  Rows may repeat or
    lack an id; other columns are not read.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _aligned_batches(batches, a, b),
        f"doc_id {kind}, a_ids array<int>, b_ids array<int>, groups {PLACES}, links {PLACES}, notation string",
    )


def _block(docs: list[pa.Array], pairs: list[np.ndarray], counts: list[np.ndarray], number: int) -> pa.RecordBatch:
    """One row with documents and the different pairs of linked ids in them; each link names its pair by place."""
    distinct, place, times = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    width = "<u2" if len(distinct) <= 1 << 16 else "<u4"
    docs = pa.concat_arrays(docs)
    columns = {
        "block": pa.array([number]),
        "docs": _lists(np.array([len(docs)]), docs),
        "n_links": pa.array([np.concatenate(counts)], pa.list_(pa.int32())),
        "pairs": pa.array([distinct], pa.list_(pa.int64())),
        "times": pa.array([times], pa.list_(pa.int32())),
        "places": pa.array([place.astype(width).tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    docs, pairs, counts = [], [], []
    for batch in batches:
        ids = [batch.column(i).flatten().to_numpy() for i in (1, 2)]
        before = [np.cumsum(n) - n for n in (pc.list_value_length(batch.column(i)).to_numpy() for i in (1, 2))]
        links, count = batch.column(3).flatten(), pc.list_value_length(batch.column(3)).to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), count)
        a, b = (ids[i][links.field(i).to_numpy() + before[i][owner]].astype(np.int64) for i in (0, 1))
        docs.append(batch.column(0)), pairs.append(b << 32 | a), counts.append(count)
        if sum(map(len, pairs)) >= LINKS_PER_BLOCK:
            yield _block(docs, pairs, counts, task << 32 | number)
            docs, pairs, counts, number = [], [], [], number + 1
    if docs:
        yield _block(docs, pairs, counts, task << 32 | number)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the links whose count is the best of their second id, and the sum of all counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            docs, n_links = batch.column(0)[i].values, batch.column(1)[i].values.to_numpy()
            known, data = batch.column(3)[i].values, batch.column(2)[i].as_py()
            count = np.zeros(len(known), np.int64)
            best = np.zeros(len(known), np.int64)
            place = known.field(0).to_numpy()
            count[place], best[place] = known.field(1).to_numpy(), known.field(2).to_numpy()
            links = np.frombuffer(data, "<u4" if len(data) == 4 * n_links.sum() else "<u2")
            ends = np.concatenate([[0], np.cumsum(n_links)])
            sums = [np.concatenate([[0], np.cumsum(x[links])])[ends] for x in (best, count)]
            yield pa.RecordBatch.from_arrays([docs, *(pa.array(np.diff(s)) for s in sums)], ["doc", "n_best", "count_sum"])


def link_scores(aligned: DataFrame) -> DataFrame:
    """``doc, n_best, count_sum`` for rows of ``doc`` (anything) with ``a_ids, b_ids, links`` of ``aligned_tokens``.

    A pair of ids counts as often as links in all of ``aligned`` hold it.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` are those
    whose pair counts most of all pairs with the same second id.  Pairs are
    counted by blocks of documents first, so a pair that is everywhere is
    shuffled once a block.
    """
    kind = aligned.schema["doc"].dataType.simpleString()
    return _scored(aligned.select("doc", "a_ids", "b_ids", "links").mapInArrow(_link_blocks, BLOCKS.format(kind)), kind)


def _scored(blocks: DataFrame, kind: str) -> DataFrame:
    """Count the pairs of all blocks and give each document its scores."""
    blocks = written(blocks, "link-blocks")
    each = blocks.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = written(counts.select("pair", "n", (F.col("n") == most).cast("int").alias("best")), "pair-counts")
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("known"))
    found = blocks.select("block", "docs", "n_links", "places").join(known, "block", "left")
    none = F.array().cast("array<struct<place: int, n: bigint, best: int>>")
    found = found.select("docs", "n_links", "places", F.coalesce("known", none).alias("known"))
    return found.mapInArrow(_scores, f"doc {kind}, n_best long, count_sum long")


def _summary(aligned: pa.RecordBatch) -> pa.RecordBatch:
    """Documents with how many tokens, groups and links they have and a digest of their groups, for ``_link_blocks``."""
    sizes = [pc.list_value_length(aligned.column(i)).cast(pa.int64()) for i in (1, 2, 3, 4)]
    digests = pa.array([sha256(x.as_buffer()).hexdigest() if x.as_buffer().size else "" for x in aligned.column(5)], pa.string())
    docs = pa.StructArray.from_arrays([aligned.column(0), *sizes, digests], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return pa.RecordBatch.from_arrays([docs, *(aligned.column(i) for i in (1, 2, 4))], ["doc", "a_ids", "b_ids", "links"])


def overlap_report(docs: DataFrame, a: str, b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of :func:`aligned_tokens`, a SHA-256 of its ``notation`` and the scores of :func:`link_scores` per row.

    Links are many times larger than the texts, so they are counted in the Python
    worker that finds them and never handed to Spark.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    kind = f"struct<doc_id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"
    blocks = rows.mapInArrow(lambda batches: _link_blocks(map(_summary, _aligned_batches(batches, a, b))), BLOCKS.format(kind))
    return _scored(blocks, kind).select(
        "doc.doc_id", "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links", "n_best", "count_sum", "doc.groups_sha256"
    )
