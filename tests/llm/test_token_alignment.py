"""Token alignment against a search over all pairs of tokens, with the tokenizers' own calls."""

import os
import random
import subprocess
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nodepulse.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, with strings of special tokens, odd spaces and characters that have no token of their own."""
    pick = random.Random(1)
    parts = ["a", "the", " ", "  ", "é", "\n", "<s>", "日", "ing", ".", "7", "\r", '"', "<|endoftext|>", "　"]
    return [None, "", "a▁b", " ", *("".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(120))]


def slow_alignment(text):
    """Ids of both sides, overlapping tokens and groups."""
    if not text:
        return [], [], [], []
    pairs, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    pairs.encode_special_tokens = True
    found = pairs.encode(" " + text, add_special_tokens=False)
    ids = [found.ids, pieces.encode(text)]
    left = [b"".join(token_alignment.worker_tokenizer(FILES[0]).tokens[i] for i in ids[0][:n]) for n in range(len(ids[0]) + 1)]
    right = [b""]
    for i, piece in zip(ids[1], map(pieces.id_to_piece, ids[1])):
        right.append(right[-1] + (bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not left[-1] == right[-1] == (" " + text).encode():
        return [], [], [], []
    left, right = (list(map(len, side)) for side in (left, right))
    links = [(i, j) for i in range(len(ids[0])) for j in range(len(ids[1])) if left[i] < right[j + 1] and right[j] < left[i + 1]]
    groups = [(left.index(end), right.index(end)) for end in sorted({*left[1:]} & {*right[1:]})]
    return *ids, links, groups


@pytest.mark.parametrize("block", [1 << 21, 50])
def test_alignment_and_scores(spark, texts, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "LINKS_PER_BLOCK", block)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the thing", "x"), (9, "the thing", "x"), (9, "the thing", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    aligned = token_alignment.aligned_tokens(docs, *FILES).cache()
    want = Counter()
    scores, slow = Counter(), [(i, slow_alignment(t)) for i, t, _ in rows]
    for i, (a, b, links, groups) in slow:
        steps = zip([(0, 0), *groups], groups)
        text = ";".join(",".join(map(str, a[p:r])) + "|" + ",".join(map(str, b[q:s])) for (p, q), (r, s) in steps)
        want[i, tuple(a), tuple(b), tuple(links), tuple(groups), text] += 1
        scores.update((b[y], a[x]) for x, y in links)
    plain = lambda pairs: tuple(map(tuple, pairs))
    got = Counter((r.doc_id, tuple(r.a_ids), tuple(r.b_ids), plain(r.links), plain(r.groups), r.notation) for r in aligned.collect())
    assert got == want
    best = {}
    for (second, _), n in scores.items():
        best[second] = max(best.get(second, 0), n)
    counts = [(i, [(scores[b[y], a[x]], b[y]) for x, y in links]) for i, (a, b, links, _) in slow]
    found = token_alignment.link_scores(aligned.select(F.struct("doc_id").alias("doc"), "a_ids", "b_ids", "links"))
    assert Counter((r.doc.doc_id, r.n_best, r.count_sum) for r in found.collect()) == Counter(
        (i, sum(n == best[second] for n, second in own), sum(n for n, _ in own)) for i, own in counts
    )
    sizes = [F.size(c).cast("long").alias(c) for c in ("a_ids", "b_ids", "groups", "links")]
    described = aligned.select("doc_id", *sizes, F.when(F.col("notation") == "", "").otherwise(F.sha2("notation", 256))).collect()
    scored = {i: (sum(n == best[second] for n, second in own), sum(n for n, _ in own)) for i, own in counts if i not in (9, None)}
    report = token_alignment.overlap_report(docs, *FILES).collect()
    assert Counter((*r[:5], r.groups_sha256) for r in report) == Counter(map(tuple, described))
    assert {r.doc_id: (r.n_best, r.count_sum) for r in report if r.doc_id not in (9, None)} == scored


def test_without_documents_there_is_nothing(spark):
    aligned = token_alignment.aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert aligned.count() == 0
    assert token_alignment.overlap_report(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    assert token_alignment.link_scores(aligned.select(F.struct("doc_id").alias("doc"), "a_ids", "b_ids", "links")).count() == 0


def test_long_texts_take_little_memory():
    """Made-up words; a worker holds the tokens of some texts at a time."""
    pick = random.Random(2)
    words = ["".join(pick.choices("aeinorst", k=5)) for _ in range(2000)]
    texts = [" ".join(pick.choices(words, k=5000)) for _ in range(30)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(30)), pa.array(texts)], ["doc_id", "text"])
    list(token_alignment._aligned_batches([batch.slice(0, 1)], *FILES))
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in token_alignment._aligned_batches([batch], *FILES)) == 30
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_ids_spell_the_texts_they_were_made_of():
    """Made-up texts, one of them empty."""
    texts = [" café 日本 a\tb", "", " 12 %"]
    for tokenizer in map(token_alignment.worker_tokenizer, FILES):
        assert [tokenizer.spell(ids) for ids in tokenizer.encode(texts)] == [t.encode() for t in texts]


ALIGN_STREAM = """
import sys
import pyarrow as pa
from nodepulse.llm.token_alignment import _aligned_batches
rows = pa.ipc.open_stream(sys.stdin.buffer)
print(*(i for batch in _aligned_batches(rows, *sys.argv[1:]) for i in batch.column(0).to_pylist()))
"""


def test_a_new_worker_aligns_what_it_is_sent():
    """A worker that has made no array of its own yet."""
    rows = pa.RecordBatch.from_pydict({"doc_id": [7], "text": ["the thing"]})
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, rows.schema) as stream:
        stream.write_batch(rows)
    folder = Path(token_alignment.__file__).parents[2]
    found = subprocess.run([sys.executable, "-c", ALIGN_STREAM, *FILES], cwd=folder, input=sent.getvalue().to_pybytes(), capture_output=True, check=True)
    assert found.stdout.split() == [b"7"]
