"""Periodic runs against brute force, over tiles of every size and odd rows."""

import random

import pytest

from nodepulse.llm import periodic_runs


def slow_runs(words):
    """(start, length, period) of all runs, by trying each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different words, with stretches that repeat."""
    pick = random.Random(4)
    made = []
    for n in [*range(0, 300, 7), 2000]:
        words = []
        while len(words) < n:
            unit = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(1, pick.choice([3, 12, n // 5 + 1])))
            words += (unit * pick.randint(1, 7))[: pick.randint(1, n)]
        made.append(pick.choice([" ", "\n", " \t "]).join(words[:n]))
    return [*made, None, "", " \n ", "x\xa0x\xa0x x x x x", "é " * 9]


@pytest.mark.parametrize("tile", [1 << 20, 16])
def test_runs_equal_those_of_a_search_by_period(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(None, texts[30], "r"), (5, texts[31], "r"), (5, texts[31], "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.periodic_runs(docs)
    got = found.select("doc.*", found.runs.alias("found"), periodic_runs.collapsed_text(found.doc.text, found.runs).alias("rest")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").encode().split()
        runs = slow_runs(words)
        assert [tuple(r) for r in row.found] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.rest == b" ".join(w for i, w in enumerate(words) if i not in again).decode()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_run_is_stitched_from_its_tiles(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE", 64)
    docs = spark.createDataFrame([(1, "a b c " * 20_000 + "d")], "doc_id long, text string")
    [row] = periodic_runs.periodic_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 3)]


def test_runs_reach_the_texts_of_any_corpus_in_the_same_way(spark):
    """A few made-up words: even runs that would fit a broadcast are merged with their texts."""
    docs = spark.createDataFrame([(1, "a b " * 9), (2, "c d e"), (3, None)], "doc_id long, text string")
    found = periodic_runs.periodic_runs(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {r.doc.doc_id: [tuple(x) for x in r.runs] for r in found.collect()} == {1: [(0, 18, 2)], 2: [], 3: []}
