"""What each stage of the corpus pipeline keeps, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PICK = random.Random(6)
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "en", "ung"]}


def prose(lang, n):
    return " ".join("".join(PICK.choices(SYLLABLES[lang], k=PICK.randint(2, 5))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], COLUMNS).repartition(3)


def ids(rows):
    return sorted((r.doc_id for r in rows.collect()), key=lambda i: (i is None, i))


def test_texts_without_letters_go_and_all_in_known_languages_stay(spark):
    known = [(i, prose(lang, 80), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]
    short = [(200, "toka mi.", None, "s"), (201, "schen", None, "s")]
    junk = [(300, "12 34 !", None, "s"), (301, None, None, "s"), (302, "", None, "s")]
    kept = pipeline.keep_known_languages(spark, table(spark, known + short + junk), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert ids(kept) == [*range(120), 200, 201]


def test_one_of_each_group_stays_and_no_other_goes(spark):
    a, b, c = prose("aa", 90), prose("bb", 90), prose("aa", 70)
    rows = [(5, a), (3, a), (None, a), (7, b), (7, c), (7, c), (None, prose("bb", 80)), (None, prose("aa", 60))]
    kept = pipeline.keep_one_of_near_duplicates(spark, table(spark, [(i, t, "aa", None) for i, t in rows]), "")
    assert ids(kept) == [3, 7, 7, None, None]
    assert {r.text for r in kept.where("doc_id = 7").collect()} == {b, c}


def test_repeated_passages_are_cut(spark):
    passage, own = prose("aa", 60), [prose("bb", 50) for _ in range(3)]
    rows = [(1, own[0] + passage), (2, passage + own[1]), (3, own[2]), (4, None)]
    kept = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, table(spark, [(i, t, "aa", "s") for i, t in rows]), "").collect()}
    assert {i: kept[i].text for i in (1, 2, 3)} == {1: own[0], 2: own[1], 3: own[2]}
    assert all(r.n_chars == len(r.text) for r in kept.values() if r.text is not None)


def test_small_sources_are_used_twice_and_none_is_lost(spark):
    rows = [(i, prose("aa", 20), "aa", "large") for i in range(200)] + [(1000 + i, prose("bb", 20), "bb", "small") for i in range(20)]
    rows += [(None, prose("aa", 20), "aa", "large"), (1, prose("aa", 20), "aa", "large")]
    used = pipeline.mix_document_sources(spark, table(spark, rows), "").groupBy("doc_id", "text", "source").count().collect()
    assert len(used) == len(rows)
    assert {r["count"] for r in used if r.source == "small"} == {2} and max(r["count"] for r in used) == 2


def test_packed_sequences_hold_every_token(spark):
    rows = [(i, prose("aa", PICK.randint(1, 900)), "aa", "s") for i in range(40)]
    pieces = pipeline.pack_training_sequences(spark, table(spark, rows), "").collect()
    taken = {(p.sequence_id, at) for p in pieces for at in range(p.offset, p.offset + p.length)}
    assert len(taken) == sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert {p.doc_id for p in pieces} == set(range(40)) and max(at for _, at in taken) < 1024
