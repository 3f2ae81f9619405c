"""Each operator on small made-up tables with odd rows, against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodepulse.llm import fingerprints, language_id, mixing, near_duplicates, nearest, packing, pair_grammar, preferences, repeated_text, url_reputation
from nodepulse.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string, component_id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, and NULL, empty and odd ones."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 150))) for _ in range(50)]
    passage = " ".join(pick.choices(words, k=60))
    texts += [texts[0], texts[1] + " x", "a " + passage, passage + " é", "é" * 300, None, "", "  \n", None]
    return [(3 * i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", 0, "r", "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicate_groups(docs, rows, nothing):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    prints = {r[0]: near_duplicates.fingerprint(r[1], 3) for r in rows}
    names = {i: i for i in prints}
    for _ in prints:
        names = {i: min(names[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", names[i]) for i in prints}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("contexts", [20_000, 3])
def test_repeats_are_removed(docs, rows, nothing, monkeypatch, contexts):
    monkeypatch.setattr(repeated_text, "CONTEXTS", contexts)
    span, places = 100, {}
    data = {r[0]: (r[1] or "").encode() for r in rows}
    for i, text in data.items():
        for at in range(len(text) - span + 1):
            places.setdefault(text[at : at + span], []).append((i, at))
    gone = {i: set() for i in data}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i].update(range(at, at + span))
    got = repeated_text.remove_repeats(docs, span).select("doc.*", "cut.kept").collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == {i: bytes(b for at, b in enumerate(t) if at not in gone[i]) for i, t in data.items()}
    assert any(gone.values()) and repeated_text.remove_repeats(nothing, span).count() == 0


def test_mixture_keeps_its_limits(docs, nothing):
    uses = mixing.mix_sources(docs, max_repeats=2.0)
    passes = uses.groupBy("source").agg(F.sum("tokens").alias("used"), F.max("pass").alias("last")).collect()
    assert max(r["last"] for r in passes) <= 2
    with_words = docs.where(F.length(F.trim(F.regexp_replace("text", r"\s", ""))) > 0)
    assert with_words.join(uses, "doc_id", "left_anti").count() == 0
    half = mixing.mix_sources(docs, entropy=1.0, budget=1000.0).agg(F.sum("tokens")).first()[0]
    assert 1000 <= half <= 1000 + 4 * 150
    assert mixing.mix_sources(nothing, max_repeats=2.0).count() == 0


def test_packing_and_token_shards(spark, docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, size=64).collect()
    taken = {(p.sequence_id, at) for p in pieces for at in range(p.offset, p.offset + p.length)}
    total = sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert len(taken) == total == sum(p.length for p in pieces) and max(at for _, at in taken) < 64
    assert packing.pack_documents(nothing, path).count() == 0
    for table, n in ((docs, len(rows)), (nothing, 0)):
        folder = scratch_path(spark, "test-shards")
        pair_grammar.write_token_shards(table, path, folder, end_id=0)
        read = sorted(pair_grammar.read_token_shards(spark, folder).collect())
        assert len(read) == n and [r.start for r in read] == np.cumsum([0, *(r.n_tokens for r in read)])[:n].tolist()


def test_edited_fingerprints(docs, rows, nothing):
    got = {r.doc_id: r for r in fingerprints.edit_stability(docs).collect()}
    down = [(r[0], r[1] or "") for r in reversed(rows)]
    for (i, text), (after, other) in zip(down, [*down[1:], down[0]]):
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        differing = int(got[i].fingerprint, 16) ^ int(got[after].fingerprint, 16)
        assert got[i].near_next == pytest.approx(1 - differing.bit_count() / 64)
        near = sum((int(got[i].fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= 3 for r in got.values()) - 1
        assert got[i].n_near == (near if i % 20 == 0 else None)
    assert fingerprints.edit_stability(nothing).count() == 0


def test_nearest_neighbours(spark):
    random_ = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_.normal(size=(300, 8)))]
    vectors += [(300 + i, vectors[0][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).collect()
    all_ = np.array([v for _, v in vectors])
    want = set()
    for i in range(0, 330, 20):
        scores = (all_ * all_[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(330), -scores)) if j != i][:5]
        want |= {(i, rank + 1, int(j), float(scores[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_each_vector_meets_all_of_its_own_length(spark):
    table = spark.createDataFrame([(i, [float(i)] * (2 + i % 2)) for i in range(1, 9)] + [(9, [1.0] * 4)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(table, table, k=5).collect()}
    assert got == {(i, j) for i in range(1, 9) for j in range(1, 9) if i != j and i % 2 == j % 2}


def test_languages_of_unseen_texts(spark, nothing):
    """Made-up languages that differ in their syllables."""
    pick = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "en", "ung"]}
    texts = [(i, " ".join("".join(pick.choices(syllables[k], k=3)) for _ in range(40)), k) for i in range(60) for k in syllables]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 40"))
    names, scores = language_id.predict(model, [t for i, t, _ in texts if i >= 40])
    assert names == [k for i, _, k in texts if i >= 40] and 0.5 < min(scores) <= max(scores) <= 1
    assert language_id.predict(model, [None, "", "12 !"]) == (["und"] * 3, [0.0] * 3)
    assert language_id.predict(language_id.fit_languages(nothing), ["abc"]) == (["und"], [0.0])


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x?q#f", "https://b.a.com/en/1", "http://www.a.com/en/", None, "no url", "http://c.org", "ftp://com/", "http://xcom/"]
    bad = [f"http://bad.net/es/{i}" for i in range(50)] + ["http://bad.net/other"]
    bad += [f"http://good.com/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, ["com/", "www.a.com/en/"], ["a.com/en/", "net/es/"]).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("a.com", "/x", "com/"), ("b.a.com", "/en/1", "a.com/en/"), ("www.a.com", "/en/", "www.a.com/en/"), ("", "", None),
        ("", "", None), ("c.org", "", None), ("com", "/", "com/"), ("xcom", "/", None),
    ]
    assert got[1].verdict == "block" and got[5].verdict == "allow" and got[len(urls) + 50].verdict == "block"
    assert url_reputation.judge_urls(pages.limit(0), ["com/"], []).count() == 0


def test_new_domains_take_after_their_suffix(spark):
    """Made-up hosts: all pages with a rule are blocked under net, and allowed under com and co.uk."""
    known = [f"http://{name}{i}.{suffix}/x/" for i in range(5) for name in ("a", "b") for suffix in ("net", "com", "co.uk")]
    new = ["http://new.net/", "http://www.new.net/", "http://new.com/", "http://new.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(new + known * 5)), "page_id long, url string")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, ["com/x/", "co.uk/x/"], ["net/x/"]).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(4)] == [(None, "block")] * 2 + [(None, "allow")] * 2


def test_preference_pairs(spark):
    """Made-up chat turns."""
    kind = "conv_id long, turn long, role string, text string"
    shared = [(1, 1, "user", "hi"), (2, 5, "user", None)]
    chosen = spark.createDataFrame([*shared, (1, 2, "assistant", "yes"), (3, 1, "user", "alone")], kind)
    rejected = spark.createDataFrame([*shared, (1, 3, "assistant", "no"), (1, 4, "user", "?")], kind)
    got = {r.pair_id: r for r in preferences.preference_examples(chosen, rejected).collect()}
    assert set(got) == {1, 2} and got[2].chosen == got[2].rejected == ""
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].chosen == "<|assistant|>\nyes<|end|>\n"
    [(start, length)] = got[1].rejected_spans
    assert got[1].rejected[start : start + length] == "no<|end|>\n"


def test_a_filter_on_what_is_left_does_not_cut_texts_again(spark, capsys):
    docs = spark.createDataFrame([(1, "abcdefgh"), (2, "xabcdefx")], "doc_id long, text string")
    rest = repeated_text.remove_repeats(docs, span=4).where("cut.n_removed < cut.n_bytes").select("doc.doc_id", "cut.kept")
    rest.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {tuple(r) for r in rest.collect()} == {(1, b"gh"), (2, b"xx")}
