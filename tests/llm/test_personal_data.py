"""Personal data: patterns against plain regular expressions, the network against slopes and held-out windows.

All addresses and numbers here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodepulse.llm import personal_data, tagging_network

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((kind, *m.span()))
    return found


def made_up(pick, kind):
    if kind == "email":
        return f"{pick.choice(['ann', 'b.li', 'x_9'])}{pick.randint(1, 99)}@mail{pick.randint(0, 9)}.example.com"
    if kind == "ip":
        return ".".join(str(pick.randint(0, 255)) for _ in range(4))
    if kind == "card":
        digits = [pick.randint(0, 9) for _ in range(15)]
        return "".join(map(str, digits + [next(d for d in range(10) if luhn(digits + [d]))]))
    return f"+1 ({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    words = ["de", "la", "heit", "the", "über", "on,", "ing."]
    text = lambda: " ".join(pick.choices(words, k=pick.randint(3, 60)))
    return [f"{text()} {made_up(pick, pick.choice(personal_data.KINDS))} {text()}" for _ in range(600)]


def test_patterns_equal_plain_ones(texts):
    pick = random.Random(2)
    odd = ["".join(pick.choices(["@", ".", "a", "b-", "12", "255", "1", " ", "+", "-", "(", "4111 1111", "é", "a@b.c"], k=pick.randint(1, 40))) for _ in range(3000)]
    for text in [*odd, *texts, "", "1" * 5000, "4111111111111111"]:
        assert personal_data.known_spans(text) == plain_spans(text)
    # These would take hours if each place were tried.
    for text in ("a" * 1_000_000 + " b@c.de", "9" * 1_000_000, "1." * 500_000):
        assert len(personal_data.known_spans(text)) <= 250_000


def test_network_slopes_and_sequences():
    random_ = np.random.default_rng(0)
    network = tagging_network.TaggingNetwork(*(w.astype(float) for w in tagging_network.TaggingNetwork.fresh(4, 3, 1).weights()))
    data, labels = random_.integers(0, 129, (6, 5)), random_.integers(0, 3, (6, 5))
    for weights, slopes in zip(network.weights(), network.gradients(data, labels)[1]):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        middle, ends = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = middle + step
            ends.append(network.gradients(data, labels)[0])
        weights[at] = middle
        assert slopes[at] == pytest.approx((ends[0] - ends[1]) / 2e-3, rel=0.02)
    scores, best = network.scores(data), network.decode(data)
    for i in range(5):
        paths = np.stack(np.meshgrid(*[range(3)] * 6, indexing="ij"), -1).reshape(-1, 6)
        value = scores[np.arange(6), paths, i].sum(axis=1) + network.moves[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert (paths[value.argmax()] == best[:, i]).all()


def test_other_spellings_are_learned(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    model = personal_data.fit_personal_data(docs.where("doc_id < 500"))
    pick, other, places = random.Random(5), [], []
    for i in range(100):
        kind = pick.choice(["email", "phone"])
        span = made_up(pick, kind)
        span = span.replace("@", " @ ") if kind == "email" else span.removeprefix("+")
        before = " ".join(pick.choices(["de", "the", "on,"], k=pick.randint(1, 80)))
        other.append(f"{before} {span} la heit")
        places.append((kind, len(before) + 1, len(before) + 1 + len(span)))
    clean = ["the ing. de la " * 20, "on 12 de 2024, la 7", None, "", "@", "the\n" * 100_000]
    rows = spark.createDataFrame(list(enumerate([*other, *clean, *texts[500:]])), "doc_id long, text string")
    got = {r.doc_id: r.found for r in rows.select("doc_id", personal_data.personal_data(model, F.col("text")).alias("found")).collect()}
    assert sum(place in [(s.kind, s.start, s.end) for s in got[i]] for i, place in enumerate(places)) >= 80
    assert not any(got[len(other) + i] for i in range(len(clean)))
    for i, text in enumerate(texts[500:], len(other) + len(clean)):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.known] == plain_spans(text)
    nothing = personal_data.fit_personal_data(docs.limit(0))
    assert docs.limit(1).select(F.size(personal_data.personal_data(nothing, F.col("text")))).first()[0] == 1
