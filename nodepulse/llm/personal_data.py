"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the usual spellings.  A character network, trained on
labelled windows of the corpus, adds spans in other spellings, such as a phone
number without a plus or an address with spaces around its ``@``.  All kinds hold a
digit or an ``@``, so the network reads only windows that have one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.tables import small_batches, written
from nodepulse.llm.tagging_network import TaggingNetwork, characters, train

KINDS = ("email", "ip", "card", "phone")
SIGN = re.compile(r"[0-9@]")
# Windows overlap by half, so a span of up to half a window lies whole in one of them.
WINDOW = 96
UNITS, UPDATES = 16, 300
SPANS = "array<struct<kind: string, start: bigint, end: bigint, known: boolean>>"

# A number is tried from its first digit only: a match that fails there fails at the others as well.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9]([ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn checksum is right."""
    digits = _digits(text)
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` outwards, which takes no longer for long texts without one."""
    back, done = text[::-1], 0
    for at in re.finditer("@", text):
        after = DOMAIN.match(text, at.start())
        size = len(text) - at.start()
        start = max(done, at.start() - len(LOCAL.match(back, size)[0])) if after else at.start()
        if start < at.start():
            done = after.end()
            yield start, done


def known_spans(text: str) -> list[Span]:
    """Spans in their usual spelling by kind, then start, in code points."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for kind, pattern, right in (("ip", IP, is_address), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if right(m[0])]
    return found


# What a span in another spelling has to look like.
OTHER_SPELLINGS: dict[str, Callable[[str], bool]] = {
    "email": lambda s: [("email", 0, len(t := re.sub(r"\s", "", s)))] == known_spans(t) and s.count(" ") <= 2,
    "ip": lambda s: bool(IP.fullmatch(t := s.replace(" ", ""))) and is_address(t),
    "card": lambda s: bool(re.fullmatch(r"[0-9]+([ .-]{1,3}[0-9]+)*", s)) and is_card(s),
    "phone": lambda s: bool(re.fullmatch(r"\(?[0-9]+([ ().-]+[0-9]+)+", s)) and is_phone(s),
}


def _respelled(kind: str, text: str, pick: random.Random) -> str:
    """The same span as people also write it."""
    if kind == "email":
        return text.replace("@", pick.choice([" @ ", " @", "@ "]))
    if kind == "ip":
        return text.replace(".", pick.choice([" . ", ". "]))
    if kind == "card":
        digits = re.sub(r"[ -]", "", text)
        return pick.choice([".", "  ", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return text.removeprefix("+")


def labelled_windows(text: str, pick: random.Random) -> Iterator[tuple[str, list[Span]]]:
    """Windows around each digit or ``@`` with the spans in them, half of which are spelled otherwise."""
    spans, done = sorted(known_spans(text), key=lambda s: s[1]), 0
    signs = [m.start() for m in SIGN.finditer(text)]
    for at in signs:
        if at < done:
            continue
        first = max(0, at - pick.randrange(WINDOW // 2))
        own = [s for s in spans if first <= s[1] and s[2] <= first + WINDOW]
        done = first + WINDOW
        if any(s[1] < done and first < s[2] and s not in own for s in spans):
            continue
        out, labels, place = "", [], first
        for kind, start, end in own:
            if start >= place:
                shown = text[start:end]
                out += text[place:start]
                shown = _respelled(kind, shown, pick) if pick.random() < 0.5 else shown
                labels.append((kind, len(out), len(out) + len(shown)))
                out, place = out + shown, end
        out += text[place:done]
        if not labels or labels[-1][2] <= WINDOW:
            yield out[:WINDOW].ljust(WINDOW), labels


@dataclass
class PersonalDataModel:
    network: TaggingNetwork | None


def fit_personal_data(docs: DataFrame, text: str = "text", windows: int = 4000, seed: int = 0) -> PersonalDataModel:
    """Learn from about ``windows`` labelled windows of ``docs``, chosen by a hash; that bounds what reaches the driver.

    Without any labelled span the model adds nothing.
    """
    small_batches(docs.sparkSession)

    def labelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for own in frame["text"]:
                pick = random.Random(f"{seed} {len(own)} {own[:100]}")
                for window, spans in labelled_windows(own, pick):
                    rows.append((pick.random(), window, [KINDS.index(k) for k, _, _ in spans], [s for _, s, _ in spans], [e for _, _, e in spans]))
            yield pd.DataFrame(rows, columns=["chance", "part", "kinds", "starts", "ends"])

    some = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = some.mapInPandas(labelled, "chance double, part string, kinds array<int>, starts array<int>, ends array<int>")
    # Written first, so that their number is known and each task sends only its share to the driver.
    found = written(found, "labelled-windows")
    rows = found.where(F.col("chance") * max(1, found.count()) < windows).limit(2 * windows).collect()
    rows.sort(key=lambda r: (r.chance, r.part))
    if not any(r.kinds for r in rows):
        return PersonalDataModel(None)
    labels = np.zeros((WINDOW, len(rows)), np.int64)
    for i, row in enumerate(rows):
        for kind, start, end in zip(row.kinds, row.starts, row.ends):
            labels[start:end, i] = 2 * kind + 2
            labels[start, i] = 2 * kind + 1
    return PersonalDataModel(train(characters([r.part for r in rows]), labels, 2 * len(KINDS) + 1, UNITS, UPDATES, seed))


def _decoded(labels: np.ndarray) -> Iterator[Span]:
    """Spans of one window: a first label and those inside that follow it."""
    for start in np.flatnonzero(labels % 2 == 1):
        inside = np.flatnonzero(labels[start + 1 :] != labels[start] + 1)
        end = start + 1 + (inside[0] if len(inside) else len(labels) - start - 1)
        yield KINDS[labels[start] // 2], int(start), int(end)


def learned_spans(network: TaggingNetwork, texts: list[str]) -> list[list[Span]]:
    """Spans that the network finds in each text, reconciled between overlapping windows.

    A span that touches the cut end of a window is left to the next window.  Of
    spans that overlap, the one farthest from the ends of its window stays.
    """
    places = []
    for i, text in enumerate(texts):
        halves = {m.start() // (WINDOW // 2) for m in SIGN.finditer(text)}
        places += [(i, half * (WINDOW // 2)) for half in sorted(halves | {h - 1 for h in halves if h})]
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    for at in range(0, len(places), 512):
        some = places[at : at + 512]
        labels = network.decode(characters([texts[i][first : first + WINDOW].ljust(WINDOW) for i, first in some]))
        for column in np.flatnonzero(labels.any(axis=0)):
            i, first = some[column]
            for kind, start, end in _decoded(labels[:, column]):
                before, after = start if first else WINDOW, WINDOW - end if first + WINDOW < len(texts[i]) else WINDOW
                if min(before, after) > 0:
                    found[i].append((-min(before, after), (kind, first + start, min(first + end, len(texts[i])))))
    return [_apart([span for _, span in sorted(own)]) for own in found]


def _apart(spans: list[Span], taken: list[Span] | None = None) -> list[Span]:
    """Spans in the given order that overlap none before them, nor any of ``taken``."""
    kept: list[Span] = []
    for span in spans:
        if not any(span[1] < end and start < span[2] for _, start, end in [*kept, *(taken or [])]):
            kept.append(span)
    return kept


def personal_data(model: PersonalDataModel, text: Column) -> Column:
    """All spans of each text by kind, then start; ``known`` tells those in their usual spelling.

    Places are code points, the end exclusive.  A NULL text has no spans.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        texts = [t if t and SIGN.search(t) else "" for t in texts]
        known = [known_spans(t) if t else [] for t in texts]
        more = learned_spans(model.network, texts) if model.network else [[] for _ in texts]
        out = []
        for own, base, added in zip(texts, known, more):
            added = _apart([s for s in added if OTHER_SPELLINGS[s[0]](own[s[1] : s[2]])], base)
            rows = [(*s, True) for s in base] + [(*s, False) for s in added]
            rows.sort(key=lambda r: (KINDS.index(r[0]), r[1]))
            out.append([dict(zip(("kind", "start", "end", "known"), r)) for r in rows])
        return pd.Series(out, dtype=object)

    return find(text)
