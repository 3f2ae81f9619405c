"""Identify the language of whole texts with a recurrent network over their bytes.

A text is cut into segments, the network gives every byte of them a probability
for each language, and the text's probabilities are the means over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.llm.byte_network import ByteNetwork, probabilities, train
from nodepulse.llm.tables import small_batches

UNDETERMINED = "und"
SEGMENT = 128
# Segments that go through the network together.
TOGETHER = 512
# The network learns from shorter segments of a bounded sample.
TRAIN_SEGMENT, UNITS, UPDATES = 64, 8, 200


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 400, chars: int = 640) -> LanguageModel:
    """Learn the languages of ``docs`` from about ``per_language`` texts of each, ``chars`` characters of each text.

    That bounds what reaches the driver.  The sample and the place in a text are
    chosen by a hash of ``key``.  Rows without text or language teach nothing;
    without any other row the model knows no language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("hash"))
    rows = rows.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], None)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / counts[name]))])
    chance = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.shiftright("hash", 20), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = (
        rows.where(chance < share[F.col("lang")])
        .select("lang", "hash", F.substring("text", start.cast("int"), F.lit(chars)).alias("part"))
        .limit(2 * per_language * len(languages))
        .collect()
    )
    segments, labels = [], []
    for row in sorted(sample):
        data = row["part"].encode()
        data = data * (1 + TRAIN_SEGMENT // len(data)) if len(data) < TRAIN_SEGMENT else data
        whole = np.frombuffer(data, np.uint8)[: len(data) // TRAIN_SEGMENT * TRAIN_SEGMENT].reshape(-1, TRAIN_SEGMENT)
        segments.append(whole)
        labels += [languages.index(row["lang"])] * len(whole)
    labels = np.array(labels)
    # Draw languages equally often, however rare.
    each = np.bincount(labels, minlength=len(languages)).max()
    drawn = np.concatenate([np.resize(np.flatnonzero(labels == i), each) for i in np.unique(labels)])
    network = train(np.concatenate(segments)[drawn], labels[drawn], len(languages), UNITS, UPDATES)
    return LanguageModel(languages, network)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if model.network is None:
        return names, scores
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    owner, sizes, parts = [], [], []
    totals = np.zeros((len(texts), len(model.languages)))

    def flush() -> None:
        data = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, SEGMENT)
        chances = probabilities(model.network.scores(data.T))
        chances *= (np.arange(SEGMENT)[:, None] < np.array(sizes))[:, None]
        np.add.at(totals, owner, chances.sum(axis=0).T)
        owner.clear(), sizes.clear(), parts.clear()

    for i in known:
        data = texts[i].encode()
        for start in range(0, len(data), SEGMENT):
            part = data[start : start + SEGMENT]
            owner.append(i)
            sizes.append(len(part))
            parts.append(part.ljust(SEGMENT, b" "))
            if len(parts) == TOGETHER:
                flush()
    if parts:
        flush()
    for i in known:
        best = int(totals[i].argmax())
        names[i], scores[i] = model.languages[best], min(1.0, float(totals[i, best] / totals[i].sum()))
    return names, scores


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang, score`` for each text: ``und`` with score 0 if it is NULL or has no letter."""
    small_batches(SparkSession.active())

    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(model, texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return label(text)
