"""The operators applied to the corpus tables with production settings.

Each function takes a session and the folder holding the tables.  Tokenizer
files are looked up in the folder named by the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.llm.fingerprints import edit_stability
from nodepulse.llm.language_id import fit_languages, language_of
from nodepulse.llm.mixing import mix_sources
from nodepulse.llm.near_duplicates import near_duplicate_groups
from nodepulse.llm.nearest import nearest_neighbours
from nodepulse.llm.packing import pack_documents
from nodepulse.llm.pair_grammar import read_token_shards, write_token_shards
from nodepulse.llm.periodic_runs import collapsed_text, periodic_runs
from nodepulse.llm.personal_data import KINDS, fit_personal_data, personal_data
from nodepulse.llm.repeated_text import remove_repeats
from nodepulse.llm.tables import read_table
from nodepulse.llm.token_alignment import overlap_report
from nodepulse.llm.url_reputation import judge_urls
from nodepulse.session import scratch_path

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every crawled page, from URL rules and host reputation."""
    return judge_urls(read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document when small sources may be seen up to four times."""
    return mix_sources(read_table(spark, folder, "documents"), max_repeats=4.0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words_per_shingle=3)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, size=1024)


def stable_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it changes with a third of the text."""
    return edit_stability(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed shards and read them back."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return read_token_shards(spark, path)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that occur twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, span=200).select(
        "doc.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """How often words go round in circles in each of ``docs``: the number of runs, the one with most periods, and digests.

    ``runs_sha256`` is over all runs, ``collapsed_sha256`` over the text with each
    run cut to its first period.
    """

    def more_periods(a, b):
        """Negative if run ``a`` comes before ``b``: by length / period, compared without rounding, then by start and period."""
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return F.when((more > less) | ((more == less) & earlier), -1).otherwise(1)

    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    found = found.select("doc.doc_id", "runs", best.alias("best"), lines.alias("lines"), collapsed_text(F.col("doc.text"), F.col("runs")).alias("rest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("rest", 256).alias("collapsed_sha256"),
    )


def tokenizer_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common these overlaps are in the corpus."""
    docs = read_table(spark, folder, "documents")
    return overlap_report(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data; counts and digest cover the usual spellings, ``spans`` all."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data(fit_personal_data(docs), F.col("text")).alias("found"))
    found = found.select("doc_id", "found", F.filter("found", lambda s: s["known"]).alias("base"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
