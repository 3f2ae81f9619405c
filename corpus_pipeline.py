"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the raw tables.  All but the last return the columns of the documents.
Results are written to the shared folder between stages, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.llm.language_id import UNDETERMINED, fit_languages, language_of
from nodepulse.llm.mixing import mix_sources
from nodepulse.llm.near_duplicates import near_duplicate_groups
from nodepulse.llm.packing import pack_documents
from nodepulse.llm.queries import tokenizer_file
from nodepulse.llm.repeated_text import remove_repeats
from nodepulse.llm.tables import read_table, written

# A longer text whose bytes don't agree on any language this much is in none of those known.  With a language left out
# of training, from a twentieth to half of its texts score less; a higher bound would cost texts in known languages.
LEAST_LANGUAGE_SCORE, SHORT_TEXT = 0.5, 200
MAX_REPEATS = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus is labelled with.

    Short texts score low in any language, so these stay.
    """
    found = language_of(fit_languages(docs), F.col("text"))
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    sure = (F.col("found.score") >= LEAST_LANGUAGE_SCORE) | (F.length("doc.text") < SHORT_TEXT)
    known = (F.col("found.lang") != UNDETERMINED) & sure
    return judged.where(known).select("doc.*")


def with_keys(docs: DataFrame) -> DataFrame:
    """``doc, key, text, source``: the key tells rows apart that differ in id or text; those without an id come last."""
    key = F.struct(F.isnull("doc_id").alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(F.struct("*").alias("doc"), key.alias("key"), "text", "source")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that are equal in id and text one stays.  Different texts under one
    id, or without an id, are different documents.
    """
    rows = with_keys(docs)
    groups = near_duplicate_groups(rows, words_per_shingle=3, doc_id="key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 200 bytes that occur twice; drop documents of which nothing is left."""
    rest = remove_repeats(docs, span=200).where("cut.n_removed < cut.n_bytes or cut.n_bytes = 0")
    # A character that was cut in two is dropped.
    text = F.when(F.col("cut.n_removed") == 0, F.col("doc.text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    )
    return rest.select(F.col("doc").withField("text", text).alias("doc")).select(
        F.col("doc").withField("n_chars", F.length("doc.text").cast("long")).alias("doc")
    ).select("doc.*")


def mix_document_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use every document once, and those of small sources up to twice, in the order of the mixture, by which they are packed."""
    rows, order = with_keys(docs), ["pass", "block_rank", "place"]
    uses = mix_sources(rows, max_repeats=MAX_REPEATS, doc_id="key").select(F.col("doc_id").alias("key"), *order).distinct()
    return rows.join(uses, "key").repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")


def pack_training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=1024)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing", mix_document_sources),
    ("packing", pack_training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
