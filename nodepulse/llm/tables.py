"""Intermediate tables shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.session import scratch_path

# Rows and bytes per Arrow batch handed to Python: texts can be long, so batches
# stay small enough for a worker's memory.
TEXT_ROWS_PER_BATCH, BYTES_PER_BATCH = 500, 32 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand long texts to Python workers in small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(column):
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
