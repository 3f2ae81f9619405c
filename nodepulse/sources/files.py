"""Delimited text sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


MALFORMED = "_malformed"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Delimited text with a header row: quotes are escaped by doubling, and values keep their line breaks and spaces.

    A record with too few or too many fields has its text in ``_malformed``, which
    is NULL for the others.  A header with other names fails the read.
    """
    return (
        spark.read.schema(StructType(list(schema)).add(MALFORMED, "string"))
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """Delimited text with a header: quotes escaped by doubling, spaces kept, NULL as empty."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the same conventions."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
