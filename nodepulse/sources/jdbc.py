"""JDBC source and sink for the monitoring, ticket and warehouse databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partitioning: Mapping[str, object] | None = None,
    properties: Mapping[str, str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Load a table (or a parenthesised sub-query with an alias) over JDBC.

    ``partitioning`` = ``{"column": ..., "lower": ..., "upper": ..., "partitions": n}``
    splits the read into ``n`` parallel range queries; without it the read
    is a single query, suitable only for small results.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option("fetchsize", fetchsize)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning:
        reader = (
            reader.option("partitionColumn", partitioning["column"])
            .option("lowerBound", partitioning["lower"])
            .option("upperBound", partitioning["upper"])
            .option("numPartitions", partitioning["partitions"])
        )
    return reader.load()


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    fields: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10_000,
) -> None:
    """Append rows to a table in batches; an empty frame appends nothing."""
    out = df.select(*fields) if fields else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
