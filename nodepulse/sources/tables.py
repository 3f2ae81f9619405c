"""Typed reads of the input tables.

Each table is one Parquet dataset ``{base}/{name}.parquet``.  It is read with
the explicit schema from :mod:`nodepulse.schemas`; the file footer is checked
first so that a renamed or retyped column fails the job instead of silently
turning into NULLs.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nodepulse.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not carry the columns and types the job expects."""


def check_schema(actual: StructType, expected: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every expected column is present with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def check_every_file(spark: SparkSession, path: str, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` if any file below ``path`` has a column that isn't expected, or another type.

    Spark reads the footers of all files in a distributed job and merges their schemas.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files disagree on a column's type") from error
    check_schema(merged, expected, path)
    if unknown := set(merged.fieldNames()) - set(expected.fieldNames()):
        raise SchemaMismatch(f"{path}: unexpected " + ", ".join(sorted(unknown)))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, validate: bool = True) -> DataFrame:
    """Read input table ``name`` below ``base`` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    path = table_path(base, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base: str, validate: bool = True):
        self.spark = spark
        self.base = base
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.validate)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.base, name)
