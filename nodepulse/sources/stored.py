"""Tables that the jobs keep: partitioned ones, of which a run replaces its own part, and results swapped whole."""

from __future__ import annotations

import calendar
import datetime as _dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nodepulse.functions.time import parse_local

EMPTY = "_empty"
# Rows dealt to more tasks are sorted in memory first (spark.shuffle.sort.bypassMergeThreshold).
MOST_TASKS = 200


def _stored(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """The files at ``paths``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _names(spark: SparkSession, pattern: str) -> list[list[str]]:
    """The folders that match ``pattern``, each as the names below the table's own folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    depth = pattern.count("/*")
    return [f.getPath().toString().split("/")[-depth:] for f in found]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose partitions follow from its rows.

    ``keys`` names the partition columns and gives each as text computed from a
    row.  Writing replaces exactly the partitions that the new rows belong to, so a
    repeated run never doubles its rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: dict[str, Column] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        """All rows with their partition columns; filters on these skip whole folders."""
        schema = StructType(list(self.schema)).add(EMPTY, "boolean")
        for key in self.keys:
            schema = schema.add(key, "string")
        return _stored(self.spark, schema, self.path).where(~F.col(EMPTY)).drop(EMPTY)

    def read(self) -> DataFrame:
        return self.rows().drop(*self.keys)

    def write(self, rows: DataFrame, emptied: list[tuple[str, ...]] = (), many: bool = False) -> None:
        """Replace the partitions of ``rows``, and those ``emptied`` for which there are none.

        With ``many`` partitions, they are dealt to all tasks, one task for each; the more
        of them ``emptied`` names, the more tasks, so that none has to sort a large share
        of the rows.  Otherwise a large partition is split.
        """
        kept = rows.select(*self.schema.fieldNames(), F.lit(False).alias(EMPTY), *[c.cast("string").alias(k) for k, c in self.keys.items()])
        if emptied:
            # A row without values takes the place of the old ones.
            marks = self.spark.createDataFrame(list(emptied), ", ".join(f"{k} string" for k in self.keys))
            kept = kept.unionByName(marks.withColumn(EMPTY, F.lit(True)), allowMissingColumns=True)
        # Rows of a partition are brought together.  Left to itself, Spark has one task write hundreds of small files.
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), min(len(emptied), MOST_TASKS))
        dealt = kept.repartition(tasks, *self.keys) if many else kept.hint("rebalance", *map(F.col, self.keys))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.keys).parquet(self.path)

    def write_partition(self, rows: DataFrame, *values: str) -> None:
        """Replace the partition with these key values by ``rows``, which must all belong to it.

        Each task writes the rows that it computed; they are neither shuffled nor sorted.
        """
        folder = "/".join(f"{key}={value}" for key, value in zip(self.keys, values, strict=True))
        rows.select(*self.schema.fieldNames(), F.lit(False).alias(EMPTY)).write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def partitions(self) -> set[tuple[str, ...]]:
        """The values of the partition columns that have a folder."""
        names = _names(self.spark, self.path + "/*=*" * len(self.keys))
        return {tuple(part.split("=", 1)[1] for part in found) for found in names}


@dataclass(frozen=True)
class SwappedTable:
    """A result that is replaced as a whole: readers see the old or the new one, never a mix.

    Each version has its own folder.  The newest that Spark marked as complete
    counts, so a write that fails changes nothing.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def _version(self) -> int:
        return max((int(names[0].split("=")[1]) for names in _names(self.spark, f"{self.path}/*=*/*SUCCESS")), default=0)

    def exists(self) -> bool:
        return self._version() > 0

    def read(self) -> DataFrame:
        version = self._version()
        return _stored(self.spark, self.schema, *([f"{self.path}/version={version}"] if version else []))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the next version and return them as stored."""
        path = f"{self.path}/version={self._version() + 1}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.read()


def run_id(at: str | _dt.datetime) -> str:
    """Sortable name of a run time (``yyyyMMddTHHmmss``)."""
    return str(at)[:19].replace("-", "").replace(":", "").replace(" ", "T")


def run_key(at: str | _dt.datetime) -> tuple[str, str]:
    """The day and name by which :func:`by_run` files a run."""
    return str(at)[:10], run_id(at)


def by_run(spark: SparkSession, path: str, schema: StructType, ts: str = "ingested_at") -> PartitionedTable:
    """A table with a partition for each run, in a folder for each day."""
    return PartitionedTable(spark, path, schema, {"day": F.to_date(ts), "run": F.date_format(ts, "yyyyMMdd'T'HHmmss")})


@dataclass(frozen=True)
class RollingTable:
    """The rows of runs in the last ``keep_seconds``.

    Run times go round in slots that cover twice that time, so the number of
    partitions is bounded, and expired runs make room for new ones.
    """

    table: PartitionedTable
    ts: str
    keep_seconds: int

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: StructType, keep_seconds: int, ts: str = "ingested_at") -> RollingTable:
        slot = F.pmod(F.unix_seconds(F.col(ts).cast("timestamp")), F.lit(2 * keep_seconds))
        return cls(PartitionedTable(spark, path, schema, {"slot": slot}), ts, keep_seconds)

    def read(self) -> DataFrame:
        return self.table.read()

    def write(self, rows: DataFrame, runs: list[str] = (), many: bool = False) -> None:
        """Replace the runs in ``rows``, and those of ``runs`` (run times) for which there are none."""
        seconds = [calendar.timegm(parse_local(run).timetuple()) for run in runs]
        self.table.write(rows, [(str(s % (2 * self.keep_seconds)),) for s in seconds], many)

    def expire_before(self, cutoff: _dt.datetime) -> None:
        """Empty the partitions of runs before ``cutoff``; a run exactly at it stays."""
        old = self.table.rows().where(F.col(self.ts) < F.lit(str(cutoff)).cast("timestamp_ntz")).select(*self.table.keys).distinct()
        # At most one row a slot.
        if slots := [tuple(r) for r in old.collect()]:
            self.table.write(self.table.spark.createDataFrame([], self.table.schema), slots, many=True)
