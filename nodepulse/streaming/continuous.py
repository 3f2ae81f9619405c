"""Continuous pairing, ticket coding, sessions and error-burst alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import nan_to_null
from nodepulse.operators.joins import band_join
from nodepulse.operators.sequences import islands
from nodepulse.plans import tickets
from nodepulse.schemas import INPUT_SCHEMAS
from nodepulse.sources.stored import PartitionedTable
from nodepulse.streaming.sources import run_to_completion, stream_table

PAIR_COLUMNS = ("node_id", "sampled_at", "cpu_sampled_at", "avg_response_time", "availability", "avg_load", "percent_memory_used")


def _by_batch(spark: SparkSession, path: str, schema, ts: str | None = None) -> PartitionedTable:
    """A table whose rows have a ``batch``, partitioned by it and before it by the day of ``ts``, so a repeated batch replaces its own rows."""
    days = {"day": F.to_date(ts)} if ts else {}
    return PartitionedTable(spark, path, schema, {**days, "in_batch": F.col("batch")})


def _tagged(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch", F.lit(batch_id).cast("long"))


def _of_days(table: PartitionedTable, days: set[str]) -> DataFrame:
    """Rows of these sample days; no other folder is read."""
    return table.rows().where(F.col("day").isin(sorted(days))).drop("day", "in_batch")


class PairStream:
    """Exact continuous band join of response and CPU rows.

    Each pair is emitted by the micro-batch in which the later of its two rows
    arrives: new responses join all CPU rows seen so far (older batches plus
    this one), and older responses join the new CPU rows.  A replayed batch
    replaces its own output, so pairs are neither lost nor doubled, whatever
    the lateness or clock skew of the rows.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: RunConfig | None = None):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg or RunConfig()
        response = "node_id long, sampled_at timestamp_ntz, avg_response_time double, availability double, batch long"
        cpu = "node_id long, cpu_sampled_at timestamp_ntz, avg_load double, percent_memory_used double, batch long"
        self.resp = _by_batch(spark, f"{self.root}/raw/response", _schema(spark, response), "sampled_at")
        self.cpu = _by_batch(spark, f"{self.root}/raw/cpu", _schema(spark, cpu), "cpu_sampled_at")
        out = "node_id long, sampled_at timestamp_ntz, cpu_sampled_at timestamp_ntz, avg_response_time double, availability double, avg_load double, percent_memory_used double, batch long"
        self.pairs = _by_batch(spark, f"{self.root}/pairs", _schema(spark, out))

    def source(self, base: str, max_files: int | None = None) -> DataFrame:
        r = stream_table(self.spark, base, "response_samples", max_files).select(
            F.lit("r").alias("_feed"), "node_id", "sampled_at", "avg_response_time", "availability"
        )
        c = stream_table(self.spark, base, "cpu_samples", max_files).select(
            F.lit("c").alias("_feed"), "node_id", F.col("sampled_at").alias("cpu_sampled_at"), "avg_load", "percent_memory_used"
        )
        return r.unionByName(c, allowMissingColumns=True)

    def _days(self, rows: DataFrame, ts: str) -> set[str]:
        """Sample days a batch's rows can pair into: each row's day one band before and after."""
        band = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max(self.cfg.band_before_seconds, self.cfg.band_after_seconds)))
        days = rows.select(F.explode(F.array(F.to_date(F.col(ts) - band), F.to_date(F.col(ts) + band))).alias("d")).distinct()
        return {str(r.d) for r in days.collect() if r.d is not None}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Pair this batch's rows with each other and with the earlier rows of the days they touch.

        Raw rows are partitioned by sample day, so the earlier rows read per
        batch are only those of the touched days (a bounded set even with clock
        skew), not the whole history.
        """
        batch = _tagged(batch, batch_id).persist()
        try:
            new_r = batch.where(F.col("_feed") == "r").select(*self.resp.schema.fieldNames())
            new_c = batch.where(F.col("_feed") == "c").select(*self.cpu.schema.fieldNames())
            before = F.col("batch") < batch_id
            old_c = _of_days(self.cpu, self._days(new_r, "sampled_at")).where(before)
            old_r = _of_days(self.resp, self._days(new_c, "cpu_sampled_at")).where(before)
            b, a = self.cfg.band_before_seconds, self.cfg.band_after_seconds
            loads, new_loads = old_c.unionByName(new_c).drop("batch"), new_c.drop("batch")
            fresh = band_join(new_r.drop("batch"), loads, ["node_id"], "sampled_at", "cpu_sampled_at", b, a)
            late = band_join(old_r.drop("batch"), new_loads, ["node_id"], "sampled_at", "cpu_sampled_at", b, a)
            # Pairs can be far more than samples, so they are stored where they are found.
            self.pairs.write_partition(_tagged(fresh.unionByName(late).select(*PAIR_COLUMNS), batch_id), str(batch_id))
            self.resp.write(new_r)
            self.cpu.write(new_c)
        finally:
            batch.unpersist()

    def run(self, base: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
        q = self.source(base, max_files).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        run_to_completion(q.trigger(availableNow=True).start())
        return self.result()

    def result(self) -> DataFrame:
        return self.pairs.read().select(*PAIR_COLUMNS)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def stream_ticket_facts(spark: SparkSession, base: str, out_path: str, checkpoint: str, cfg: RunConfig | None = None) -> DataFrame:
    """Code every tenant incident once as it arrives; the file sink commits exactly once per batch."""
    cfg = cfg or RunConfig()
    rows = tickets.tenant_tickets(stream_table(spark, base, "help_desk"), cfg).select(*tickets.fact_columns(cfg, None))
    query = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path)
    run_to_completion(query.trigger(availableNow=True).start())
    return spark.read.parquet(out_path)


SESSION_START, SESSION_END = "2026-03-01 00:00:00", "2026-03-04 00:00:00"


def sessions(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Reporting sessions per node: runs of samples with no gap above ``gap_seconds``."""
    avail = nan_to_null(F.col("availability"))
    per_time = df.groupBy("node_id", "sampled_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(avail).alias("a_sum"), F.count(avail).alias("a_n")
    )

    def within(prev, cur):
        micros = F.unix_micros(cur.cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
        return micros <= F.lit(gap_seconds * 1_000_000)

    runs = islands(
        per_time, ["node_id"], "sampled_at", F.lit(True), joins=within,
        aggregates={"samples": ("sum", F.col("n")), "a_sum": ("sum", F.col("a_sum")), "a_n": ("sum", F.col("a_n"))},
    )
    return runs.select(
        "node_id",
        F.col("first_ts").alias("session_start"),
        F.col("last_ts").alias("session_end"),
        F.col("samples").cast("long").alias("samples"),
        F.try_divide(F.col("a_sum"), F.nullif(F.col("a_n"), F.lit(0)).cast("double")).alias("avg_availability"),
    )


class SessionStream:
    """Sessions kept current as samples arrive.

    There is one current list of sessions, stored by the day on which they end.
    Each batch rebuilds the stretch near its new rows and replaces the days from
    the first that this touches on; earlier days are not read.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: RunConfig | None = None):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg or RunConfig()
        raw = StructType([*INPUT_SCHEMAS["response_samples"], StructField("batch", LongType())])
        self.raw = _by_batch(spark, f"{self.root}/raw/response", raw, "sampled_at")
        ddl = "node_id long, session_start timestamp_ntz, session_end timestamp_ntz, samples long, avg_availability double"
        self.out = PartitionedTable(spark, f"{self.root}/sessions", _schema(spark, ddl), {"day": F.to_date("session_end")})

    def source(self, base: str, max_files: int | None = None) -> DataFrame:
        ts = F.col("sampled_at")
        lo, hi = F.lit(SESSION_START).cast("timestamp_ntz"), F.lit(SESSION_END).cast("timestamp_ntz")
        return stream_table(self.spark, base, "response_samples", max_files).where((ts >= lo) & (ts <= hi))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute only the stretch of each touched node's history that new rows can change.

        New rows at times ``x0..x1`` can only merge with sessions that come
        within the gap of that range; every row outside the stretch from the first
        such session's start to the last one's end is more than a gap away, so
        sessions there stay as they are.
        """
        gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(self.cfg.lookback_seconds))
        self.raw.write(_tagged(batch, batch_id))
        bounds = batch.groupBy("node_id").agg(F.min("sampled_at").alias("x0"), F.max("sampled_at").alias("x1")).persist()
        [first] = bounds.agg(F.to_date(F.min("x0") - gap).cast("string")).first()
        if first is None:
            return
        near = F.coalesce((F.col("session_start") <= F.col("x1") + gap) & (F.col("session_end") >= F.col("x0") - gap), F.lit(False))
        tagged = self.out.rows().where(F.col("day") >= first).join(bounds, "node_id", "left").withColumn("_near", near)
        stretch = (
            tagged.where(F.col("_near"))
            .groupBy("node_id")
            .agg(F.min("session_start").alias("s0"), F.max("session_end").alias("s1"))
            .join(bounds, "node_id", "right")
            .select("node_id", F.least("x0", F.coalesce("s0", "x0")).alias("lo"), F.greatest("x1", F.coalesce("s1", "x1")).alias("hi"))
            .persist()
        )
        days = stretch.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("d")).distinct()
        rows = _of_days(self.raw, {str(r.d) for r in days.collect()}).join(stretch, "node_id")
        rows = rows.where((F.col("sampled_at") >= F.col("lo")) & (F.col("sampled_at") <= F.col("hi")))
        rebuilt = sessions(rows.drop("lo", "hi", "batch"), self.cfg.lookback_seconds)
        kept = tagged.where(~F.col("_near")).select(*rebuilt.columns)
        self.out.write(rebuilt.unionByName(kept), sorted(day for day in self.out.partitions() if day[0] >= first))
        stretch.unpersist()
        bounds.unpersist()

    def run(self, base: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
        q = self.source(base, max_files).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        run_to_completion(q.trigger(availableNow=True).start())
        return self.result()

    def result(self) -> DataFrame:
        return self.out.read()


class ErrorBurstStream:
    """Windowed error totals per interface with Spark's stateful aggregation.

    Windows are 300 s, aligned to whole multiples of 300 s (so to local
    midnight).  The watermark allows the whole telemetry span plus the
    maximum lateness, so no in-span row is dropped as late; the state of a
    window is released once the watermark passes it.  Updated windows are
    written per micro-batch and the newest value per window wins.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: float = 1000.0, window_seconds: int = 300, watermark: str = "36 hours"):
        self.spark, self.root = spark, root.rstrip("/")
        self.threshold, self.window_seconds, self.watermark = threshold, window_seconds, watermark
        ddl = "interface_id long, window_start timestamp_ntz, errors double, samples long, batch long"
        self.out = _by_batch(spark, f"{self.root}/windows", _schema(spark, ddl))

    def aggregated(self, base: str, max_files: int | None = None) -> DataFrame:
        from nodepulse.config import SPAN_END, SPAN_START

        rows = stream_table(self.spark, base, "error_samples", max_files)
        ts = F.col("sampled_at")
        rows = rows.where((ts >= F.lit(SPAN_START).cast("timestamp_ntz")) & (ts <= F.lit(SPAN_END).cast("timestamp_ntz")))
        zero = F.lit(0.0)
        errs = sum(F.coalesce(nan_to_null(F.col(c)), zero) for c in ("in_errors", "out_errors", "crc_align_errors"))
        rows = rows.withColumn("_event", ts.cast("timestamp")).withColumn("_e", errs).withWatermark("_event", self.watermark)
        agg = rows.groupBy("interface_id", F.window("_event", f"{self.window_seconds} seconds").alias("w")).agg(
            F.sum("_e").alias("errors"), F.count(F.lit(1)).alias("samples")
        )
        return agg.select("interface_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "errors", "samples")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write(_tagged(batch, batch_id))

    def run(self, base: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
        q = (
            self.aggregated(base, max_files)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
        )
        run_to_completion(q.trigger(availableNow=True).start())
        return self.result()

    def result(self) -> DataFrame:
        rows = self.out.read()
        w = Window.partitionBy("interface_id", "window_start")
        latest = rows.withColumn("_newest", F.max("batch").over(w)).where(F.col("batch") == F.col("_newest"))
        return latest.where(F.col("errors") >= F.lit(self.threshold)).select("interface_id", "window_start", "errors", "samples")
