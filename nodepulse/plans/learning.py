"""Models learned from the telemetry and ticket history.

Feature building is native Spark (aggregations and windows); model fitting
uses Spark ML estimators, which train from distributed data.  Closed-form
models (per-interface trend lines, per-interface profiles) are plain
grouped aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.functions.scalars import FAULT_TYPE_CODES, fault_type_id, nan_to_null
from nodepulse.plans.reports import dedupe_by_group, hour_of
from nodepulse.plans.snapshots import local_traffic
from nodepulse.session import scratch_path
from nodepulse.sources.tables import Tables

# Fault categories the classifier learns; every other value (spelling
# variants, NULL) is a row to fill.
CANONICAL_FAULTS = (*FAULT_TYPE_CODES, "Otro")
OUTAGE_FEATURES = ("avg_response_time", "full_loss_share", "avg_loss", "polls", "avg_load", "max_load", "max_memory_pct")


# Least share of the usual reports that a believed hour has around it.
BELIEVED_SHARE = 0.05
# Hours on either side in which a sender's reports count as around an hour.
HOURS_AROUND = 12
# Clocks that run ahead do so by at most this many hours.
HOURS_AHEAD = 48
# Variance of the hours (in squared hours) at which a trend counts for half.
TREND_PRIOR = 12.0


def with_believed_hours(feed: DataFrame, sender: str) -> DataFrame:
    """Rows of a feed with their ``hour``, without those of skewed clocks.

    Reports of a clock that was reset lie alone, far from the sender's others.
    Those of clocks that run ahead fill hours with far fewer reports than the
    hours before, and their senders don't go on reporting from there.  Senders
    are measured by their own usual reports and hours by those shortly before, so
    neither a growing network nor a changed polling rate costs an hour.  Rows sent
    again count once.
    """
    rows = feed.withColumn("hour", hour_of())
    own = Window.partitionBy(sender).orderBy("_x")
    sent = rows.groupBy(sender, "hour").agg(F.count_distinct("sampled_at").alias("_n")).withColumn("_x", _hour_index(F.col("hour")))
    sent = sent.select(
        "hour", "_x", "_n", sender,
        F.sum("_n").over(own.rangeBetween(-HOURS_AROUND, HOURS_AROUND)).alias("_near"),
        F.coalesce(F.sum("_n").over(own.rangeBetween(1, HOURS_AROUND)), F.lit(0)).alias("_after"),
    ).withColumn("_usual", F.avg("_near").over(Window.partitionBy(sender)))
    hours = sent.groupBy("hour", "_x").agg(*[F.sum(c).alias(c) for c in ("_n", "_near", "_after", "_usual")])
    later = F.explode(F.sequence(F.col("_x"), F.col("_x") + HOURS_AHEAD))
    busiest = hours.select(later.alias("_x"), "_n").groupBy("_x").agg(F.max("_n").alias("_busiest"))
    alone = F.col("_near") < BELIEVED_SHARE * F.col("_usual")
    ahead = (F.col("_n") < BELIEVED_SHARE * F.col("_busiest")) & (F.col("_after") < BELIEVED_SHARE * F.col("_usual"))
    return rows.join(hours.join(busiest, "_x").where(~alone & ~ahead).select("hour"), "hour", "left_semi")


def _hour_index(c):
    """Hours since 1970 of a wall-clock time, whatever the session zone."""
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))
    return (days * 24 + F.hour(c)).cast("long")


def hourly_bytes(t: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct traffic rows summed to bytes per interface and local hour, over the whole history."""
    rows = with_believed_hours(local_traffic(t, cfg), "interface_id")
    rows = dedupe_by_group(rows, ["interface_id", "hour"])
    zero = F.lit(0.0)
    b = F.coalesce(nan_to_null(F.col("in_total_bytes")), zero) + F.coalesce(nan_to_null(F.col("out_total_bytes")), zero)
    return rows.groupBy("interface_id", "hour").agg(F.sum(b).alias("bytes"))


# --------------------------------------------------------------------------- forecast


def trend_models(hourly: DataFrame) -> DataFrame:
    """A line ``bytes ~ a + b * hour`` per interface, from its means, variance and covariance.

    The slope is shrunk towards zero where the history is too short to show a trend.
    """
    x = _hour_index(F.col("hour")).cast("double")
    y = F.col("bytes")
    stats = hourly.groupBy("interface_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.covar_pop(x, y).alias("cxy"), F.max(x).alias("last_x"),
    )
    slope = F.col("cxy") / (F.col("vx") + F.lit(TREND_PRIOR))
    return stats.select(
        "interface_id", "n", "last_x",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def traffic_forecast(t: Tables, cfg: RunConfig, horizon_hours: int = 6) -> DataFrame:
    """Bytes per interface for each of the next ``horizon_hours`` hours after its last hour.

    A per-interface trend line, clipped at zero; every interface gets one.
    """
    models = trend_models(hourly_bytes(t, cfg))
    ahead = models.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
    x = F.col("last_x") + F.col("horizon")
    hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), x.cast("int"), F.lit(0), F.lit(0))
    return ahead.select(
        "interface_id",
        hour.alias("hour"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("intercept") + F.col("slope") * x, F.lit(0.0)).alias("forecast_bytes"),
        F.col("n").alias("history_hours"),
    )


# --------------------------------------------------------------------------- anomalies


def traffic_anomaly_detector(t: Tables, cfg: RunConfig, threshold: float = 3.0) -> DataFrame:
    """Hours whose bytes depart from the interface's other hours by more than ``threshold`` deviations; see :func:`departures`."""
    return departures(hourly_bytes(t, cfg), threshold)


def departures(hourly: DataFrame, threshold: float) -> DataFrame:
    """Hours judged against the mean and standard deviation of the interface's other hours, of which there must be two.

    The others are those before and those after, so an hour of any size never
    enters its own profile.  Where all others are equal, every other value departs,
    with an infinite ``z``.
    """
    sides = []
    for side, order in (("before", F.col("hour")), ("after", F.col("hour").desc())):
        others = Window.partitionBy("interface_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sides += [
            F.count("bytes").over(others).alias(f"n_{side}"),
            F.coalesce(F.avg("bytes").over(others), F.lit(0.0)).alias(f"mean_{side}"),
            F.coalesce(F.var_pop("bytes").over(others), F.lit(0.0)).alias(f"var_{side}"),
        ]
    n1, n2, m1, m2 = (F.col(c) for c in ("n_before", "n_after", "mean_before", "mean_after"))
    n, apart = n1 + n2, m1 - m2
    # Where one side is empty its mean has no weight; equal means stay exactly equal.
    mean = F.when(n1 == 0, m2).when(n2 == 0, m1).otherwise(m1 - apart * n2 / n)
    variance = (n1 * F.col("var_before") + n2 * F.col("var_after") + n1 * n2 / n * apart * apart) / n
    profile = hourly.select("interface_id", "hour", "bytes", *sides).where(n > 1)
    off = F.col("bytes") - F.col("expected_bytes")
    z = F.when(F.col("_var") > 0, off / F.sqrt("_var")).when(off != 0, F.signum(off) * F.lit(float("inf"))).otherwise(0.0)
    scored = profile.select("interface_id", "hour", "bytes", mean.alias("expected_bytes"), variance.alias("_var"))
    return scored.select("interface_id", "hour", "bytes", "expected_bytes", z.alias("z")).where(F.abs("z") > threshold)


# --------------------------------------------------------------------------- tickets


FAULT_COLUMNS = (
    "incident_number string, fault_category string, predicted_category string, predicted_fault_type_id int, method string, confidence double"
)


def fit_stored(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` and return the model as stored in the scratch space.

    A model of two classes that was just fitted refers to its session, which can't be
    sent to tasks once it has observed a query.  A stored model doesn't.
    """
    path = scratch_path(rows.sparkSession, "model")
    pipeline.fit(rows).save(path)
    return PipelineModel.load(path)


def _fault_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="description_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    codes = VectorAssembler(inputCols=["tfidf", "impact_code", "priority_code", "status_code"], outputCol="features")
    lr = LogisticRegression(maxIter=40, regParam=0.02, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[tokens, tf, idf, codes, lr])


def _ticket_features(help_desk: DataFrame) -> DataFrame:
    return help_desk.select(
        "incident_number",
        "fault_category",
        F.coalesce(F.col("description"), F.lit("")).alias("description_text"),
        (F.coalesce(F.col("impact"), F.lit(0)) / F.lit(1000.0)).alias("impact_code"),
        F.coalesce(F.col("priority"), F.lit(0)).cast("double").alias("priority_code"),
        F.coalesce(F.col("status"), F.lit(0)).cast("double").alias("status_code"),
    )


def fit_fault_classifier(help_desk: DataFrame):
    """Fit the description-and-codes classifier on incidents with a canonical category.

    Returns the fitted pipeline and the category name of each label index.
    """
    labelled = _ticket_features(help_desk.dropDuplicates()).where(F.col("fault_category").isin(list(CANONICAL_FAULTS)))
    indexer = StringIndexer(inputCol="fault_category", outputCol="label").fit(labelled)
    return fit_stored(_fault_pipeline(), indexer.transform(labelled)), list(indexer.labels)


def beats_most_common(help_desk: DataFrame) -> bool:
    """Whether the classifier, fitted on four fifths of the incidents, beats the most common category on the rest."""
    rows = help_desk.where(F.col("fault_category").isin(list(CANONICAL_FAULTS))).dropDuplicates(["incident_number"])
    held_out = F.pmod(F.xxhash64("incident_number"), F.lit(5)) == 0
    if rows.where(~held_out).select("fault_category").distinct().count() < 2:
        return False
    model, labels = fit_fault_classifier(rows.where(~held_out))
    scored = model.transform(_ticket_features(rows.where(held_out)))
    named = IndexToString(inputCol="prediction", outputCol="guess", labels=labels).transform(scored)
    # Labels are sorted by frequency: the first is the most common.
    right = named.agg(F.count_if(F.col("guess") == F.col("fault_category")), F.count_if(F.col("fault_category") == labels[0])).first()
    return right[0] > right[1]


def spelling_key(c):
    """Category text compared without case, accents or surrounding spaces."""
    return F.translate(F.lower(F.trim(c)), "áéíóúü", "aeiouu")


def ticket_fault_classifier(t: Tables, cfg: RunConfig) -> DataFrame:
    """Canonical fault category for incidents whose category is NULL or a variant spelling.

    A variant whose spelling key equals a canonical category's takes that
    category (``method = 'spelling'``); the rest (NULL, unknown text) take the
    prediction of a classifier trained on the canonical rows from the
    description and the impact, priority and status codes (``method = 'model'``),
    or the most common category (``method = 'most_common'``) unless the classifier
    is right more often than that on incidents it has not seen.  Without any
    canonical row there is nothing to learn from, and no row is returned.
    """
    if t.help_desk.where(F.col("fault_category").isin(list(CANONICAL_FAULTS))).isEmpty():
        return t.spark.createDataFrame([], FAULT_COLUMNS)
    model, labels = fit_fault_classifier(t.help_desk)
    canon = t.spark.createDataFrame([(c,) for c in CANONICAL_FAULTS], "canonical string").select(
        spelling_key(F.col("canonical")).alias("_key"), "canonical"
    )
    todo = _ticket_features(t.help_desk).where(
        ~F.col("fault_category").isin(list(CANONICAL_FAULTS)) | F.col("fault_category").isNull()
    )
    keyed = todo.withColumn("_key", spelling_key(F.col("fault_category"))).join(F.broadcast(canon), "_key", "left")
    by_spelling = keyed.where(F.col("canonical").isNotNull()).select(
        "incident_number", "fault_category", F.col("canonical").alias("predicted_category"),
        F.lit("spelling").alias("method"), F.lit(1.0).alias("confidence"),
    )
    unknown = keyed.where(F.col("canonical").isNull()).drop("_key", "canonical")
    scored = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(model.transform(unknown))
    probability = vector_to_array("probability")
    by_model = scored.select(
        "incident_number", "fault_category", "predicted_category",
        F.lit("model").alias("method"), F.array_max(probability).alias("confidence"),
    ) if beats_most_common(t.help_desk) else scored.select(
        "incident_number", "fault_category", F.lit(labels[0]).alias("predicted_category"),
        F.lit("most_common").alias("method"), probability[0].alias("confidence"),
    )
    out = by_spelling.unionByName(by_model)
    return out.select(
        "incident_number", "fault_category", "predicted_category",
        fault_type_id(F.col("predicted_category")).alias("predicted_fault_type_id"), "method", "confidence",
    )


# --------------------------------------------------------------------------- outages


def node_hour_features(t: Tables) -> DataFrame:
    """Per node and local hour: CPU, memory and response features, and whether the next hour had total loss.

    The label is NULL where the node sent no response sample in the next hour.
    """
    resp, cpu = with_believed_hours(t.response_samples, "node_id"), with_believed_hours(t.cpu_samples, "node_id")
    loss = nan_to_null(F.col("percent_loss"))
    r = resp.groupBy("node_id", "hour").agg(
        F.avg(nan_to_null(F.col("avg_response_time"))).alias("avg_response_time"),
        F.avg(F.when(loss == 100, 1.0).when(loss.isNotNull(), 0.0)).alias("full_loss_share"),
        F.avg(nan_to_null(F.col("percent_loss"))).alias("avg_loss"),
        F.count(F.lit(1)).alias("polls"),
        F.max(F.when(loss == 100, 1).otherwise(0)).alias("had_outage"),
    )
    c = cpu.groupBy("node_id", "hour").agg(
        F.avg(nan_to_null(F.col("avg_load"))).alias("avg_load"),
        F.max(nan_to_null(F.col("max_load"))).alias("max_load"),
        F.max(nan_to_null(F.col("percent_memory_used"))).alias("max_memory_pct"),
    )
    joined = r.join(c, ["node_id", "hour"], "full_outer")
    nxt = F.lead("had_outage").over(Window.partitionBy("node_id").orderBy("hour"))
    nxt_hour = F.lead("hour").over(Window.partitionBy("node_id").orderBy("hour"))
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(0))
    label = F.when(nxt_hour == F.col("hour") + one_hour, nxt.cast("double"))
    return joined.select(
        "node_id", "hour", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in OUTAGE_FEATURES], label.alias("label")
    )


def fit_outage_model(features: DataFrame):
    assembler = VectorAssembler(inputCols=list(OUTAGE_FEATURES), outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    return fit_stored(Pipeline(stages=[assembler, lr]), features.where("label is not null"))


def node_outage_predictor(t: Tables, cfg: RunConfig, threshold: float = 0.5) -> DataFrame:
    """Per node, the probability that it answers with total loss in the hour after its latest hour.

    ``method`` is ``model`` where a model of all features predicts held-out hours
    better than the nodes' own shares of hours with an outage, drawn towards the
    share of all nodes.  Otherwise it is ``own_rate`` and that share is the
    probability.  Without samples there are no rows.
    """
    feats = node_hour_features(t).persist()
    rates = outage_rates(feats)
    latest = feats.withColumn("_newest", F.max("hour").over(Window.partitionBy("node_id"))).where(F.col("hour") == F.col("_newest"))
    if predicts_better(feats):
        scored = fit_outage_model(feats).transform(latest).withColumn("_p", vector_to_array("probability")[1])
        method = "model"
    else:
        scored, method = latest.join(rates, "node_id", "left").withColumn("_p", F.col("rate")), "own_rate"
    return scored.select(
        "node_id", "hour", F.col("_p").alias("outage_probability"), (F.col("_p") >= F.lit(threshold)).alias("predicted_outage"),
        F.lit(method).alias("method"),
    )


def outage_rates(features: DataFrame, weight: float = 10.0) -> DataFrame:
    """Each node's share of hours followed by an outage; the share of all nodes counts for ``weight`` hours."""
    overall = features.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    own = features.groupBy("node_id").agg(F.coalesce(F.sum("label"), F.lit(0.0)).alias("outages"), F.count("label").alias("hours"))
    share = (F.col("outages") + weight * overall) / (F.col("hours") + weight)
    return own.select("node_id", share.alias("rate"))


def predicts_better(features: DataFrame) -> bool:
    """Whether the model, fitted on four fifths of the hours, has a smaller squared error on the rest than the nodes' own rates."""
    known = features.where("label is not null")
    held_out = F.pmod(F.xxhash64("node_id", "hour"), F.lit(5)) == 0
    seen, rest = known.where(~held_out), known.where(held_out)
    if seen.select("label").distinct().count() < 2 or rest.isEmpty():
        return False
    scored = fit_outage_model(seen).transform(rest).join(outage_rates(seen), "node_id")
    error = lambda p: F.avg(F.pow(p - F.col("label"), 2))
    model, rate = scored.agg(error(vector_to_array("probability")[1]), error(F.col("rate"))).first()
    return model is not None and model < rate
