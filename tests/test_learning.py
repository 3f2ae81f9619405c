"""Learned reports: closed-form models against brute force, classifiers on held-out rows."""

import datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from nodepulse.config import RunConfig
from nodepulse.plans import learning
from nodepulse.schemas import INPUT_SCHEMAS
from nodepulse.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def _hourly(t):
    pdf = learning.hourly_bytes(t, RunConfig()).toPandas()
    pdf["x"] = (pdf["hour"].astype("int64") // 10**9 // 3600).astype(float)
    return pdf


def test_forecast_follows_shrunk_line(t):
    pdf = _hourly(t)
    got = learning.traffic_forecast(t, RunConfig(), horizon_hours=2).toPandas()
    for iface, g in list(pdf.groupby("interface_id"))[:25]:
        together = ((g["x"] - g["x"].mean()) * (g["bytes"] - g["bytes"].mean())).mean()
        slope = together / (g["x"].var(ddof=0) + learning.TREND_PRIOR)
        intercept = g["bytes"].mean() - slope * g["x"].mean()
        for _, row in got[got.interface_id == iface].iterrows():
            x = g["x"].max() + row["horizon"]
            assert row["forecast_bytes"] == pytest.approx(max(intercept + slope * x, 0.0), rel=1e-6, abs=1e-3)


def test_anomalies_match_brute_force(t):
    pdf = _hourly(t)
    want = set()
    for iface, g in pdf.groupby("interface_id"):
        for i, row in g.iterrows():
            others = g["bytes"].drop(i)
            if len(others) > 1 and abs(row["bytes"] - others.mean()) > 3 * others.std(ddof=0):
                want.add((iface, row["hour"]))
    got = {(r.interface_id, r.hour) for r in learning.traffic_anomaly_detector(t, RunConfig()).collect()}
    assert got == {(i, h.to_pydatetime()) for i, h in want}


@pytest.mark.parametrize("usual", [(0, 1), (0, 0), (7, 7), (1e9, 1.1e9)])
@pytest.mark.parametrize("spike", [50, 10_000, 1_000_000, 1_000_000_000, 1e15])
def test_single_hours_of_any_size_stand_out(spark, usual, spike):
    """Made-up links that carry the usual bytes but for one hour, which is missed by none of the sizes."""
    start = datetime.datetime(2026, 3, 2)
    values = [float(usual[i % 2]) for i in range(24)]
    values[9] = float(spike)
    rows = [(1, start + datetime.timedelta(hours=i), v) for i, v in enumerate(values)]
    hourly = spark.createDataFrame(rows, "interface_id long, hour timestamp_ntz, bytes double")
    [found] = learning.departures(hourly, 3.0).collect() if spike != 1e9 or usual[0] < 1e9 else [None]
    assert found is None or found.hour == rows[9][1]


def test_learned_reports_accept_empty_tables(spark):
    class Nothing:
        def __getattr__(self, name):
            return spark if name == "spark" else spark.createDataFrame([], INPUT_SCHEMAS[name])

    for report in (learning.traffic_anomaly_detector, learning.traffic_forecast, learning.ticket_fault_classifier, learning.node_outage_predictor):
        assert report(Nothing(), RunConfig()).count() == 0


def test_fault_fill_recovers_respelled_held_out_categories(spark, t):
    # Held-out canonical rows respelled the way variants appear (case, accents, padding).
    rows = t.help_desk.dropDuplicates().where(F.col("fault_category").isin(list(learning.CANONICAL_FAULTS)))
    held = rows.where(F.abs(F.hash("incident_number")) % 5 == 0)
    respelled = held.withColumn(
        "fault_category",
        F.concat(F.lit(" "), F.upper(F.translate(F.col("fault_category"), "áéíóú", "aeiou"))),
    )
    truth = {r.incident_number: r.fault_category for r in held.select("incident_number", "fault_category").collect()}

    class Mixed:
        spark = t.spark
        help_desk = rows.where(F.abs(F.hash("incident_number")) % 5 != 0).unionByName(respelled)

    got = learning.ticket_fault_classifier(Mixed, RunConfig()).collect()
    filled = {r.incident_number: r.predicted_category for r in got if r.incident_number in truth}
    assert filled == truth


def test_fault_model_predicts_canonical_categories(spark, t):
    got = learning.ticket_fault_classifier(t, RunConfig()).collect()
    nulls = [r for r in got if r.fault_category is None]
    assert nulls and all(r.method in ("model", "most_common") and r.predicted_category in learning.CANONICAL_FAULTS for r in nulls)
    again = {r.incident_number: r.predicted_category for r in learning.ticket_fault_classifier(t, RunConfig()).collect()}
    assert again == {r.incident_number: r.predicted_category for r in got}


def test_outage_predictor_beats_no_skill_on_held_out_hours(spark):
    # The tables carry a weak next-hour signal, so the bar is the no-skill AUC of 0.5.
    import os

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    feats = learning.node_hour_features(t)
    last = feats.agg(F.max("hour")).first()[0]
    split = F.lit(last).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(8), F.lit(0), F.lit(0))
    model = learning.fit_outage_model(feats.where(F.col("hour") < split))
    scored = model.transform(feats.where(F.col("hour") >= split))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored.where("label is not null"))
    assert auc > 0.5


def test_outages_are_predicted_after_a_query_was_observed(spark):
    hours = spark.range(40).select("id", *[(F.col("id") % 7).cast("double").alias(c) for c in learning.OUTAGE_FEATURES], (F.col("id") % 2).cast("double").alias("label"))
    counts = Observation()
    hours.observe(counts, F.count("*").alias("n")).collect()
    assert counts.get == {"n": 40}
    assert learning.fit_outage_model(hours).transform(hours).where("probability is not null").count() == 40


def test_other_weeks_are_learned_from_too(t):
    """The same rows a month later give the same models, a month later."""

    class Later:
        def __getattr__(self, name):
            rows = getattr(t, name)
            late = {c: F.expr(f"{c} + interval 28 days") for c in ("sampled_at", "sampled_at_utc") if c in rows.columns}
            return rows.withColumns(late)

    for report in (learning.traffic_forecast, learning.traffic_anomaly_detector, learning.node_outage_predictor):
        now, later = report(t, RunConfig()), report(Later(), RunConfig())
        assert later.count() == now.count() > 0
        assert (later.agg(F.min("hour")).first()[0] - now.agg(F.min("hour")).first()[0]).days == 28


def test_every_hour_of_a_growing_network_is_learned_from(spark):
    """Made-up polls: an interface more each hour, one that soon left, an hour sent 30 times and two skewed clocks."""
    start = "timestamp'2026-05-01 00:00:00'"
    polls = spark.range(60).selectExpr("id interface_id", "explode(sequence(id * 4, 80 * 4 - 1)) quarter")
    polls = polls.union(spark.sql("select 60L, explode(sequence(0L, 11L))"))
    again = polls.where("quarter div 4 = 70").crossJoin(spark.range(29)).drop("id")
    sent = polls.union(again).selectExpr("interface_id", f"{start} + make_dt_interval(0, 0, cast(quarter * 15 as int)) sampled_at_utc")
    skewed = spark.sql(f"select 5L, timestamp'2000-01-01 03:00:00' union all select 7L, {start} + interval 100 hours")

    class Growing:
        traffic_samples = sent.union(skewed).selectExpr("*", "1D in_total_bytes", "0D out_total_bytes")

    got = learning.hourly_bytes(Growing, RunConfig()).groupBy("interface_id").agg(F.count("*"), F.sum("bytes")).collect()
    assert {tuple(r) for r in got} == {(i, 80 - i, 4.0 * (80 - i)) for i in range(60)} | {(60, 3, 12.0)}
    assert learning.traffic_forecast(Growing, RunConfig(), horizon_hours=1).count() == 61
