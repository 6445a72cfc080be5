"""Recommendations, forecasts and expected spend against simple rivals, and retraining with its live model."""

import datetime as dt
import math

import pytest
from conftest import events_frame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.jobs import features, retraining, trends
from shoplens.jobs.inputs import silver as read_silver
from shoplens.operators import forecast, recommend
from shoplens.operators.clean import clean_events, to_bronze
from shoplens.operators.outcomes import label_predictions
from shoplens.operators.traffic import automated_users
from shoplens.plans import registry


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return read_silver(spark, sf001).cache()


def test_companions_outrank_bestsellers_where_buyers_show_it(spark):
    """Buyers of ``lamp`` also buy ``bulb``; everyone else buys ``soap``."""
    rows = [(f"2024-01-{1 + i % 28:02d} 10:00:00", "purchase", p, None, None, None, 1.0, str(i), "s") for i in range(600) for p in (("lamp", "bulb") if i < 280 else ("soap",))]
    rows += [("2024-01-05 10:00:00", "purchase", "lamp", None, None, None, 1.0, "new", "s"), ("2024-01-05 10:00:00", "view", "unsold", None, None, None, 1.0, "new", "s")]
    found = recommend.recommend_products(clean_events(to_bronze(events_frame(spark, rows))))
    assert [r["product_id"] for r in found.filter("user_id = 'new'").orderBy("rank").collect()] == ["bulb", "soap", "unsold"]


def test_forecast_beats_the_day_four_weeks_earlier(spark, silver, sf001):
    found = trends.sales_forecast(spark, sf001).cache()
    days = forecast.daily_series(silver).select("category", F.posexplode("series"))
    last = F.max("pos").over(Window.partitionBy("category"))
    lagged = days.withColumn("date", F.date_add(F.lit(dt.date(2024, 5, 1)), (F.col("pos") - last - 1 + 28).cast("int"))).select(F.coalesce("category", F.lit("?")).alias("c"), "date", "col")
    backtest = found.filter("is_backtest").withColumn("c", F.coalesce("category", F.lit("?"))).join(lagged, ["c", "date"])
    errors = backtest.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("col") - F.col("actual"))), F.count(F.lit(1))).first()
    assert errors[2] == 28 * found.select("category").distinct().count() == found.count() / 2
    assert errors[0] <= errors[1]
    assert found.filter("forecast IS NULL OR isnan(forecast) OR (actual IS NULL) = is_backtest").count() == 0


def test_forecast_of_a_weekly_rhythm(spark):
    rows = [(f"{dt.date(2024, 1, 1) + dt.timedelta(i)} 09:00:00", "purchase", "p", None, None, None, 70.0, "u", f"s{i}") for i in range(0, 112, 7)]
    found = forecast.sales_forecast(clean_events(to_bronze(events_frame(spark, rows))), dt.date(2024, 4, 22)).filter("NOT is_backtest")
    assert found.count() == 28
    assert {r["date"].weekday(): r["forecast"] for r in found.collect()} == {0: 70.0, **dict.fromkeys(range(1, 7), 0.0)}


def test_scoring_uses_promoted_models_only(spark, sf001):
    earlier = registry.trained_models(spark).filter(F.col("data") == sf001).count()
    features.fit_repurchase_model(spark, sf001)
    first = registry.live_model(spark, sf001)
    registry.add_model(spark, sf001, "rejected", "nowhere", promoted=False)
    registry.add_model(spark, "other tables", "theirs", "elsewhere", promoted=True)
    assert registry.live_model(spark, sf001) == first

    row = retraining.retrain_on_violation(spark, sf001).first()
    assert row["retrained"] == (row["violations"] > 0) and row["retrained"]
    assert row["candidate_auc"] >= 0.6
    assert row["promoted"] == retraining.good_enough(row["candidate_auc"], row["min_auc"])
    live = registry.live_model(spark, sf001)
    assert (live != first) == row["promoted"]
    assert registry.trained_models(spark).filter(F.col("data") == sf001).count() == earlier + 3
    assert features.score_batch(spark, sf001).count() > 0
    assert registry.live_model(spark, sf001) == live


@pytest.mark.parametrize("auc, limit, good", [(0.7, 0.6, True), (0.6, 0.6, True), (0.5, 0.6, False), (None, 0.6, False), (None, None, True)])
def test_promotion_needs_the_limit(auc, limit, good):
    assert retraining.good_enough(auc, limit) is good


def test_a_purchase_at_the_scoring_instant_is_an_outcome_only(spark):
    rows = [(f"2024-01-{day:02d} 12:00:00", "purchase", "p", None, None, None, price, "u", "s") for day, price in ((1, 5.0), (1, 2.5), (10, 4.0), (20, math.nan))]
    events = clean_events(to_bronze(events_frame(spark, rows)))
    scored = [(1, "2024-01-10 12:00:00"), (2, "2024-01-10 12:00:01"), (3, "2024-01-21 00:00:00"), (4, "2023-11-01 00:00:00"), (5, "2024-01-10 12:00:00"), (6, "2024-04-15 00:00:00")]
    log = spark.createDataFrame([(i, "v", dt.datetime.fromisoformat(t), "u", 0.5) for i, t in scored], "prediction_id long, model_version string, scored_at timestamp, user_id string, score double")
    found = {r["prediction_id"]: (r["orders"], r["spend"], r["last_order"] and r["last_order"].day, r["outcome"]) for r in label_predictions(log, events).collect()}
    assert found == {1: (1, 7.5, 1, 1), 2: (2, 11.5, 10, 1), 3: (3, 11.5, 20, 0), 4: (0, 0.0, None, 0), 5: (1, 7.5, 1, 1), 6: (3, 11.5, 20, None)}


def test_bursts_across_a_slot_border_are_automated(spark):
    """Slots begin at full hours: 21 events within a minute around one, 20 events, and 21 in just over a minute."""
    at = dt.datetime(2024, 1, 1, 10, 59, 40)
    seconds = {"bot": range(0, 42, 2), "person": range(20), "slow": [*range(20), 60]}
    rows = [(str(at + dt.timedelta(seconds=s)), "view", "p", None, None, None, 1.0, user, "s") for user, times in seconds.items() for s in times]
    assert [r["user_id"] for r in automated_users(clean_events(to_bronze(events_frame(spark, rows)))).collect()] == ["bot"]
