"""Logged predictions with what was known about the shopper then, and what they did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum
from shoplens.operators.cohorts import purchases
from shoplens.operators.features import DEFAULT_AS_OF, instant
from shoplens.operators.ordering import least_from_here, running_totals

MICROS_PER_DAY = 86_400_000_000


def label_predictions(predictions: DataFrame, silver: DataFrame, horizon_days: int = 30, observed_until: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each prediction with the shopper's orders, spend and last order before it, and whether a purchase followed within the horizon.

    ``outcome`` is NULL while the horizon isn't over at ``observed_until``. Each shopper's orders and the instants at which they were scored
    become one timeline. Running totals and the nearest order on either side answer every instant,
    so no prediction is paired with all purchases, and a busy shopper's timeline is cut into months.
    """
    paid = purchases(silver).withColumn("paid", F.nanvl("price", F.lit(0.0)))
    orders = paid.groupBy("user_id", "user_session", "event_time").agg(money_sum("paid").alias("value")).groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    scored = predictions.select("user_id", F.unix_micros("scored_at").alias("at")).distinct()
    # At the same instant the prediction comes first: it knew nothing of that order.
    orders = orders.select("user_id", "at", F.lit(1).alias("kind"), "n", "value", F.col("at").alias("ordered"))
    scored = scored.select("user_id", "at", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("value"), F.lit(None).cast("long").alias("ordered"))
    month = 30 * MICROS_PER_DAY
    timeline = orders.union(scored)
    known = running_totals(timeline, ["user_id"], ["at", "kind"], {"orders": F.col("n"), "spend": F.col("value")}, F.floor(F.col("at") / month))
    known = least_from_here(known, ["user_id"], ["at", "kind"], F.col("ordered"), "following", F.floor(F.col("at") / month))
    backwards = known.withColumns({"back": -F.col("at"), "back_kind": -F.col("kind")})
    backwards = least_from_here(backwards, ["user_id"], ["back", "back_kind"], -F.col("ordered"), "latest", F.floor(F.col("back") / month))
    facts = backwards.filter(F.col("kind") == 0).select("user_id", F.timestamp_micros("at").alias("scored_at"), "orders", F.round("spend", 2).alias("spend"), F.timestamp_micros(-F.col("latest")).alias("last_order"), "following")
    horizon = F.unix_micros("scored_at") + horizon_days * MICROS_PER_DAY
    outcome = F.when(horizon <= F.unix_micros(instant(observed_until)), F.coalesce(F.col("following") < horizon, F.lit(False)).cast("int"))
    return predictions.join(facts, ["user_id", "scored_at"]).select("prediction_id", "model_version", "scored_at", "user_id", "score", "orders", "spend", "last_order", outcome.alias("outcome"))
