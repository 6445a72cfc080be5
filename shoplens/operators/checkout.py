"""How far visits get in the checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_day
from shoplens.sources.export import session_parameter

STEPS = ("begin_checkout", "add_shipping_info", "add_payment_info", "purchase")


def checkout_funnel(export: DataFrame) -> DataFrame:
    """Per day and checkout step: the visits that entered that day and reached the step, and their share.

    A visit is a device and its ``ga_session_id``. It enters at its first step 1 and has reached every step up to the
    furthest one it shows from then on, since steps can be skipped. One aggregation per visit finds the latest time of
    each step, so no visit's events are gathered or sorted.
    """
    at = F.timestamp_micros("event_timestamp")
    steps = export.filter(F.col("event_name").isin(*STEPS)).select("user_pseudo_id", session_parameter("ga_session_id").alias("visit"), "event_name", at.alias("at"))
    steps = steps.filter(F.col("user_pseudo_id").isNotNull() & F.col("visit").isNotNull())
    latest = [F.max(F.when(F.col("event_name") == name, F.col("at"))).alias(name) for name in STEPS[1:]]
    visits = steps.groupBy("user_pseudo_id", "visit").agg(F.min(F.when(F.col("event_name") == STEPS[0], F.col("at"))).alias("entered"), *latest)
    reached = F.greatest(F.lit(1), *[F.when(F.col(name) >= F.col("entered"), F.lit(k)) for k, name in enumerate(STEPS[1:], 2)])
    daily = visits.filter(F.col("entered").isNotNull()).groupBy(utc_day("entered").alias("date")).agg(*[F.count_if(reached >= k).alias(f"step_{k}") for k in range(1, len(STEPS) + 1)])
    rows = F.array(*[F.struct(F.lit(k).alias("step_number"), F.lit(name).alias("step"), F.col(f"step_{k}").alias("visits")) for k, name in enumerate(STEPS, 1)])
    return daily.select("date", "step_1", F.explode(rows).alias("row")).select("date", "row.*", (F.col("row.visits") / F.col("step_1")).alias("share"))
