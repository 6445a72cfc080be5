"""Session engagement: per session-day summaries rolled up per day.

A session is the opaque session id of the source, measured per calendar day:
a session crossing midnight counts on both days. Durations are carried as
whole seconds and turned into minutes only in the final division, so totals
and means are exact and do not depend on the order rows are summed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, seconds_between, utc_day
from shoplens.session import range_partitioned

# Score weights of views, cart steps, checkout steps and minutes.
DEFAULT_WEIGHTS = (1, 2, 3, 4)


def _session_day_aggregates(silver: DataFrame, cart_type: str, checkout_type: str) -> DataFrame:
    et = F.col("event_type")
    return silver.groupBy(utc_day("event_time").alias("date"), "user_session").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.sum(F.when(et == "purchase", F.col("price"))).alias("revenue"),
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"),
        F.count_if(et == cart_type).alias("score_carts"),
        F.count_if(et == checkout_type).alias("score_checkouts"),
        F.count(F.lit(1)).alias("events"),
    )


def session_days(silver: DataFrame) -> DataFrame:
    """One row per (date, user_session): start, end, minutes, revenue and event counts."""
    days = _session_day_aggregates(silver, "cart", "purchase")
    return days.select(
        "date",
        "user_session",
        "start_time",
        "end_time",
        (seconds_between("start_time", "end_time") / 60.0).alias("minutes"),
        F.coalesce(F.round("revenue", 2), F.lit(0.0)).alias("revenue"),
        "views",
        "carts",
        "purchases",
        "events",
    )


def session_first_dates(silver: DataFrame) -> DataFrame:
    """One row per session: the first day it appears and on how many days."""
    days = silver.select(utc_day("event_time").alias("date"), "user_session")
    return days.groupBy("user_session").agg(
        F.min("date").alias("first_date"), F.count_distinct("date").alias("days")
    )


def daily_engagement(
    silver: DataFrame,
    cart_type: str = "add_to_cart",
    checkout_type: str = "checkout",
    weights: tuple[float, float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """One row per day of session-day statistics.

    The engagement score of a session-day is
    ``w0*views + w1*carts + w2*checkouts + w3*minutes``, where carts and
    checkouts count rows whose type equals ``cart_type`` and
    ``checkout_type``. The defaults keep the original report's labels, which
    no loader emits, so the score reduces to views + 4 * minutes; pass
    ``cart_type="cart", checkout_type="purchase"`` for the funnel score.
    A session-day is new on the first day its session id appears.
    """
    days = _session_day_aggregates(silver, cart_type, checkout_type)
    first_date = F.min("date").over(Window.partitionBy("user_session"))
    return _daily_rollup(days.withColumn("is_new", F.col("date") == first_date), weights)


def daily_engagement_with_first_dates(
    silver: DataFrame,
    first_dates: DataFrame,
    cart_type: str = "add_to_cart",
    checkout_type: str = "checkout",
    weights: tuple[float, float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """``daily_engagement`` over some days of silver, with each session's first
    day taken from ``first_dates`` (user_session, first_date) computed over a
    longer history, as an incremental refresh of a few days needs."""
    days = _session_day_aggregates(silver, cart_type, checkout_type)
    marked = days.join(first_dates, "user_session", "left").withColumn(
        "is_new", F.coalesce(F.col("date") == F.col("first_date"), F.lit(True))
    )
    return _daily_rollup(marked, weights)


def _daily_rollup(days: DataFrame, weights: tuple[float, float, float, float]) -> DataFrame:
    w_view, w_cart, w_checkout, w_minutes = weights
    per_session = days.select(
        "date",
        seconds_between("start_time", "end_time").alias("seconds"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "views",
        (F.lit(w_view) * F.col("views") + F.lit(w_cart) * F.col("score_carts") + F.lit(w_checkout) * F.col("score_checkouts")).alias("event_points"),
        "is_new",
    )
    totals = per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("seconds").alias("total_seconds"),
        F.sum("views").alias("total_views"),
        money_sum("revenue").alias("total_rps"),
        F.sum("event_points").alias("event_points"),
        F.count_if(F.col("views") == 1).alias("single_view_sessions"),
        F.count_if("is_new").alias("new_sessions"),
        F.count_if(F.col("is_new") & (F.col("views") == 1)).alias("new_single_view_sessions"),
    )
    n = F.col("total_sessions")
    total_sd = F.col("total_seconds") / 60.0
    total_score = F.col("event_points").cast("double") + F.lit(float(w_minutes)) * F.col("total_seconds") / 60.0
    return totals.select(
        "date",
        "total_sessions",
        (total_sd / n).alias("avg_session_duration"),
        (F.col("total_views") / n).alias("avg_views_per_session"),
        "single_view_sessions",
        (F.col("total_rps") / n).alias("avg_revenue_per_session"),
        (total_score / n).alias("avg_session_engagement_score"),
        "new_sessions",
        "new_single_view_sessions",
        total_score.alias("total_engagement_score"),
        F.col("total_views").cast("double").alias("total_vps"),
        F.col("total_rps").cast("double").alias("total_rps"),
        total_sd.alias("total_sd"),
    )


def inferred_sessions(silver: DataFrame, gap_minutes: int = 30, slices: int | None = None) -> DataFrame:
    """Sessions inferred per user from inactivity: a gap over ``gap_minutes`` starts a new one.

    One row per session: user_id, start, end, events, purchases. Works in two
    steps so one very active user (a crawler) is not sorted in one task:
    rows are range-partitioned on (user, time), so a heavy user spans many
    slices, and each slice cuts its own local sessions; the local sessions,
    far fewer than rows, are then merged across slice borders with Spark's
    ``session_window``, using each local session's own span plus the gap.
    """
    gap = gap_minutes * 60
    rows = silver.select("user_id", "event_time", (F.col("event_type") == "purchase").alias("is_purchase"))
    keys = [F.col("user_id"), F.col("event_time")]
    ranged = range_partitioned(rows, keys, slices)
    tagged = ranged.withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", "user_id").orderBy("event_time")
    previous = F.lag("event_time").over(in_slice)
    starts = F.when(previous.isNull() | (seconds_between(previous, "event_time") > gap), 1).otherwise(0)
    local_id = F.sum(starts).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", local_id).groupBy("user_id", "_slice", "_local").agg(
        F.min("event_time").alias("start"),
        F.max("event_time").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_purchase").alias("purchases"),
    )
    reach = F.concat((seconds_between("start", "end") + F.lit(gap)).cast("string"), F.lit(" seconds"))
    merged = local.groupBy("user_id", F.session_window("start", reach).alias("_window")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return merged.select("user_id", "start", "end", "events", "purchases")


def daily_inferred_engagement(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per day of session start: gap-inferred sessions, mean minutes and events, buying sessions and their share."""
    sessions = inferred_sessions(silver, gap_minutes)
    daily = sessions.groupBy(utc_day("start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(seconds_between("start", "end")).alias("seconds"),
        F.sum("events").alias("events"),
        F.count_if(F.col("purchases") > 0).alias("buying_sessions"),
    )
    n = F.col("sessions")
    return daily.select(
        "date",
        "sessions",
        (F.col("seconds") / 60.0 / n).alias("avg_session_minutes"),
        (F.col("events") / n).alias("avg_events_per_session"),
        "buying_sessions",
        (F.col("buying_sessions") / n).alias("buying_share"),
    )
