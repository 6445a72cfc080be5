"""Dashboard tables: sales, engagement and transactions per day, week or month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, period_start
from shoplens.operators.cohorts import purchases


def sales_trend(performance: DataFrame, silver: DataFrame, grain: str = "week") -> DataFrame:
    """Revenue, purchases, selling products and buyers per period.

    Revenue and purchases roll up the product performance table; buyers come
    from silver purchases, because distinct users cannot be re-aggregated
    from per-product rows.
    """
    sales = performance.groupBy(period_start("date", grain).alias("period")).agg(
        money_sum("revenue").alias("revenue"),
        F.sum(F.coalesce("checkouts", F.lit(0))).cast("long").alias("purchases"),
        F.count_distinct(F.when(F.col("checkouts") > 0, F.col("product_id"))).alias("products"),
    )
    buyers = purchases(silver).groupBy(period_start("event_time", grain).alias("period")).agg(
        F.count_distinct("user_id").alias("buyers")
    )
    return sales.join(buyers, "period", "left").select(
        "period", "revenue", "purchases", "products", F.coalesce("buyers", F.lit(0)).alias("buyers")
    )


def engagement_trend(daily: DataFrame, grain: str = "week") -> DataFrame:
    """Session engagement per week or month, re-weighted from the daily totals."""
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    totals = daily.groupBy(period_start("date", grain).alias("period")).agg(
        F.sum("total_sessions").alias("sessions"),
        # total_sd is whole seconds / 60; summing the seconds keeps the total exact.
        F.sum(F.round(F.col("total_sd") * 60).cast("long")).alias("seconds"),
        F.sum("total_vps").alias("vps"),
        F.sum("total_rps").alias("rps"),
        F.sum("new_sessions").alias("new_sessions"),
    )
    n = F.col("sessions")
    return totals.select(
        "period",
        "sessions",
        (F.col("seconds") / 60.0 / n).alias("avg_session_duration"),
        (F.col("vps") / n).alias("avg_views_per_session"),
        (F.round("rps", 2) / n).alias("avg_revenue_per_session"),
        "new_sessions",
    )
