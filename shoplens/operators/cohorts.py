"""Cohort retention by first-purchase month, category and brand.

Only purchases count. A buyer's first rows are their purchase rows at their
earliest purchase instant; *k* counts them. The cohort is the month of that
instant plus the category and brand of the least first row ordered by
(product_id, category_L1, brand), NULLs first.

Purchases are aggregated to one row per (buyer, instant) and then per
(buyer, month) before any window runs, so the per-buyer window sees at most
one row per calendar month and a very active buyer cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, month_start
from shoplens.operators.ordering import previous_row

COHORT_KEYS = ("cohort_month", "cohort_category", "cohort_brand")


def purchases(silver: DataFrame) -> DataFrame:
    """Silver purchase rows."""
    return silver.filter(F.col("event_type") == "purchase")


def _instants(silver: DataFrame) -> DataFrame:
    """One row per (user, purchase instant): rows, revenue and the least row's product, category, brand."""
    return purchases(silver).groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").alias("revenue"),
        F.min(F.struct("product_id", "category_L1", "brand")).alias("least"),
    )


def first_purchases(silver: DataFrame) -> DataFrame:
    """One row per buyer: first purchase instant, rows at it, and the cohort it assigns."""
    first = _instants(silver).groupBy("user_id").agg(F.min(F.struct("event_time", "rows", "least")).alias("f"))
    return first.select(
        "user_id",
        F.col("f.event_time").alias("first_purchase_time"),
        F.col("f.rows").alias("first_rows"),
        month_start("f.event_time").alias("cohort_month"),
        F.col("f.least.category_L1").alias("cohort_category"),
        F.col("f.least.brand").alias("cohort_brand"),
    )


def monthly_activity(silver: DataFrame) -> DataFrame:
    """One row per (buyer, month) with a purchase: purchase rows and spend."""
    return purchases(silver).groupBy("user_id", month_start("event_time").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("price").alias("revenue")
    )


def cohort_sizes(silver: DataFrame) -> DataFrame:
    """Number of buyers per cohort; NULL category or brand is a cohort of its own."""
    return first_purchases(silver).groupBy(*COHORT_KEYS).agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_retention(silver: DataFrame, count_once: bool = False, keep_unknown: bool = False) -> DataFrame:
    """One row per cohort and month in which its members purchased anything.

    month_number is whole months since the cohort month; retained_users the
    distinct members purchasing; cohort_size the members. By default each
    member's monthly revenue and purchase rows are multiplied by their *k*,
    as a join on the first purchase instant does, and cohorts with a NULL
    category or brand are dropped; ``count_once`` counts each purchase once
    and ``keep_unknown`` keeps those cohorts.
    """
    user_months = _instants(silver).groupBy("user_id", month_start("event_time").alias("activity_month")).agg(
        F.sum("rows").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.min(F.struct("event_time", "rows", "least")).alias("month_first"),
    )
    first = F.min("month_first").over(Window.partitionBy("user_id"))
    labelled = user_months.withColumn("first", first).select(
        month_start("first.event_time").alias("cohort_month"),
        F.col("first.least.category_L1").alias("cohort_category"),
        F.col("first.least.brand").alias("cohort_brand"),
        "activity_month",
        (F.lit(1) if count_once else F.col("first.rows")).cast("long").alias("weight"),
        "purchases",
        "revenue",
    )
    if not keep_unknown:
        labelled = labelled.filter(F.col("cohort_category").isNotNull() & F.col("cohort_brand").isNotNull())
    summary = labelled.groupBy(*COHORT_KEYS, "activity_month").agg(
        F.count(F.lit(1)).alias("retained_users"),
        money_sum(F.col("weight") * F.col("revenue")).alias("total_revenue_from_cohort"),
        F.sum(F.col("weight") * F.col("purchases")).alias("total_purchases_from_cohort"),
    )
    # Every member purchases in the cohort month, so that month's count is the cohort size.
    size = F.max("retained_users").over(Window.partitionBy(*COHORT_KEYS))
    return summary.select(
        *COHORT_KEYS,
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("long").alias("month_number"),
        "retained_users",
        size.alias("cohort_size"),
        "total_revenue_from_cohort",
        "total_purchases_from_cohort",
    )


def cohort_retention_rates(retention: DataFrame) -> DataFrame:
    """Retention matrix: share of members buying and revenue per member, per cohort month number."""
    return retention.select(
        *COHORT_KEYS,
        "month_number",
        (F.col("retained_users") / F.col("cohort_size")).alias("retention_rate"),
        (F.col("total_revenue_from_cohort") / F.col("cohort_size")).alias("revenue_per_member"),
    )


def brand_switching(silver: DataFrame) -> DataFrame:
    """Per month and top-level category: repeat purchases and brand switches.

    Within each buyer's purchases of one category in time order (ties by
    product id, then brand), a purchase is a repeat when the buyer bought in
    that category before, and a switch when its brand differs from the
    previous purchase's brand (an unknown brand is a brand of its own).
    """
    rows = purchases(silver).select("user_id", "category_L1", "event_time", "product_id", "brand")
    with_previous = previous_row(
        rows, ["user_id", "category_L1"], ["event_time", "product_id", "brand"], ["brand"], "previous", month_start("event_time")
    )
    repeat = F.col("previous").isNotNull()
    switch = repeat & ~F.col("brand").eqNullSafe(F.col("previous.brand"))
    counts = with_previous.groupBy(month_start("event_time").alias("month"), "category_L1").agg(
        F.count_if(repeat).alias("repeat_purchases"), F.count_if(switch).alias("brand_switches")
    )
    return counts.select(
        "month", "category_L1", "repeat_purchases", "brand_switches",
        F.try_divide(F.col("brand_switches"), F.col("repeat_purchases")).alias("switch_rate"),
    )
