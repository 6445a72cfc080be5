"""Daily product funnel and revenue, and other funnel roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, month_start, utc_day
from shoplens.operators.ordering import least_from_here

# A non-purchase row adds this text to the set of purchasing sessions a
# product's order count is taken over, as the shop's original report does.
ORDER_SENTINEL = "0"


def _count_of(cond, zero_fill: bool):
    # sum(when(cond, 1)) is NULL for a group without such rows; count_if is 0.
    return F.count_if(cond) if zero_fill else F.sum(F.when(cond, F.lit(1)))


def product_performance(silver: DataFrame, exact_orders: bool = False, zero_fill: bool = False) -> DataFrame:
    """One row per (date, brand, category, product_id) that occurs in silver.

    views, add_to_cart and checkouts count view, cart and purchase rows; NULL
    when there are none unless ``zero_fill``. revenue sums purchase prices (0
    when none). orders counts distinct purchasing sessions; by default a group
    with any non-purchase row also counts the text '0' as a session, which
    makes it one too high; ``exact_orders`` counts purchasing sessions only.
    NULL brand or category is a group of its own.
    """
    et = F.col("event_type")
    is_purchase = et == "purchase"
    session = F.when(is_purchase, F.col("user_session"))
    if not exact_orders:
        session = session.otherwise(F.lit(ORDER_SENTINEL))
    return silver.groupBy(
        utc_day("event_time").alias("date"),
        F.col("brand"),
        F.col("category_L1").alias("category"),
        F.col("product_id"),
    ).agg(
        _count_of(et == "view", zero_fill).alias("views"),
        _count_of(et == "cart", zero_fill).alias("add_to_cart"),
        _count_of(is_purchase, zero_fill).alias("checkouts"),
        F.coalesce(money_sum(F.when(is_purchase, F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(session).alias("orders"),
    )


def category_brand_monthly(silver: DataFrame) -> DataFrame:
    """Monthly funnel and revenue per top-level category and brand (NULLs are groups).

    Products and buyers are each counted from rows already grouped by them, so no row is copied
    for a second distinct count.
    """
    et = F.col("event_type")
    is_purchase = et == "purchase"
    keys = [month_start("event_time").alias("month"), F.col("category_L1"), F.col("brand")]
    products = (
        silver.groupBy(*keys, "product_id")
        .agg(
            F.count_if(et == "view").alias("views"),
            F.count_if(et == "cart").alias("carts"),
            F.count_if(is_purchase).alias("purchases"),
            F.sum(F.when(is_purchase, F.col("price"))).alias("spent"),
        )
        .groupBy("month", "category_L1", "brand")
        .agg(
            F.sum("views").alias("views"),
            F.sum("carts").alias("carts"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(money_sum("spent"), F.lit(0.0)).alias("revenue"),
            F.count("product_id").alias("products"),
        )
    )
    buyers = silver.filter(is_purchase).groupBy(*keys).agg(F.count_distinct("user_id").alias("buyers"))
    same = [products[k].eqNullSafe(buyers[k]) for k in ("month", "category_L1", "brand")]
    return products.join(buyers, same, "left").select(
        products["month"], products["category_L1"], products["brand"], "views", "carts", "purchases", "revenue",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"), "products",
    )


# Hash buckets a day's products are ranked in before the day's final ranking.
TOP_K_BUCKETS = 64


def top_products_daily(silver: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` products with the highest purchase revenue on each day.

    Ties go to the smaller product id; NaN revenue ranks above every number.
    Revenue is first aggregated per (day, product). Ranking runs in two
    steps so no task sorts a whole day's catalogue: each (day, hash bucket of
    product) keeps its own top ``k``, and the day's top ``k`` is taken from
    those at most ``k * buckets`` rows. The order is total, so the result
    is the same as one ranking over the day.
    """
    daily = (
        silver.filter(F.col("event_type") == "purchase")
        .groupBy(utc_day("event_time").alias("date"), "product_id")
        .agg(money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    in_bucket = F.row_number().over(Window.partitionBy("date", "_bucket").orderBy(*order))
    candidates = daily.withColumn("_bucket", bucket).withColumn("_r", in_bucket).filter(F.col("_r") <= k)
    rank = F.row_number().over(Window.partitionBy("date").orderBy(*order))
    return candidates.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "date", "rank", "product_id", "revenue", "purchases"
    )


def funnel_conversion(silver: DataFrame) -> DataFrame:
    """Per day and product: view, cart and purchase rows and the step-to-step conversion rates.

    view_to_cart = carts / views, cart_to_purchase = purchases / carts and
    view_to_purchase = purchases / views; NULL where the denominator is 0.
    """
    et = F.col("event_type")
    counts = silver.groupBy(utc_day("event_time").alias("date"), "product_id").agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"),
    )
    return counts.select(
        "date",
        "product_id",
        "views",
        "carts",
        "purchases",
        F.try_divide("carts", "views").alias("view_to_cart"),
        F.try_divide("purchases", "carts").alias("cart_to_purchase"),
        F.try_divide("purchases", "views").alias("view_to_purchase"),
    )


def cart_abandonment(silver: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per day and product: cart rows, and those not followed by a purchase of
    the same product by the same user within ``window_hours`` (a purchase in
    the same second counts), with their share.

    Each cart row looks up the user's next purchase of that product at or
    after it -- a suffix minimum over the user-product's cart and purchase
    rows in time order -- so no cart is paired with every purchase.
    """
    is_purchase = F.col("event_type") == "purchase"
    steps = silver.filter(F.col("event_type").isin("cart", "purchase")).select(
        "user_id", "product_id", "event_time", is_purchase.cast("int").alias("_purchase")
    )
    # Carts sort before purchases of the same second, so those purchases follow them.
    with_next = least_from_here(
        steps, ["user_id", "product_id"], ["event_time", "_purchase"],
        F.when(F.col("_purchase") == 1, F.col("event_time")), "next_purchase", utc_day("event_time"),
    )
    carts = with_next.filter(F.col("_purchase") == 0)
    deadline = F.col("event_time") + F.expr(f"INTERVAL {int(window_hours)} HOURS")
    abandoned = F.col("next_purchase").isNull() | (F.col("next_purchase") >= deadline)
    counts = carts.groupBy(utc_day("event_time").alias("date"), "product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(abandoned).alias("abandoned")
    )
    return counts.select("date", "product_id", "carts", "abandoned", (F.col("abandoned") / F.col("carts")).alias("abandonment_rate"))
