"""The periods in which a product had one price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_day


def price_history(silver: DataFrame) -> DataFrame:
    """Per product and price period: its first and last day, the price, and its change from the period before.

    A day's price is the one on most of its rows, the lowest among equals. Days without a price above 0 don't end a period,
    and the last period is open. Rows are counted per product, day and price first, so the windows only see
    one row per day, even of a product that a large share of all events is about.
    """
    priced = silver.filter((F.col("price") > 0) & (F.col("price") < float("inf")))
    counts = priced.groupBy("product_id", utc_day("event_time").alias("date"), "price").agg(F.count(F.lit(1)).alias("n"))
    daily = counts.groupBy("product_id", "date").agg(F.max(F.struct("n", (-F.col("price")).alias("least"))).alias("most"))
    by_day = Window.partitionBy("product_id").orderBy("date")
    prices = daily.select("product_id", "date", (-F.col("most.least")).alias("price")).withColumn("before", F.lag("price").over(by_day))
    starts = prices.filter(F.col("before").isNull() | (F.col("price") != F.col("before")))
    return starts.select(
        "product_id", F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(by_day), 1).alias("valid_to"), "price", (F.col("price") / F.col("before") - 1).alias("change")
    )
