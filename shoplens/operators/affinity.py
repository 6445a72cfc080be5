"""Categories that the same buyers buy within a time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cohorts import purchases

MICROS_PER_DAY = 86_400_000_000


def category_affinity(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """Per ordered pair of top-level categories: buyers with a purchase of each at most ``window_days`` apart, and the rule's measures.

    Time is cut into slots as long as the window. Purchases in one slot are always near enough, those in neighbouring slots if the
    last of one and the first of the other are. So a buyer's purchases become one row per slot and category,
    and only those rows are paired, however much the buyer bought.
    """
    length = window_days * MICROS_PER_DAY
    bought = purchases(silver)
    total = bought.agg(F.count_distinct("user_id")).first()[0]
    at = F.unix_micros("event_time")
    slots = bought.filter(F.col("category_L1").isNotNull()).groupBy("user_id", F.floor(at / length).alias("slot"), F.col("category_L1").alias("category")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    a = slots.select("user_id", F.col("category").alias("a"), "last", F.explode(F.array(F.struct("slot", F.lit(False).alias("next")), F.struct((F.col("slot") + 1).alias("slot"), F.lit(True).alias("next")))).alias("at"))
    near = a.select("user_id", "a", "last", "at.*").join(slots.select("user_id", "slot", F.col("category").alias("b"), "first"), ["user_id", "slot"])
    near = near.filter((F.col("a") != F.col("b")) & (~F.col("next") | (F.col("first") - F.col("last") <= length)))
    both = near.select("user_id", F.explode(F.array(F.struct(F.col("a").alias("category_a"), F.col("b").alias("category_b")), F.struct(F.col("b").alias("category_a"), F.col("a").alias("category_b")))).alias("pair"))
    pairs = both.select("user_id", "pair.*").distinct().groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    buyers = slots.groupBy("category").agg(F.count_distinct("user_id").alias("buyers"))
    counted = pairs.join(buyers.toDF("category_a", "buyers_a"), "category_a").join(buyers.toDF("category_b", "buyers_b"), "category_b")
    confidence = F.col("buyers_both") / F.col("buyers_a")
    return counted.select(
        "category_a", "category_b", "buyers_both", "buyers_a", "buyers_b",
        (F.col("buyers_both") / F.lit(total)).alias("support"), confidence.alias("confidence"), (confidence * F.lit(total) / F.col("buyers_b")).alias("lift"),
    )
