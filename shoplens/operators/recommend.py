"""Product recommendations learned from what buyers have bought together.

A product's score for a buyer is the mean, over the products the buyer has, of the estimated share of its buyers
who also buy the recommended one. With few common buyers that share stays close to the product's overall
share, so popular products lead until there is evidence for others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cohorts import purchases
from shoplens.operators.features import instant
from shoplens.session import checkpoint_root

DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

# The buyer's latest products that count, and the companions kept for each product.
HISTORY, COMPANIONS = 50, 50

# Buyers' worth of evidence that the overall share counts for.
PRIOR_BUYERS = 100.0


def recommend_products(silver: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF, k: int = 10) -> DataFrame:
    """(user_id, rank, product_id, score): the ``k`` products most likely to be bought next by every buyer before ``cutoff``.

    Only products seen before the cutoff that the buyer hasn't bought are listed, fewer than ``k`` if no more are left.
    Candidates are the companions of the buyer's products and so many bestsellers that enough remain without
    those bought; buyers are never crossed with all products.
    """
    checkpoint_root(silver.sparkSession)
    before = silver.filter(F.col("event_time") < instant(cutoff))
    bought = purchases(before).groupBy("user_id", "product_id").agg(F.max("event_time").alias("last")).checkpoint()
    latest = Window.partitionBy("user_id").orderBy(F.desc("last"), "product_id")
    recent = bought.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= HISTORY).select("user_id", "product_id")

    buyers = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    n_buyers = buyers.count()
    popular = ranked_products(before, bought, n_buyers).checkpoint()
    companions = companion_products(recent, popular).checkpoint()

    # What the buyer's own products say: the prior's part is the same for every candidate, the common buyers' part isn't.
    own = recent.join(popular.select("product_id", "buyers"), "product_id")
    weight = F.lit(PRIOR_BUYERS) / (F.col("buyers") + PRIOR_BUYERS)
    prior = own.groupBy("user_id").agg(F.avg(weight).alias("prior"), F.count(F.lit(1)).alias("counted"))
    evidence = recent.withColumnRenamed("product_id", "product").join(companions, "product").groupBy("user_id", "product_id").agg(F.sum("share").alias("evidence"))
    best = buyers.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("products") + k).cast("int"))).alias("place")).join(popular.select("place", "product_id"), "place")
    candidates = evidence.unionByName(best.select("user_id", "product_id", F.lit(0.0).alias("evidence"))).groupBy("user_id", "product_id").agg(F.max("evidence").alias("evidence"))
    scored = (
        candidates.join(bought, ["user_id", "product_id"], "left_anti")
        .join(popular.select("product_id", "popularity"), "product_id")
        .join(prior, "user_id")
        .select("user_id", "product_id", (F.col("prior") * F.col("popularity") + F.col("evidence") / F.col("counted")).alias("score"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


def ranked_products(before: DataFrame, bought: DataFrame, n_buyers: int) -> DataFrame:
    """Every product with its buyers, their share of all buyers and its place among the bestsellers (from 1).

    A product that nobody has bought comes after those bought.
    """
    counts = before.select("product_id").distinct().join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "product_id", "left").fillna(0, ["buyers"])
    # Places are counted within the products of as many buyers first, so that no task ranks them all.
    sizes = counts.groupBy("buyers").agg(F.count(F.lit(1)).alias("size"))
    ahead = sizes.select("buyers", F.coalesce(F.sum("size").over(Window.orderBy(F.desc("buyers")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("buyers").orderBy("product_id")
    return counts.join(ahead, "buyers").select(
        "product_id", "buyers", (F.col("buyers") / F.lit(float(max(1, n_buyers)))).alias("popularity"), (F.row_number().over(within) + F.col("ahead")).cast("int").alias("place")
    )


def companion_products(recent: DataFrame, popular: DataFrame) -> DataFrame:
    """(product, product_id, share): for each product those most often bought by the same buyers, with the evidence for it."""
    other = recent.withColumnRenamed("product_id", "product")
    common = other.join(recent, "user_id").filter(F.col("product") != F.col("product_id")).groupBy("product", "product_id").agg(F.count(F.lit(1)).alias("common"))
    shares = common.join(popular.select(F.col("product_id").alias("product"), "buyers"), "product").withColumn("share", F.col("common") / (F.col("buyers") + PRIOR_BUYERS))
    order = Window.partitionBy("product").orderBy(F.desc("share"), "product_id")
    return shares.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= COMPANIONS).select("product", "product_id", "share")
