"""Purchase transactions and co-purchase counts.

A transaction is the purchase rows that share a session and an exact
timestamp (a checkout writes several purchase rows in the same second). Its
items, per item type, are its distinct non-NULL product ids, top-level
categories or brands.

Pair counting works on item sets, not on a self-join: each transaction's
item set is collected and exploded twice. Each item's own daily transaction
count is joined to the items before the explode, once per item, instead of
joining the much larger pair table twice; adaptive execution splits that join
if one product is very popular. A pair is counted once, in code point order,
and turned round only after counting.

A transaction is not always a checkout: where the session key is coarse (a
whole data stream) one "basket" can hold a large share of all items, and its
pairs -- quadratic in its size -- must not be built in one task. Items are
therefore dealt into blocks of about ``block_items``, and each pair of blocks
is a group of its own. A checkout is simply a set with one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, period_start, utc_day
from shoplens.operators.cohorts import purchases

TRANSACTION_KEYS = ("user_session", "event_time")
# Items of one set that a block holds, about; a group pairs the items of two blocks.
BLOCK_ITEMS = 2000
# Item types and the silver column each one reads.
ITEM_TYPES = {"product_id": "product_id", "category": "category_L1", "brand": "brand"}


def transaction_items(silver: DataFrame) -> DataFrame:
    """Distinct lines of each transaction with the number of input rows behind each."""
    return (
        purchases(silver)
        .groupBy("user_session", "event_time", "product_id", "category_L1", "brand")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "user_session",
            "event_time",
            utc_day("event_time").alias("transaction_date"),
            "product_id",
            "category_L1",
            "brand",
            "lines",
        )
    )


def basket_items(silver: DataFrame, item_types: Sequence[str] = tuple(ITEM_TYPES)) -> DataFrame:
    """One row per (transaction, item type, item value) with the transaction's day."""
    rows = purchases(silver).select(
        *TRANSACTION_KEYS, *[F.col(ITEM_TYPES[t]).alias(t) for t in item_types]
    )
    long = rows.unpivot(list(TRANSACTION_KEYS), list(item_types), "item_type", "item_value")
    return (
        long.filter(F.col("item_value").isNotNull())
        .distinct()
        .withColumn("analysis_date", utc_day("event_time"))
    )


def item_counts(silver: DataFrame, item_types: Sequence[str] = tuple(ITEM_TYPES)) -> DataFrame:
    """Daily number of transactions holding each item, per item type."""
    return _item_counts(basket_items(silver, item_types))


def _item_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("analysis_date", "item_type", "item_value").agg(F.count(F.lit(1)).alias("transactions"))


def basket_pair_counts(
    silver: DataFrame,
    item_types: Sequence[str] = tuple(ITEM_TYPES),
    pairs: str = "ordered",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Per day and item type, every pair (A, B) bought together at least once.

    count_a_and_b counts that day's transactions holding both, count_a and
    count_b those holding A and B. ``pairs="ordered"`` gives both orders and
    the self-pairs (A, A); ``pairs="unordered"`` only A < B.
    """
    if pairs not in ("ordered", "unordered"):
        raise ValueError("pairs must be 'ordered' or 'unordered'")
    set_keys = [*TRANSACTION_KEYS, "analysis_date", "item_type"]
    items = basket_items(silver, item_types)
    # Only sets of more than one block need their size; they are few, so this join is mostly a broadcast one.
    blocks = items.groupBy(*set_keys).agg(F.ceil(F.count(F.lit(1)) / block_items).alias("blocks")).filter(F.col("blocks") > 1)
    counted = items.join(blocks, set_keys, "left").join(_item_counts(items), ["analysis_date", "item_type", "item_value"])
    counts = (
        _pairs(counted.withColumn("blocks", F.coalesce("blocks", F.lit(1))), set_keys)
        .groupBy("analysis_date", "item_type", F.col("a.v").alias("a"), F.col("b.v").alias("b"))
        .agg(F.count(F.lit(1)).alias("both"), F.max("a.n").alias("n_a"), F.max("b.n").alias("n_b"))
    )
    if pairs == "unordered":
        found = counts.filter(F.col("a") < F.col("b"))
    else:
        forth = F.struct("a", "b", "n_a", "n_b")
        back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))
        ways = F.when(F.col("a") == F.col("b"), F.array(forth)).otherwise(F.array(forth, back))
        found = counts.select("analysis_date", "item_type", "both", F.explode(ways).alias("p")).select("analysis_date", "item_type", "both", "p.*")
    return found.select(
        "analysis_date",
        "item_type",
        F.col("a").alias("item_a_value"),
        F.col("b").alias("item_b_value"),
        F.col("both").alias("count_a_and_b"),
        F.col("n_a").alias("count_a"),
        F.col("n_b").alias("count_b"),
    )


def _pairs(counted: DataFrame, set_keys: list[str]) -> DataFrame:
    """The pairs a.v <= b.v of each item set, each of them once per set.

    An item goes to every group that pairs its own block with another one or with itself.
    """
    own = F.pmod(F.xxhash64("item_value"), F.col("blocks"))
    groups = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    dealt = counted.select(
        *set_keys, F.struct(F.col("item_value").alias("v"), F.col("transactions").alias("n"), own.alias("block")).alias("item"), F.explode(groups).alias("grp")
    )
    # Spread by group, as all groups of a large set would otherwise meet in the task of its keys.
    sets = dealt.repartition(*set_keys, "grp").groupBy(*set_keys, "grp").agg(F.collect_list("item").alias("items"))
    a = sets.select("analysis_date", "item_type", "grp", F.explode("items").alias("a"), "items")
    ab = a.select("analysis_date", "item_type", "grp", "a", F.explode("items").alias("b"))
    across = (F.col("grp.i") == F.col("grp.j")) | (F.col("a.block") != F.col("b.block"))
    return ab.filter((F.col("a.v") <= F.col("b.v")) & across)


def transactions(silver: DataFrame) -> DataFrame:
    """One row per transaction: its day, purchase rows, distinct products and value."""
    return (
        purchases(silver)
        .groupBy(*TRANSACTION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("distinct_products"),
            money_sum("price").alias("basket_value"),
        )
        .select(*TRANSACTION_KEYS, utc_day("event_time").alias("analysis_date"), "lines", "distinct_products", "basket_value")
    )


def basket_statistics(silver: DataFrame) -> DataFrame:
    """Size and value of every purchase transaction."""
    return transactions(silver)


def daily_transaction_totals(silver: DataFrame) -> DataFrame:
    """Per day: transactions, purchase rows, distinct products, revenue and the largest transaction."""
    per_txn = purchases(silver).groupBy(*TRANSACTION_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value")
    )
    per_day = per_txn.groupBy(utc_day("event_time").alias("analysis_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("lines").alias("lines"),
        money_sum("value").alias("revenue"),
        F.max("lines").alias("max_lines"),
    )
    products = purchases(silver).groupBy(utc_day("event_time").alias("analysis_date")).agg(
        F.count_distinct("product_id").alias("distinct_products")
    )
    return per_day.join(products, "analysis_date").select(
        "analysis_date", "transactions", "lines", "distinct_products", "revenue", "max_lines"
    )


def association_rules(pair_counts: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Support, confidence and lift of each ordered product pair of distinct items, per day.

    ``daily_totals`` has one row per day, so it is broadcast: its size is
    bounded by the number of calendar days, not by the data volume.
    """
    pairs = pair_counts.filter((F.col("item_type") == "product_id") & (F.col("item_a_value") != F.col("item_b_value")))
    totals = F.broadcast(daily_totals.select("analysis_date", "transactions"))
    joined = pairs.join(totals, "analysis_date")
    confidence = F.col("count_a_and_b") / F.col("count_a")
    return joined.select(
        "analysis_date",
        "item_a_value",
        "item_b_value",
        (F.col("count_a_and_b") / F.col("transactions")).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.col("transactions") / F.col("count_b")).alias("lift"),
    )


def transaction_summary(silver: DataFrame, grain: str = "week") -> DataFrame:
    """Per day, week (Monday start) or month: transactions, mean lines, multi-product baskets, revenue."""
    txns = purchases(silver).groupBy(*TRANSACTION_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("price").alias("value"),
    )
    return (
        txns.groupBy(period_start("event_time", grain).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("lines").alias("lines"),
            F.count_if(F.col("distinct_products") > 1).alias("multi_line"),
            money_sum("value").alias("revenue"),
        )
        .select("period", "transactions", (F.col("lines") / F.col("transactions")).alias("avg_lines"), "multi_line", "revenue")
    )


def frequent_itemsets(silver: DataFrame, min_count: int = 20) -> DataFrame:
    """Every product set contained in at least ``min_count`` transactions.

    Runs Spark ML's parallel FP-growth over the transactions' distinct
    product sets. ``items`` is sorted ascending.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (
        purchases(silver)
        .filter(F.col("product_id").isNotNull())
        .groupBy(*TRANSACTION_KEYS)
        .agg(F.collect_set("product_id").alias("items"))
    )
    n = baskets.count()
    spark: SparkSession = silver.sparkSession
    if n == 0 or n < min_count:
        return spark.createDataFrame([], "items array<string>, size int, transactions bigint")
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a count below
    # min_count makes that exactly min_count despite rounding, and the filter
    # below states the rule.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= min_count).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("transactions"),
    )
