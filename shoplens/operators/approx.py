"""Approximate summaries with bounded memory per task.

* distinct users and sessions: HyperLogLog++ (``approx_count_distinct``);
* price quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavily viewed products: mergeable Misra-Gries summaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_day
from shoplens.operators.cohorts import purchases
from shoplens.session import checkpoint_root

QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_daily_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and sessions per day and event type (relative error ``rsd``)."""
    return silver.groupBy(utc_day("event_time").alias("date"), "event_type").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("user_session", rsd).alias("sessions"),
    )


def approx_price_quantiles(silver: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Purchase price quartiles and 95th percentile per top-level category.

    The rank error is at most 1/``accuracy`` of the group size; rows is exact.
    """
    priced = purchases(silver).filter(~F.isnan("price"))
    q = F.percentile_approx("price", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return priced.groupBy("category_L1").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "category_L1", "rows", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def _misra_gries(column: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(values)
            part = values.value_counts()
            counts = part if counts is None else counts.add(part, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _prune(counts, counters)
        if counts is None:
            counts = pd.Series(dtype="int64")
        counts = _prune(counts, counters)
        yield pd.DataFrame({"item": list(counts.index) + [None], "count": list(counts.astype("int64")) + [total]})

    return summarise


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """Keeps at most ``counters`` items, lowering every count by the
    (counters+1)-th largest; each estimate stays at most n/(counters+1) low."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Items with their Misra-Gries estimates, and the total count under item NULL.

    Each partition builds a summary of at most ``counters`` items; summaries
    are summed by item. An estimate is never above the true count and at most
    n/(counters+1) below it, where n is the number of non-NULL values.
    """
    summaries = df.select(column).mapInPandas(_misra_gries(column, counters), "item string, count long")
    return summaries.groupBy("item").agg(F.sum("count").alias("count"))


def approx_top_products(silver: DataFrame, support: float = 1 / 1000, counters: int = 2000) -> DataFrame:
    """Products with more than ``support`` of all view rows, with under-estimated view counts.

    An estimate is below the truth by at most n/(counters+1). Products whose
    estimate exceeds half the support are reported: with the defaults every
    product above n/1000 is reported and none at or below n/2000 is.
    """
    if counters + 1 < 2 / support:
        raise ValueError("counters must be at least 2/support - 1 for the reporting guarantee")
    checkpoint_root(silver.sparkSession)
    views = silver.filter(F.col("event_type") == "view").select("product_id")
    # At most (partitions x counters) rows; materialised once, then read twice.
    summary = heavy_hitters(views, "product_id", counters).checkpoint()
    n = summary.filter(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    return summary.filter(F.col("item").isNotNull() & (F.col("count") > F.lit(n * support / 2))).select(
        F.col("item").alias("product_id"), F.col("count").alias("views")
    )
