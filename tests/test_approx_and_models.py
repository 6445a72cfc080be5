"""Approximate summaries against exact brute force, and the repeat-purchase model's holdout quality."""

import pytest
from pyspark.sql import functions as F
from shoplens.jobs.inputs import silver as read_silver
from shoplens.operators import approx, baskets
from shoplens.operators.monitoring import auc_by_group


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return read_silver(spark, sf001).cache()


def test_approx_daily_users_within_bounds(silver):
    est = approx.approx_daily_users(silver)
    exact = silver.groupBy(F.to_date("event_time").alias("date"), "event_type").agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("user_session").alias("s")
    )
    joined = est.join(exact, ["date", "event_type"], "full")
    assert joined.count() == est.count() == exact.count()

    def off(e, x):
        return F.when(F.col(x) < 40, F.abs(F.col(e) - F.col(x)) > 2).otherwise(F.abs(F.col(e) - F.col(x)) > 0.05 * F.col(x))

    assert joined.filter(off("users", "u") | off("sessions", "s")).count() == 0


def test_approx_price_quantiles_rank_error(silver):
    est = {r["category_L1"]: r for r in approx.approx_price_quantiles(silver).collect()}
    prices = silver.filter((F.col("event_type") == "purchase") & ~F.isnan("price"))
    groups = {}
    for r in prices.select("category_L1", "price").collect():
        groups.setdefault(r["category_L1"], []).append(r["price"])
    assert set(groups) == set(est)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert est[key]["rows"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            q = est[key][name]
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_products_guarantee(silver):
    views = silver.filter(F.col("event_type") == "view")
    n = views.count()
    truth = {r["product_id"]: r["count"] for r in views.groupBy("product_id").count().collect()}
    found = {r["product_id"]: r["views"] for r in approx.approx_top_products(silver).collect()}
    for product, count in truth.items():
        if count > n / 1000:
            assert product in found
    for product, estimate in found.items():
        assert truth[product] > n / 2000
        assert truth[product] - n / 2000 <= estimate <= truth[product]


def test_heavy_hitters_with_one_dominant_item(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("p"))
    summary = {r["item"]: r["count"] for r in approx.heavy_hitters(df.repartition(8), "p", 50).collect()}
    assert summary[None] == 20000
    assert 6667 - 20000 / 51 <= summary["hot"] <= 6667


def test_frequent_itemsets_against_brute_force(silver):
    min_count = 5
    found = {tuple(r["items"]): r["transactions"] for r in baskets.frequent_itemsets(silver, min_count=min_count).collect()}
    sets = [
        frozenset(r["items"])
        for r in silver.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
        .groupBy("user_session", "event_time").agg(F.collect_set("product_id").alias("items")).collect()
    ]
    singles = {}
    for s in sets:
        for item in s:
            singles[item] = singles.get(item, 0) + 1
    frequent = {(i,): c for i, c in singles.items() if c >= min_count}
    pairs = {}
    for s in sets:
        kept = sorted(i for i in s if (i,) in frequent)
        for a in range(len(kept)):
            for b in range(a + 1, len(kept)):
                pairs[(kept[a], kept[b])] = pairs.get((kept[a], kept[b]), 0) + 1
    frequent.update({k: c for k, c in pairs.items() if c >= min_count})
    assert {k: v for k, v in found.items() if len(k) <= 2} == frequent
    for items, count in found.items():
        assert list(items) == sorted(items)
        assert count == sum(1 for s in sets if set(items) <= s)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.9, 1), ("a", 0.1, 0)], "g string, s double, y int")
    assert auc_by_group(df, ["g"], "s", "y").first()["auc"] == pytest.approx((1 + 0.5 + 1 + 1) / 4)
