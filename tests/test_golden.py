"""Hand-worked results over a twelve-row shop, one test per documented quirk."""

import datetime as dt

import pytest

from shoplens.operators import baskets, cohorts, engagement, performance
from shoplens.operators.clean import clean_events, to_bronze

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def silver(golden):
    return clean_events(to_bronze(golden)).cache()


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else sorted(tuple(r) for r in df.collect())


def test_bronze_drops_stray_types_and_silver_drops_missing_price(golden, silver):
    assert to_bronze(golden).count() == 11
    assert silver.count() == 10
    levels = {r["product_id"]: (r["category_L1"], r["category_L2"], r["category_L3"]) for r in silver.collect()}
    assert levels == {
        "p1": ("tech", "phone", None),
        "p2": ("tech", "audio", "buds"),
        "p3": (None, None, None),
        "p4": ("home", None, None),
    }


def test_product_performance_keeps_null_counts_and_sentinel_orders(silver):
    got = rows(performance.product_performance(silver), "date", "product_id")
    assert got == [
        (D(2024, 1, 31), "acme", "tech", "p1", 1, 1, 2, 200.0, 3),
        (D(2024, 1, 31), "acme", "tech", "p2", None, None, 1, 20.0, 1),
        (D(2024, 2, 1), None, None, "p3", 2, None, 1, 5.0, 2),
        (D(2024, 3, 5), "acme", "tech", "p2", None, None, None, 0.0, 1),
        (D(2024, 3, 5), "bolt", "home", "p4", None, None, 1, 40.0, 1),
    ]


def test_product_performance_exact_orders_and_zero_fill(silver):
    got = rows(performance.product_performance(silver, exact_orders=True, zero_fill=True), "date", "product_id")
    assert [r[-1] for r in got] == [2, 1, 1, 0, 1]
    assert got[1][4:7] == (0, 0, 1)


def test_daily_engagement_default_labels(silver):
    got = rows(engagement.daily_engagement(silver), "date")
    assert got == [
        (D(2024, 1, 31), 2, 4.0, 0.5, 1, 110.0, 16.5, 2, 1, 33.0, 1.0, 220.0, 8.0),
        (D(2024, 2, 1), 2, 1.5, 1.0, 2, 2.5, 7.0, 1, 1, 14.0, 2.0, 5.0, 3.0),
        (D(2024, 3, 5), 1, 1.0, 0.0, 0, 40.0, 4.0, 1, 0, 4.0, 0.0, 40.0, 1.0),
    ]


def test_daily_engagement_funnel_score(silver):
    got = rows(engagement.daily_engagement(silver, cart_type="cart", checkout_type="purchase"), "date")
    assert [r[9] for r in got] == [44.0, 17.0, 7.0]


def test_cohort_retention_weights_first_rows(silver):
    got = rows(cohorts.cohort_retention(silver), "activity_month")
    assert got == [
        (D(2024, 1, 1), "tech", "acme", D(2024, 1, 1), 0, 2, 2, 340.0, 5),
        (D(2024, 1, 1), "tech", "acme", D(2024, 3, 1), 2, 1, 2, 80.0, 2),
    ]


def test_cohort_retention_count_once_and_keep_unknown(silver):
    got = rows(cohorts.cohort_retention(silver, count_once=True, keep_unknown=True), "cohort_month", "activity_month")
    assert got == [
        (D(2024, 1, 1), "tech", "acme", D(2024, 1, 1), 0, 2, 2, 220.0, 3),
        (D(2024, 1, 1), "tech", "acme", D(2024, 3, 1), 2, 1, 2, 40.0, 1),
        (D(2024, 2, 1), None, None, D(2024, 2, 1), 0, 1, 1, 5.0, 1),
    ]


def test_first_purchase_cohort_comes_from_least_product(silver):
    first = {r["user_id"]: r for r in cohorts.first_purchases(silver).collect()}
    assert first["1"]["first_rows"] == 2
    assert (first["1"]["cohort_category"], first["1"]["cohort_brand"]) == ("tech", "acme")


def test_basket_pair_counts(silver):
    got = set(rows(baskets.basket_pair_counts(silver)))
    assert got == {
        (D(2024, 1, 31), "product_id", "p1", "p1", 2, 2, 2),
        (D(2024, 1, 31), "product_id", "p1", "p2", 1, 2, 1),
        (D(2024, 1, 31), "product_id", "p2", "p1", 1, 1, 2),
        (D(2024, 1, 31), "product_id", "p2", "p2", 1, 1, 1),
        (D(2024, 1, 31), "category", "tech", "tech", 2, 2, 2),
        (D(2024, 1, 31), "brand", "acme", "acme", 2, 2, 2),
        (D(2024, 2, 1), "product_id", "p3", "p3", 1, 1, 1),
        (D(2024, 3, 5), "product_id", "p4", "p4", 1, 1, 1),
        (D(2024, 3, 5), "category", "home", "home", 1, 1, 1),
        (D(2024, 3, 5), "brand", "bolt", "bolt", 1, 1, 1),
    }


def test_basket_pairs_unordered(silver):
    got = rows(baskets.basket_pair_counts(silver, pairs="unordered"))
    assert got == [(D(2024, 1, 31), "product_id", "p1", "p2", 1, 2, 1)]
