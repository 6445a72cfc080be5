"""Invariants that hold on any input: cross-table agreement, bounds and order independence."""

import datetime as dt
import math

import pytest
from conftest import events_frame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.jobs.inputs import export_bronze
from shoplens.jobs.inputs import silver as read_silver
from shoplens.operators import baskets, cohorts, engagement, performance
from shoplens.operators.clean import clean_events, to_bronze
from shoplens.operators.monitoring import auc_by_group
from shoplens.operators.ordering import VALUE_SLICES, exact_quantiles, least_from_here, number_rows, previous_row, running_totals, value_cuts, value_slice


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return read_silver(spark, sf0001).cache()


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0.0


def test_pairs_are_symmetric_and_bounded(silver):
    pairs = baskets.basket_pair_counts(silver).cache()
    mirrored = pairs.select(
        "analysis_date", "item_type",
        F.col("item_b_value").alias("item_a_value"), F.col("item_a_value").alias("item_b_value"),
        "count_a_and_b", F.col("count_b").alias("count_a"), F.col("count_a").alias("count_b"),
    )
    assert pairs.exceptAll(mirrored).count() == 0
    assert pairs.filter(F.col("count_a_and_b") > F.least("count_a", "count_b")).count() == 0
    selfs = pairs.filter(F.col("item_a_value") == F.col("item_b_value"))
    assert selfs.filter((F.col("count_a_and_b") != F.col("count_a")) | (F.col("count_a") != F.col("count_b"))).count() == 0


def test_retention_bounded_by_cohort_size(silver):
    retention = cohorts.cohort_retention(silver, count_once=True, keep_unknown=True)
    assert retention.filter(F.col("retained_users") > F.col("cohort_size")).count() == 0
    month0 = retention.filter(F.col("month_number") == 0)
    assert month0.filter(F.col("retained_users") != F.col("cohort_size")).count() == 0
    assert retention.filter(F.col("month_number") < 0).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(silver, partitions):
    reshuffled = silver.repartition(partitions, F.rand(seed=partitions))
    for build in (performance.product_performance, engagement.daily_engagement, cohorts.cohort_retention, baskets.basket_pair_counts):
        assert build(reshuffled).exceptAll(build(silver)).count() == 0


@pytest.mark.parametrize(
    "build",
    [performance.product_performance, cohorts.cohort_retention, engagement.daily_engagement],
)
def test_ansi_mode_does_not_change_results(spark, silver, build):
    before = build(silver).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = build(silver).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_ansi_mode_does_not_change_export_bronze(spark, sf0001):
    before = export_bronze(spark, sf0001).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = export_bronze(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


@pytest.fixture(scope="module")
def hot_rows(spark):
    """400,000 rows: one group has most of them, one group is NULL, and a column beside the keys is carried along."""
    return spark.range(400_000).select(
        F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 9, (F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 7919 % 400_000).alias("o"),
        (F.col("id") % 5).alias("v"),
        F.concat(F.lit("carried "), F.col("id")).alias("carried"),
    )


def _by_slice():
    return F.floor(F.col("o") / 1000)


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_totals_match_a_plain_window(hot_rows):
    frame = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert _same_rows(running_totals(hot_rows, ["g"], ["o"], {"s": F.col("v")}, _by_slice()), hot_rows.withColumn("s", F.sum("v").over(frame)))
    numbered = number_rows(hot_rows, ["g"], ["o"], "n", _by_slice())
    assert _same_rows(numbered, hot_rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long")))


def test_suffix_minimum_and_previous_row_match_a_plain_window(hot_rows):
    value = F.when(F.col("o") % 3 == 0, F.col("o") * 31 % 1009)
    backwards = Window.partitionBy("g").orderBy(F.desc("o")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert _same_rows(least_from_here(hot_rows, ["g"], ["o"], value, "m", _by_slice()), hot_rows.withColumn("m", F.min(value).over(backwards)))
    lagged = hot_rows.withColumn("p", F.lag(F.struct("v", "o")).over(Window.partitionBy("g").orderBy("o")))
    assert _same_rows(previous_row(hot_rows, ["g"], ["o"], ["v", "o"], "p", _by_slice()), lagged)


def test_auc_of_many_distinct_scores(spark):
    # Scores without ties: the area is the share of (positive, negative) pairs in the right order.
    df = spark.range(300_000).select(F.lit(None).cast("string").alias("g"), (F.col("id") / 300_000).alias("score"), (F.xxhash64("id") % 2 == 0).cast("int").alias("label"))
    rows = df.orderBy("score").toPandas()
    wins = (rows["label"] * (1 - rows["label"]).cumsum()).sum()
    positives = rows["label"].sum()
    assert auc_by_group(df, ["g"], "score", "label").first()["auc"] == pytest.approx(wins / (positives * (len(rows) - positives)), abs=1e-12)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10)] + [(None,)], "x double")
    assert exact_quantiles(df, "x", [0.0, 0.5, 0.9, 1.0]) == [1.0, 3.0, pytest.approx(7.6), 10.0]
    ties = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "x double")
    assert exact_quantiles(ties, "x", [0.0, 0.8, 0.9, 1.0]) == [1.0, 1.0, pytest.approx(1.5), 2.0]


def test_baskets_of_many_blocks_give_equal_results(silver):
    # With two items a block, every larger basket has several blocks.
    for pairs in ("ordered", "unordered"):
        grid = baskets.basket_pair_counts(silver, pairs=pairs, block_items=2)
        plain = baskets.basket_pair_counts(silver, pairs=pairs)
        assert grid.exceptAll(plain).count() == 0 and plain.exceptAll(grid).count() == 0


def test_one_huge_basket(spark):
    # A made-up stream-wide "basket": 300 products bought in the same second and session.
    rows = [("2024-01-01 10:00:00", "purchase", f"p{i:03d}", None, "a.b", "acme", 1.0, "1", "s") for i in range(300)]
    silver = clean_events(to_bronze(events_frame(spark, rows)))
    grid = baskets.basket_pair_counts(silver, item_types=("product_id",), block_items=50)
    assert grid.count() == 300 * 300
    assert grid.filter((F.col("count_a_and_b") != 1) | (F.col("count_a") != 1) | (F.col("count_b") != 1)).count() == 0



def test_inferred_sessions_do_not_depend_on_slicing(spark, silver):
    # A made-up crawler: one view every 10 minutes for two days (one long session), then a 31-minute gap.
    start = dt.datetime(2024, 1, 1)
    rows = [((start + dt.timedelta(minutes=10 * i)).strftime("%Y-%m-%d %H:%M:%S"), "view", "p", None, None, None, 1.0, "bot", "b")
            for i in range(288)]
    rows.append(((start + dt.timedelta(minutes=10 * 287 + 31)).strftime("%Y-%m-%d %H:%M:%S"), "purchase", "p", None, None, None, 1.0, "bot", "b"))
    crawler = clean_events(to_bronze(events_frame(spark, rows)))
    sessions = engagement.inferred_sessions(crawler, slices=7).collect()
    assert sorted((r["events"], r["purchases"]) for r in sessions) == [(1, 1), (288, 0)]
    one = engagement.inferred_sessions(silver, slices=1)
    many = engagement.inferred_sessions(silver, slices=13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_quantile_slices_stay_even_with_skewed_values_and_nan(spark):
    values = [float(i) ** 4 for i in range(1, 2001)] + [math.nan] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantiles(df, "x", [0.0, 0.5]) == [1.0, 1002.0**4]
    assert math.isnan(exact_quantiles(df, "x", [1.0])[0])
    cuts = df.agg(value_cuts(F.col("x"))).first()[0]
    sizes = [r["count"] for r in df.groupBy(value_slice(F.col("x"), cuts)).count().collect()]
    assert len(sizes) == VALUE_SLICES and max(sizes) < 3 * 2000 / VALUE_SLICES
