"""Dashboard trend tables at a chosen grain (default: Monday-start weeks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.gold import DAILY_ENGAGEMENT_SQL
from shoplens.jobs.inputs import SILVER_SQL, silver
from shoplens.jobs.stored import stored_result
from shoplens.operators import baskets, brands, engagement, forecast, performance, prices, trends

DEFAULT_GRAIN = "week"


def sales_trend(spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Revenue, purchases, selling products and buyers per period."""
    events = silver(spark, data_dir)
    return trends.sales_trend(performance.product_performance(events), events, grain)


def engagement_trend(spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Session engagement per week or month, re-weighted from the daily engagement totals."""
    return trends.engagement_trend(engagement.daily_engagement(silver(spark, data_dir)), grain)


def transaction_summary(spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Transactions, mean lines, multi-product baskets and revenue per period."""
    return baskets.transaction_summary(silver(spark, data_dir), grain)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per top-level category for the next four weeks, with a backtest over the last four."""
    return forecast.sales_forecast(silver(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which day to which day each price of a product applied."""
    return prices.price_history(silver(spark, data_dir))


def standard_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the table that maps every spelling of a brand to one standard spelling."""
    return stored_result(brands.standard_brands(silver(spark, data_dir)), "standard_brands", brands.BRANDS_DDL, cluster_keys=["brand"])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), weekly grain.

SALES_TREND_SQL = "WITH" + SILVER_SQL + """,
perf AS (
  SELECT CAST(event_time AS DATE) AS date, brand, category_L1, product_id,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS checkouts,
         COALESCE(ROUND(SUM(CASE WHEN event_type = 'purchase' THEN price END), 2), 0.0) AS revenue
  FROM silver GROUP BY ALL
),
sales AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS period, ROUND(SUM(revenue), 2) AS revenue,
         SUM(checkouts) AS purchases, COUNT(DISTINCT CASE WHEN checkouts > 0 THEN product_id END) AS products
  FROM perf GROUP BY 1
),
buyers AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS period, COUNT(DISTINCT user_id) AS buyers
  FROM silver WHERE event_type = 'purchase' GROUP BY 1
)
SELECT period, revenue, CAST(purchases AS BIGINT) AS purchases, CAST(products AS BIGINT) AS products,
       CAST(COALESCE(buyers, 0) AS BIGINT) AS buyers
FROM sales LEFT JOIN buyers USING (period)"""

ENGAGEMENT_TREND_SQL = f"""
WITH daily AS ({DAILY_ENGAGEMENT_SQL})
SELECT CAST(date_trunc('week', date) AS DATE) AS period, CAST(SUM(total_sessions) AS BIGINT) AS sessions,
       SUM(CAST(round(total_sd * 60) AS BIGINT)) / 60.0 / SUM(total_sessions) AS avg_session_duration,
       SUM(total_vps) / SUM(total_sessions) AS avg_views_per_session,
       ROUND(SUM(total_rps), 2) / SUM(total_sessions) AS avg_revenue_per_session,
       CAST(SUM(new_sessions) AS BIGINT) AS new_sessions
FROM daily GROUP BY 1"""

TRANSACTION_SUMMARY_SQL = "WITH" + SILVER_SQL + """,
txn AS (
  SELECT user_session, event_time, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS distinct_products, SUM(price) AS value
  FROM silver WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT CAST(date_trunc('week', event_time) AS DATE) AS period, CAST(COUNT(*) AS BIGINT) AS transactions,
       SUM(lines) / COUNT(*) AS avg_lines, CAST(COUNT(*) FILTER (WHERE distinct_products > 1) AS BIGINT) AS multi_line,
       ROUND(SUM(value), 2) AS revenue
FROM txn GROUP BY 1"""

PRODUCT_PRICE_HISTORY_SQL = "WITH" + SILVER_SQL + """,
counts AS (
  SELECT product_id, CAST(event_time AS DATE) AS date, price, COUNT(*) AS n FROM silver
  WHERE price > 0 AND NOT isnan(price) AND NOT isinf(price) GROUP BY ALL
),
daily AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY n DESC, price) = 1),
changes AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS before FROM daily QUALIFY before IS NULL OR before <> price)
SELECT product_id, date AS valid_from, CAST(lead(date) OVER (PARTITION BY product_id ORDER BY date) - INTERVAL 1 DAY AS DATE) AS valid_to,
       price, price / before - 1 AS change
FROM changes"""
