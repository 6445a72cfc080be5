"""Gold tables over silver: product funnel, engagement, cohorts, purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.inputs import EXPORT_SILVER_SQL, EXPORT_VISIT_SILVER_SQL, SILVER_SQL, export_silver, export_visit_silver, silver
from shoplens.jobs.stored import gold_table
from shoplens.operators import cohorts, engagement, performance, purchases


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel counts, revenue and orders per product, brand and top-level category."""
    return gold_table(spark, data_dir, "product_performance")


def product_performance_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily product funnel with the corrected order count and zero-filled counts."""
    return performance.product_performance(silver(spark, data_dir), exact_orders=True, zero_fill=True)


def export_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily product funnel over events flattened from the nested export."""
    return performance.product_performance(export_silver(spark, data_dir))


def category_brand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel and revenue per top-level category and brand."""
    return performance.category_brand_monthly(silver(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest purchase revenue on each day."""
    return performance.top_products_daily(silver(spark, data_dir), k=10)


def session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session on each calendar day: start, end, duration, revenue and event counts."""
    return engagement.session_days(silver(spark, data_dir))


def session_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First calendar day of each session id and the number of days it appears on."""
    return engagement.session_first_dates(silver(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session engagement with the original report's score labels."""
    return gold_table(spark, data_dir, "daily_engagement")


def daily_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session engagement scoring cart and purchase rows as the funnel steps."""
    return engagement.daily_engagement(silver(spark, data_dir), cart_type="cart", checkout_type="purchase")


def export_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session engagement over the export, where a session is a data stream."""
    return engagement.daily_engagement(export_silver(spark, data_dir))


def export_session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session engagement over the export, where a session is a visit (its ga_session_id)."""
    return engagement.daily_engagement(export_visit_silver(spark, data_dir), cart_type="cart", checkout_type="purchase")


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first purchase instant, rows at it, and the cohort it assigns."""
    return cohorts.first_purchases(silver(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's purchase rows and spend per calendar month."""
    return cohorts.monthly_activity(silver(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of buyers in each first-purchase cohort."""
    return cohorts.cohort_sizes(silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention, revenue and purchases per cohort, weighted as the original report."""
    return gold_table(spark, data_dir, "cohort_retention")


def cohort_retention_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention counting each purchase once and keeping unknown categories and brands."""
    return cohorts.cohort_retention(silver(spark, data_dir), count_once=True, keep_unknown=True)


def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort buying in each later month, and revenue per member."""
    return cohorts.cohort_retention_rates(cohorts.cohort_retention(silver(spark, data_dir), count_once=True, keep_unknown=True))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row numbered per user in time order."""
    return gold_table(spark, data_dir, "purchase_history")


def export_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention over events flattened from the nested export."""
    return cohorts.cohort_retention(export_silver(spark, data_dir))


def export_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered purchase history over events flattened from the nested export."""
    return purchases.purchase_history(export_silver(spark, data_dir))


def session_window_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily engagement of sessions inferred from 30-minute inactivity gaps per user."""
    return engagement.daily_inferred_engagement(silver(spark, data_dir), gap_minutes=30)


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and top-level category: repeat purchases and how many changed brand from the buyer's previous one."""
    return cohorts.brand_switching(silver(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: cart rows and those not followed by a purchase of it by the same user within 24 hours."""
    return performance.cart_abandonment(silver(spark, data_dir), window_hours=24)


def product_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: funnel step counts and view-to-cart, cart-to-purchase and view-to-purchase rates."""
    return performance.funnel_conversion(silver(spark, data_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), one statement per query.

_PERFORMANCE_SELECT = """
SELECT CAST(event_time AS DATE) AS date, brand, category_L1 AS category, product_id,
       CAST(SUM(CASE WHEN event_type = 'view' THEN 1 END) AS BIGINT) AS views,
       CAST(SUM(CASE WHEN event_type = 'cart' THEN 1 END) AS BIGINT) AS add_to_cart,
       CAST(SUM(CASE WHEN event_type = 'purchase' THEN 1 END) AS BIGINT) AS checkouts,
       COALESCE(ROUND(SUM(CASE WHEN event_type = 'purchase' THEN price END), 2), 0.0) AS revenue,
       CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session ELSE '0' END) AS BIGINT) AS orders
FROM silver
GROUP BY ALL"""

PRODUCT_PERFORMANCE_SQL = "WITH" + SILVER_SQL + _PERFORMANCE_SELECT

EXPORT_PRODUCT_PERFORMANCE_SQL = "WITH" + EXPORT_SILVER_SQL + _PERFORMANCE_SELECT

PRODUCT_PERFORMANCE_EXACT_SQL = "WITH" + SILVER_SQL + """
SELECT CAST(event_time AS DATE) AS date, brand, category_L1 AS category, product_id,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS add_to_cart,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS checkouts,
       COALESCE(ROUND(SUM(CASE WHEN event_type = 'purchase' THEN price END), 2), 0.0) AS revenue,
       CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS BIGINT) AS orders
FROM silver
GROUP BY ALL"""

CATEGORY_BRAND_MONTHLY_SQL = "WITH" + SILVER_SQL + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, category_L1, brand,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       COALESCE(ROUND(SUM(CASE WHEN event_type = 'purchase' THEN price END), 2), 0.0) AS revenue,
       CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS BIGINT) AS buyers,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products
FROM silver
GROUP BY ALL"""

TOP_PRODUCTS_DAILY_SQL = "WITH" + SILVER_SQL + """,
daily AS (
  SELECT CAST(event_time AS DATE) AS date, product_id, ROUND(SUM(price), 2) AS revenue, COUNT(*) AS purchases
  FROM silver WHERE event_type = 'purchase' GROUP BY ALL
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date
             ORDER BY CASE WHEN isnan(revenue) THEN 0 ELSE 1 END, revenue DESC, product_id) AS rank
  FROM daily
)
SELECT date, CAST(rank AS INTEGER) AS rank, product_id, revenue, CAST(purchases AS BIGINT) AS purchases
FROM ranked WHERE rank <= 10"""

SESSION_DAYS_SQL = "WITH" + SILVER_SQL + """
SELECT CAST(event_time AS DATE) AS date, user_session,
       MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       (epoch(MAX(event_time)) - epoch(MIN(event_time))) / 60.0 AS minutes,
       COALESCE(ROUND(SUM(CASE WHEN event_type = 'purchase' THEN price END), 2), 0.0) AS revenue,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COUNT(*) AS BIGINT) AS events
FROM silver
GROUP BY ALL"""

SESSION_FIRST_DATES_SQL = "WITH" + SILVER_SQL + """
SELECT user_session, MIN(CAST(event_time AS DATE)) AS first_date,
       CAST(COUNT(DISTINCT CAST(event_time AS DATE)) AS BIGINT) AS days
FROM silver
GROUP BY ALL"""


def _engagement_sql(silver_sql: str, cart_type: str, checkout_type: str) -> str:
    return "WITH" + silver_sql + f""",
sd AS (
  SELECT CAST(event_time AS DATE) AS date, user_session,
         CAST(epoch(MAX(event_time)) - epoch(MIN(event_time)) AS BIGINT) AS seconds,
         COALESCE(SUM(CASE WHEN event_type = 'purchase' THEN price END), 0.0) AS revenue,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         COUNT(*) FILTER (WHERE event_type = '{cart_type}') AS score_carts,
         COUNT(*) FILTER (WHERE event_type = '{checkout_type}') AS score_checkouts
  FROM silver GROUP BY ALL
),
marked AS (
  SELECT *, date = MIN(date) OVER (PARTITION BY user_session) AS is_new FROM sd
),
totals AS (
  SELECT date, COUNT(*) AS n, SUM(seconds) AS total_seconds, SUM(views) AS total_views,
         ROUND(SUM(revenue), 2) AS total_rps,
         SUM(1 * views + 2 * score_carts + 3 * score_checkouts) AS event_points,
         COUNT(*) FILTER (WHERE views = 1) AS single_view_sessions,
         COUNT(*) FILTER (WHERE is_new) AS new_sessions,
         COUNT(*) FILTER (WHERE is_new AND views = 1) AS new_single_view_sessions
  FROM marked GROUP BY date
)
SELECT date, CAST(n AS BIGINT) AS total_sessions,
       (CAST(total_seconds AS DOUBLE) / 60.0) / n AS avg_session_duration,
       CAST(total_views AS DOUBLE) / n AS avg_views_per_session,
       CAST(single_view_sessions AS BIGINT) AS single_view_sessions,
       total_rps / n AS avg_revenue_per_session,
       (CAST(event_points AS DOUBLE) + 4.0 * CAST(total_seconds AS DOUBLE) / 60.0) / n AS avg_session_engagement_score,
       CAST(new_sessions AS BIGINT) AS new_sessions,
       CAST(new_single_view_sessions AS BIGINT) AS new_single_view_sessions,
       CAST(event_points AS DOUBLE) + 4.0 * CAST(total_seconds AS DOUBLE) / 60.0 AS total_engagement_score,
       CAST(total_views AS DOUBLE) AS total_vps,
       total_rps,
       CAST(total_seconds AS DOUBLE) / 60.0 AS total_sd
FROM totals"""


DAILY_ENGAGEMENT_SQL = _engagement_sql(SILVER_SQL, "add_to_cart", "checkout")
DAILY_ENGAGEMENT_FUNNEL_SQL = _engagement_sql(SILVER_SQL, "cart", "purchase")
EXPORT_DAILY_ENGAGEMENT_SQL = _engagement_sql(EXPORT_SILVER_SQL, "add_to_cart", "checkout")
EXPORT_SESSION_ENGAGEMENT_SQL = _engagement_sql(EXPORT_VISIT_SILVER_SQL, "cart", "purchase")

_INSTANTS_SQL = """,
purchases AS (SELECT * FROM silver WHERE event_type = 'purchase'),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY event_time) AS r,
         ROW_NUMBER() OVER (PARTITION BY user_id, event_time
                            ORDER BY product_id NULLS FIRST, category_L1 NULLS FIRST, brand NULLS FIRST) AS rn
  FROM purchases
),
firsts AS (
  SELECT user_id, event_time AS first_purchase_time,
         COUNT(*) OVER (PARTITION BY user_id) AS first_rows, rn,
         CAST(date_trunc('month', event_time) AS DATE) AS cohort_month,
         category_L1 AS cohort_category, brand AS cohort_brand
  FROM ranked WHERE r = 1
),
first_purchases AS (SELECT * EXCLUDE (rn) FROM firsts WHERE rn = 1)"""

FIRST_PURCHASES_SQL = "WITH" + SILVER_SQL + _INSTANTS_SQL + """
SELECT user_id, first_purchase_time, CAST(first_rows AS BIGINT) AS first_rows, cohort_month, cohort_category, cohort_brand
FROM first_purchases"""

MONTHLY_ACTIVITY_SQL = "WITH" + SILVER_SQL + """
SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS activity_month,
       CAST(COUNT(*) AS BIGINT) AS purchases, ROUND(SUM(price), 2) AS revenue
FROM silver WHERE event_type = 'purchase'
GROUP BY ALL"""

COHORT_SIZES_SQL = "WITH" + SILVER_SQL + _INSTANTS_SQL + """
SELECT cohort_month, cohort_category, cohort_brand, CAST(COUNT(*) AS BIGINT) AS cohort_size
FROM first_purchases GROUP BY ALL"""


def _cohort_sql(count_once: bool, keep_unknown: bool, silver_sql: str = SILVER_SQL) -> str:
    weight = "1" if count_once else "f.first_rows"
    keep = "" if keep_unknown else "WHERE cohort_category IS NOT NULL AND cohort_brand IS NOT NULL"
    return "WITH" + silver_sql + _INSTANTS_SQL + f""",
activity AS (
  SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS activity_month,
         COUNT(*) AS purchases, SUM(price) AS revenue
  FROM purchases GROUP BY ALL
),
labelled AS (
  SELECT f.cohort_month, f.cohort_category, f.cohort_brand, a.activity_month,
         {weight} AS weight, a.purchases, a.revenue
  FROM activity a JOIN first_purchases f USING (user_id)
),
kept AS (SELECT * FROM labelled {keep}),
summary AS (
  SELECT cohort_month, cohort_category, cohort_brand, activity_month,
         COUNT(*) AS retained_users,
         ROUND(SUM(weight * revenue), 2) AS total_revenue_from_cohort,
         SUM(weight * purchases) AS total_purchases_from_cohort
  FROM kept GROUP BY ALL
)
SELECT cohort_month, cohort_category, cohort_brand, activity_month,
       CAST(datediff('month', cohort_month, activity_month) AS BIGINT) AS month_number,
       CAST(retained_users AS BIGINT) AS retained_users,
       CAST(MAX(retained_users) OVER (PARTITION BY cohort_month, cohort_category, cohort_brand) AS BIGINT) AS cohort_size,
       total_revenue_from_cohort,
       CAST(total_purchases_from_cohort AS BIGINT) AS total_purchases_from_cohort
FROM summary"""


COHORT_RETENTION_SQL = _cohort_sql(count_once=False, keep_unknown=False)
COHORT_RETENTION_EXACT_SQL = _cohort_sql(count_once=True, keep_unknown=True)
COHORT_RETENTION_RATES_SQL = f"""
WITH retention AS ({COHORT_RETENTION_EXACT_SQL})
SELECT cohort_month, cohort_category, cohort_brand, month_number,
       retained_users / cohort_size AS retention_rate,
       total_revenue_from_cohort / cohort_size AS revenue_per_member
FROM retention"""

_PURCHASE_HISTORY_SELECT = """
SELECT CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
       event_time AS purchase_event_time, CAST(event_time AS DATE) AS purchase_date, price AS purchase_revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time, product_id, price) AS BIGINT) AS purchase_number
FROM silver WHERE event_type = 'purchase'"""


PURCHASE_HISTORY_SQL = "WITH" + SILVER_SQL + _PURCHASE_HISTORY_SELECT
EXPORT_PURCHASE_HISTORY_SQL = "WITH" + EXPORT_SILVER_SQL + _PURCHASE_HISTORY_SELECT
EXPORT_COHORT_RETENTION_SQL = _cohort_sql(count_once=False, keep_unknown=False, silver_sql=EXPORT_SILVER_SQL)

PRODUCT_FUNNEL_CONVERSION_SQL = "WITH" + SILVER_SQL + """,
counts AS (
  SELECT CAST(event_time AS DATE) AS date, product_id,
         CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
         CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
  FROM silver GROUP BY ALL
)
SELECT date, product_id, views, carts, purchases,
       CASE WHEN views > 0 THEN carts / views END AS view_to_cart,
       CASE WHEN carts > 0 THEN purchases / carts END AS cart_to_purchase,
       CASE WHEN views > 0 THEN purchases / views END AS view_to_purchase
FROM counts"""

SESSION_WINDOW_ENGAGEMENT_SQL = "WITH" + SILVER_SQL + """,
gaps AS (
  SELECT user_id, event_time, event_type,
         CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800
              THEN 1 ELSE 0 END AS starts
  FROM silver WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
),
sessions AS (
  SELECT user_id, sid, MIN(event_time) AS start, MAX(event_time) AS "end", COUNT(*) AS events,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM numbered GROUP BY user_id, sid
),
daily AS (
  SELECT CAST(start AS DATE) AS date, COUNT(*) AS n, SUM(epoch("end") - epoch(start)) AS seconds, SUM(events) AS events,
         COUNT(*) FILTER (WHERE purchases > 0) AS buying
  FROM sessions GROUP BY 1
)
SELECT date, CAST(n AS BIGINT) AS sessions, seconds / 60.0 / n AS avg_session_minutes, events / n AS avg_events_per_session,
       CAST(buying AS BIGINT) AS buying_sessions, buying / n AS buying_share
FROM daily"""

CART_ABANDONMENT_SQL = "WITH" + SILVER_SQL + """,
carts AS (SELECT user_id, product_id, event_time FROM silver WHERE event_type = 'cart'),
buys AS (SELECT user_id, product_id, event_time FROM silver WHERE event_type = 'purchase'),
flagged AS (
  SELECT c.event_time, c.product_id,
         NOT EXISTS (SELECT 1 FROM buys b
                     WHERE b.user_id = c.user_id AND b.product_id = c.product_id
                       AND b.event_time >= c.event_time AND b.event_time < c.event_time + INTERVAL 24 HOUR) AS abandoned
  FROM carts c
)
SELECT CAST(event_time AS DATE) AS date, product_id, CAST(COUNT(*) AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE abandoned) AS BIGINT) AS abandoned,
       COUNT(*) FILTER (WHERE abandoned) / COUNT(*) AS abandonment_rate
FROM flagged GROUP BY ALL"""

BRAND_SWITCHING_SQL = "WITH" + SILVER_SQL + """,
ordered AS (
  SELECT event_time, category_L1, brand,
         LAG(1) OVER w IS NOT NULL AS is_repeat,
         LAG(brand) OVER w AS previous_brand
  FROM silver WHERE event_type = 'purchase'
  WINDOW w AS (PARTITION BY user_id, category_L1 ORDER BY event_time, product_id NULLS FIRST, brand NULLS FIRST)
)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, category_L1,
       CAST(COUNT(*) FILTER (WHERE is_repeat) AS BIGINT) AS repeat_purchases,
       CAST(COUNT(*) FILTER (WHERE is_repeat AND brand IS DISTINCT FROM previous_brand) AS BIGINT) AS brand_switches,
       CASE WHEN COUNT(*) FILTER (WHERE is_repeat) > 0
            THEN COUNT(*) FILTER (WHERE is_repeat AND brand IS DISTINCT FROM previous_brand) / COUNT(*) FILTER (WHERE is_repeat) END AS switch_rate
FROM ordered GROUP BY ALL"""
