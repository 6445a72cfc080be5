"""The layer tables every job starts from, derived from the stored inputs.

``shop_events`` holds the typed rows of the monthly event files with the file
name; bronze is its allowed rows and silver the cleaned bronze. The same
steps over ``export_events`` give the export's bronze and silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.clean import clean_events, to_bronze
from shoplens.session import use_utc
from shoplens.sources.export import export_to_bronze, select_shards, session_parameter
from shoplens.sources.tables import read_table

EXPORT_FIRST_DAY = "20231101"
EXPORT_LAST_DAY = "20240131"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "shop_events")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(shop_events(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(bronze(spark, data_dir))


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "export_events")


def export_bronze(spark: SparkSession, data_dir: str, first: str = EXPORT_FIRST_DAY, last: str = EXPORT_LAST_DAY) -> DataFrame:
    return export_to_bronze(select_shards(export_events(spark, data_dir), first, last))


def export_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(export_bronze(spark, data_dir))


def export_visit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver whose session is the per-visit ``ga_session_id`` event parameter."""
    shards = select_shards(export_events(spark, data_dir), EXPORT_FIRST_DAY, EXPORT_LAST_DAY)
    return clean_events(export_to_bronze(shards, session=session_parameter("ga_session_id")))


# Equivalent SQL pieces: bronze and silver over the shop_events view.
BRONZE_SQL = """
bronze AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM shop_events
  WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
)"""

SILVER_SQL = (
    BRONZE_SQL
    + """,
silver AS (
  SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
         string_split(category_code, '.')[1] AS category_L1,
         string_split(category_code, '.')[2] AS category_L2,
         string_split(category_code, '.')[3] AS category_L3
  FROM bronze
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
)"""
)

# Export bronze and silver over the export_events view, default shard range.
EXPORT_SILVER_SQL = """
flat AS (
  SELECT e.event_timestamp, e.event_name, e.stream_id, e.user_pseudo_id, u.item
  FROM export_events e
  LEFT JOIN LATERAL (SELECT unnest(e.items) AS item) u ON TRUE
  WHERE e.event_date BETWEEN '20231101' AND '20240131'
),
bronze AS (
  SELECT date_trunc('second', make_timestamp(event_timestamp)) AS event_time,
         CASE WHEN event_name = 'purchase' THEN 'purchase'
              WHEN event_name IN ('add_to_cart', 'remove_from_cart', 'begin_checkout', 'add_shipping_info', 'add_payment_info') THEN 'cart'
              WHEN event_name IN ('view_item', 'view_item_list', 'view_promotion', 'select_item', 'select_promotion', 'page_view',
                                  'view_search_results', 'click', 'scroll', 'user_engagement', 'session_start', 'first_visit') THEN 'view'
              ELSE 'other' END AS event_type,
         item.item_id AS product_id, CAST(NULL AS VARCHAR) AS category_id, item.item_category AS category_code,
         item.item_brand AS brand, item.price AS price,
         CASE WHEN regexp_full_match(split_part(user_pseudo_id, '.', 1), '[+-]?[0-9]+')
              THEN CAST(TRY_CAST(split_part(user_pseudo_id, '.', 1) AS INTEGER) AS VARCHAR) END AS user_id,
         stream_id AS user_session
  FROM flat
),
silver AS (
  SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
         string_split(category_code, '.')[1] AS category_L1,
         string_split(category_code, '.')[2] AS category_L2,
         string_split(category_code, '.')[3] AS category_L3
  FROM bronze
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
)"""

# Export silver with the per-visit session parameter as the session.
EXPORT_VISIT_SILVER_SQL = EXPORT_SILVER_SQL.replace(
    "SELECT e.event_timestamp, e.event_name, e.stream_id, e.user_pseudo_id, u.item",
    "SELECT e.event_timestamp, e.event_name, "
    "CAST(list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].int_value AS VARCHAR) AS stream_id, "
    "e.user_pseudo_id, u.item",
)
