"""Declared schemas of every stored table, and the event vocabularies."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The four event types the shop's flat CSV files carry; anything else is dropped at load.
SHOP_EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# Export event names and the shop event type each one becomes; every other name is 'other'.
EXPORT_EVENT_TYPES = {
    "purchase": ("purchase",),
    "cart": ("add_to_cart", "remove_from_cart", "begin_checkout", "add_shipping_info", "add_payment_info"),
    "view": (
        "view_item", "view_item_list", "view_promotion", "select_item", "select_promotion", "page_view",
        "view_search_results", "click", "scroll", "user_engagement", "session_start", "first_visit",
    ),
}
OTHER_EVENT_TYPE = "other"

# Columns silver requires to be present.
REQUIRED_COLUMNS = ("event_time", "event_type", "product_id", "price", "user_id", "user_session")

BRONZE_DDL = (
    "event_time timestamp, event_type string, product_id string, category_id string, category_code string, "
    "brand string, price double, user_id string, user_session string"
)
BRONZE_COLUMNS = tuple(part.split()[0] for part in BRONZE_DDL.split(", "))

# Typed rows of the delivered monthly files: bronze's columns plus the delivering file.
SHOP_EVENTS_DDL = BRONZE_DDL + ", source_file string"
SHOP_EVENT_COLUMNS = (*BRONZE_COLUMNS, "source_file")

# The nested export, one row per event; event_date names the day's shard.
EXPORT_DDL = (
    "event_date string, event_timestamp bigint, event_name string, stream_id string, user_pseudo_id string, "
    "event_params array<struct<key: string, int_value: bigint, string_value: string>>, "
    "items array<struct<item_id: string, item_category: string, item_brand: string, price: double, quantity: bigint>>"
)

SILVER_DDL = (
    "event_time timestamp, event_type string, product_id string, category_id string, brand string, "
    "price double, user_id string, user_session string, category_L1 string, category_L2 string, category_L3 string"
)

PRODUCT_PERFORMANCE_DDL = (
    "date date, brand string, category string, product_id string, views bigint, add_to_cart bigint, "
    "checkouts bigint, revenue double, orders bigint"
)

DAILY_ENGAGEMENT_DDL = (
    "date date, total_sessions bigint, avg_session_duration double, avg_views_per_session double, "
    "single_view_sessions bigint, avg_revenue_per_session double, avg_session_engagement_score double, "
    "new_sessions bigint, new_single_view_sessions bigint, total_engagement_score double, total_vps double, "
    "total_rps double, total_sd double"
)

COHORT_RETENTION_DDL = (
    "cohort_month date, cohort_category string, cohort_brand string, activity_month date, month_number bigint, "
    "retained_users bigint, cohort_size bigint, total_revenue_from_cohort double, total_purchases_from_cohort bigint"
)

PURCHASE_HISTORY_DDL = (
    "user_id bigint, purchase_event_time timestamp, purchase_date date, purchase_revenue double, "
    "purchase_number bigint"
)

BASKET_PAIR_COUNTS_DDL = (
    "analysis_date date, item_type string, item_a_value string, item_b_value string, count_a_and_b bigint, "
    "count_a bigint, count_b bigint"
)

# Keys each gold table is stored co-located by, so filtered reads skip files.
CLUSTER_KEYS = {
    "silver": ("event_time", "event_type", "category_L1", "brand"),
    "product_performance": ("date", "brand", "category", "product_id"),
    "daily_engagement": ("date",),
    "cohort_retention": ("cohort_month", "cohort_category", "cohort_brand", "activity_month"),
    "purchase_history": ("purchase_date", "purchase_event_time"),
    "basket_pair_counts": ("analysis_date", "item_type", "item_a_value", "item_b_value"),
}


def struct_of(ddl: str) -> StructType:
    """A ``StructType`` from a DDL column list."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list (no nested types)."""
    return [part.split()[0] for part in ddl.split(", ")]
