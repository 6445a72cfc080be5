"""Column expressions shared by the operators. All are built-in Spark functions."""

from shoplens.functions.columns import (
    category_depth,
    category_level,
    csv_field_count,
    export_event_type,
    export_user_id,
    is_plain_number,
    plain_number,
    month_start,
    money_sum,
    parse_event_time,
    period_start,
    seconds_between,
    strict_bigint,
    utc_day,
    week_start,
)

__all__ = [
    "category_depth",
    "category_level",
    "csv_field_count",
    "export_event_type",
    "export_user_id",
    "is_plain_number",
    "plain_number",
    "month_start",
    "money_sum",
    "parse_event_time",
    "period_start",
    "seconds_between",
    "strict_bigint",
    "utc_day",
    "week_start",
]
