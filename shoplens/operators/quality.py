"""Data-quality reports over raw events, per delivered file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import SHOP_EVENT_TYPES

# The month a monthly file covers is in its name: 'events-YYYY-MM-...'.
FILE_MONTH_PATTERN = r"events-(\d{4}-\d{2})-"


def file_month_start(source_file: str = "source_file") -> F.Column:
    """First instant (UTC) of the month named in a monthly file's name; NULL if it names none."""
    month = F.regexp_extract(F.col(source_file), FILE_MONTH_PATTERN, 1)
    return F.try_to_timestamp(F.concat(month, F.lit("-01 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows delivered in a later monthly file than the month they happened in.

    One row per (source_file, event_month) with a late row: how many, and the
    earliest and latest of their event times.
    """
    late = events.filter(F.col("event_time").isNotNull() & (F.col("event_time") < file_month_start()))
    return late.groupBy("source_file", F.trunc(F.to_date("event_time"), "month").alias("event_month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Row values that occur more than once, compared on every column, with their copy count.

    Rows are counted by a hash first, so no task holds whole rows except the few whose hash occurs again;
    those are compared column by column (NULL equals NULL, NaN equals NaN).
    """
    columns = [F.col(f"`{c}`") for c in events.columns]
    hashed = events.withColumn("_hash", F.xxhash64(*columns))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select("_hash")
    return (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def quality_report(events: DataFrame, allowed: Sequence[str] = SHOP_EVENT_TYPES) -> DataFrame:
    """One row per source file: NULL counts, repeated rows, unknown event types and bad prices.

    repeated_rows is the file's row count minus its distinct rows: what the
    repeated row values have beyond their first copy.
    """
    et, price = F.col("event_type"), F.col("price")
    counts = events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("event_time", "event_type", "product_id", "price", "user_id", "user_session")],
        F.count_if(et.isNotNull() & ~et.isin(*allowed)).alias("unknown_types"),
        F.count_if(price.isNotNull() & (F.isnan(price) | (price <= 0))).alias("bad_prices"),
    )
    repeated = duplicate_events(events).groupBy(F.col("source_file").alias("_file")).agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    joined = counts.join(repeated, F.col("source_file").eqNullSafe(F.col("_file")), "left")
    return joined.select(
        "source_file", "total_rows", "null_event_time", "null_event_type", "null_product_id", "null_price", "null_user_id",
        "null_user_session", F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"), "unknown_types", "bad_prices",
    )
