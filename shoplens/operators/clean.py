"""Bronze -> silver: the event-type allow-list, completeness filter and category split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import category_depth, category_level
from shoplens.schemas import BRONZE_COLUMNS, REQUIRED_COLUMNS, SHOP_EVENT_TYPES, column_names, SILVER_DDL

SILVER_COLUMNS = column_names(SILVER_DDL)


def keep_event_types(events: DataFrame, allowed: Sequence[str] = SHOP_EVENT_TYPES) -> DataFrame:
    """Rows whose event_type is exactly one of ``allowed`` (case and blanks matter; NULL dropped)."""
    return events.filter(F.col("event_type").isin(*allowed))


def to_bronze(events: DataFrame, allowed: Sequence[str] = SHOP_EVENT_TYPES) -> DataFrame:
    """The nine bronze columns of the allowed rows, values unchanged."""
    return keep_event_types(events, allowed).select(*BRONZE_COLUMNS)


def drop_incomplete(events: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows with every required column non-NULL. NaN, zero, negative and empty values stay."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return events.filter(cond)


def split_category(events: DataFrame, depth: int = 3, column: str = "category_code", prefix: str = "category_L") -> DataFrame:
    """Replaces a dotted category path with its first ``depth`` levels."""
    levels = {f"{prefix}{i}": category_level(column, i) for i in range(1, depth + 1)}
    return events.withColumns(levels).drop(column)


def clean_events(bronze: DataFrame) -> DataFrame:
    """Silver: complete bronze rows with typed columns and three category levels."""
    return split_category(drop_incomplete(bronze)).select(
        F.col("event_time").cast("timestamp"),
        F.col("event_type").cast("string"),
        F.col("product_id").cast("string"),
        F.col("category_id").cast("string"),
        F.col("brand").cast("string"),
        F.col("price").cast("double"),
        F.col("user_id").cast("string"),
        F.col("user_session").cast("string"),
        "category_L1",
        "category_L2",
        "category_L3",
    )


def enforce_not_null(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fails the job that writes ``df`` if a listed column holds a NULL."""
    return df.withColumns(
        {
            name: F.when(F.col(name).isNull(), F.raise_error(F.lit(f"NULL in required column {name}"))).otherwise(F.col(name))
            for name in columns
        }
    )


def required_columns_check(bronze: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: NULL row count and whether the column passes."""
    counts = bronze.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in required])
    return counts.unpivot([], list(required), "column_name", "null_rows").select(
        "column_name", "null_rows", (F.col("null_rows") == 0).alias("passed")
    )


def category_levels(events: DataFrame, depth: int = 3) -> DataFrame:
    """One row per distinct non-NULL category path with its levels and depth."""
    paths = events.select("category_code").filter(F.col("category_code").isNotNull()).distinct()
    return paths.select(
        "category_code",
        *[category_level("category_code", i).alias(f"category_L{i}") for i in range(1, depth + 1)],
        category_depth("category_code").alias("depth"),
    )


def silver_rejects(bronze: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Bronze rows silver drops, with ``missing_column``: the first required column that is NULL."""
    reason = None
    for name in required:
        cond = F.col(name).isNull()
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return bronze.withColumn("missing_column", reason).filter(F.col("missing_column").isNotNull())
