"""Approximate summaries of silver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.inputs import silver
from shoplens.operators import approx


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and sessions per day and event type."""
    return approx.approx_daily_users(silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate purchase price quartiles and 95th percentile per top-level category."""
    return approx.approx_price_quantiles(silver(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than a thousandth of all views, found with bounded memory."""
    return approx.approx_top_products(silver(spark, data_dir))
