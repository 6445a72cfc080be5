"""The models trained so far, and which of them is live.

Every trained model is an entry that is never changed. The live model is the latest entry that was promoted, so promotion is one
append, and a rejected candidate is kept without any effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.tables import path_exists
from shoplens.session import checkpoint_root

REGISTRY_DDL = "data string, version string, location string, promoted boolean, fitted_at timestamp"


def _location(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/models-trained"


def add_model(spark: SparkSession, data: str, version: str, location: str, promoted: bool) -> None:
    """Lists the model stored at ``location``, trained on the tables in ``data``; a promoted one is live from then on."""
    entry = spark.createDataFrame([(data, version, location, promoted)], "data string, version string, location string, promoted boolean")
    entry.withColumn("fitted_at", F.current_timestamp()).write.mode("append").parquet(_location(spark))


def trained_models(spark: SparkSession) -> DataFrame:
    if not path_exists(spark, _location(spark)):
        return spark.createDataFrame([], REGISTRY_DDL)
    return spark.read.schema(REGISTRY_DDL).parquet(_location(spark))


def live_model(spark: SparkSession, data: str) -> tuple[str, str] | None:
    """Version and location of the live model for the tables in ``data``, if there is one."""
    promoted = trained_models(spark).filter((F.col("data") == data) & F.col("promoted"))
    latest = promoted.agg(F.max(F.struct("fitted_at", "version", "location"))).first()[0]
    return (latest["version"], latest["location"]) if latest else None
