"""Reading stored tables.

Tables are Parquet folders or files named ``<root>/<name>.parquet``. Event times
written without a zone are UTC wall-clock times; they are read as instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Reads zone-less timestamp columns as UTC instants (the session zone is UTC)."""
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scans one stored table; column pruning and filters reach the scan."""
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return as_instants(spark.read.format(fmt).load(path))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a frame to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a person to look at."""
    return df.limit(n)
