"""Layer tables as named catalog tables that other jobs and dashboards query by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.clean import clean_events, enforce_not_null, to_bronze
from shoplens.plans.layers import GOLD_TABLES
from shoplens.plans.tables import conform
from shoplens.schemas import BRONZE_DDL, CLUSTER_KEYS, REQUIRED_COLUMNS, SILVER_DDL
from shoplens.session import new_workspace, range_partitioned

BRONZE, SILVER = "bronze.events", "silver.events"
TABLES = (BRONZE, SILVER, *(f"gold.{name}" for name in GOLD_TABLES))


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Creates the schema if it is absent.

    A catalog that only lives as long as the session forgets its tables but not their files, so there
    the schema gets a folder of its own.
    """
    if not spark.catalog.databaseExists(schema):
        lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
        spark.sql(f"CREATE SCHEMA `{schema}`" + ("" if lasting else f" LOCATION '{new_workspace(spark, f'catalog-{schema}')}'"))


def replace_table(df: DataFrame, name: str, ddl: str, cluster_keys: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """Replaces the catalog table ``name`` (schema.table) with ``df`` cast to the declared types, and returns it.

    The rows are written as a table of another name first. Only when that is complete do the names change and is the old table
    dropped, so a failed write leaves it as it was. ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    ensure_schema(spark, name.split(".")[0])
    typed = enforce_not_null(conform(df, ddl), required)
    if cluster_keys:
        typed = range_partitioned(typed, [F.col(k) for k in cluster_keys]).sortWithinPartitions(*cluster_keys)
    run = uuid.uuid4().hex[:12]
    new, old = f"{name}_new_{run}", f"{name}_old_{run}"
    try:
        typed.write.format("parquet").saveAsTable(new)
        replaced = spark.catalog.tableExists(name)
        if replaced:
            spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        try:
            spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        except Exception:
            if replaced:
                spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
            raise
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    if replaced:
        spark.sql(f"DROP TABLE {old}")
    return spark.table(name)


def publish_bronze(events: DataFrame) -> DataFrame:
    return replace_table(to_bronze(events), BRONZE, BRONZE_DDL)


def publish_silver(spark: SparkSession) -> DataFrame:
    """Cleans the bronze table into the silver one."""
    return replace_table(clean_events(spark.table(BRONZE)), SILVER, SILVER_DDL, CLUSTER_KEYS["silver"], REQUIRED_COLUMNS)


def publish_gold(spark: SparkSession, name: str) -> DataFrame:
    """Computes one gold table from the silver table; each can run alone."""
    build, ddl = GOLD_TABLES[name]
    return replace_table(build(spark.table(SILVER)), f"gold.{name}", ddl, CLUSTER_KEYS[name])


def describe_tables(spark: SparkSession, names: Sequence[str] = TABLES) -> DataFrame:
    """One row per column of each table, as the catalog has it, with the table's row count."""
    rows = []
    for name in names:
        schema, table = name.split(".")
        count = spark.table(name).count()
        rows += [(schema, table, k, column.name, column.dataType, count) for k, column in enumerate(spark.catalog.listColumns(name), 1)]
    return spark.createDataFrame(rows, "schema_name string, table_name string, position int, column_name string, column_type string, row_count bigint")
