"""Stored layer tables: Parquet folders under a warehouse root.

A table lives at ``<root>/<layer>/<name>``. Writes cast to the table's declared
types by position, validate before they replace anything, and lay rows out
co-located by the table's keys so filtered reads can skip files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.clean import enforce_not_null
from shoplens.schemas import column_names, struct_of
from shoplens.session import range_partitioned


def table_location(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def ensure_namespace(spark: SparkSession, root: str, layer: str) -> str:
    """Creates a layer's folder if it is absent."""
    location = f"{root.rstrip('/')}/{layer}"
    hpath, fs = _fs_path(spark, location)
    fs.mkdirs(hpath)
    return location


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Binds columns by position and casts them to the declared types."""
    names = column_names(ddl)
    schema = struct_of(ddl)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.select(*[F.col(src).cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)])


def ensure_table(spark: SparkSession, location: str, ddl: str) -> None:
    """Creates an empty typed table if none exists at ``location``."""
    if not path_exists(spark, location):
        reset_table(spark, location, ddl)


def reset_table(spark: SparkSession, location: str, ddl: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces the table with an empty one of the declared types."""
    writer = spark.createDataFrame([], struct_of(ddl)).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def append_table(df: DataFrame, location: str, ddl: str) -> None:
    """Appends rows, bound by position to the declared columns."""
    conform(df, ddl).write.mode("append").parquet(location)


def write_clustered(df: DataFrame, location: str, keys: Sequence[str], mode: str = "overwrite", partitions: int | None = None) -> None:
    """Writes rows range-partitioned and sorted by ``keys``.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let filtered reads skip files. The number of files follows
    the data's estimated size (about 256 MB each) unless ``partitions`` is given.
    """
    cols = [F.col(k) for k in keys]
    laid_out = range_partitioned(df, cols, partitions).sortWithinPartitions(*cols)
    laid_out.write.mode(mode).parquet(location)


def overwrite_table(
    df: DataFrame,
    location: str,
    ddl: str,
    cluster_keys: Sequence[str] = (),
    required: Sequence[str] = (),
    reads: Sequence[str] = (),
) -> None:
    """Replaces a table with ``df`` cast to the declared types.

    The rows go to a staging folder beside the table first, where a NULL in a
    required column fails the write, and their files move into the table's place
    once all are there. A run that fails before that leaves the old table as it
    was. A table that the same plan reads is never overwritten.
    """
    if location.rstrip("/") in {r.rstrip("/") for r in reads}:
        raise ValueError(f"refusing to overwrite {location}: the same job reads it")
    spark = df.sparkSession
    typed = enforce_not_null(conform(df, ddl), required)
    staging = f"{location.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    staged, fs = _fs_path(spark, staging)
    try:
        if cluster_keys:
            write_clustered(typed, staging, cluster_keys)
        else:
            typed.write.parquet(staging)
        reset_table(spark, location, ddl)
        target, _ = _fs_path(spark, location)
        for status in fs.listStatus(staged):
            file = status.getPath()
            if file.getName().startswith("part-") and not fs.rename(file, target):
                raise OSError(f"could not move {file} to {location}")
    finally:
        fs.delete(staged, True)


def read_typed(spark: SparkSession, location: str, ddl: str) -> DataFrame:
    """Reads a stored table with its declared schema."""
    return spark.read.schema(struct_of(ddl)).parquet(location)
