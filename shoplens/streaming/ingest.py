"""Structured Streaming ingest: files and export shards as they land.

Both streams read a landing folder with Spark's file source and write bronze
with the Parquet file sink. The source records which files each micro-batch
took and the sink commits each batch's files in its own log, both under the
checkpoint folder, so a stopped stream restarted on the same checkpoint
neither skips nor repeats a landed file, whichever moment it stopped at.
Readers of the sink's folder see committed batches only.

The default trigger processes everything landed so far and stops (a
scheduled job); pass ``trigger={"processingTime": "1 minute"}`` to keep the
stream running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.clean import keep_event_types
from shoplens.plans.loads import FILE_COLUMN
from shoplens.schemas import BRONZE_COLUMNS, BRONZE_DDL, EXPORT_DDL, SHOP_EVENTS_DDL, struct_of
from shoplens.sources.csv_files import CSV_TEXT_DDL, typed_events
from shoplens.sources.export import export_to_bronze, select_shards

CATCH_UP = {"availableNow": True}


def landed_files(spark: SparkSession, landing: str, ddl: str = SHOP_EVENTS_DDL, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing in ``landing`` (declared schema, no inference)."""
    reader = spark.readStream.format(fmt).schema(struct_of(ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def landed_csv_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed event rows from CSV files (gzip or plain) landing in ``landing``.

    Each file's header line is skipped, fields bind by position and are typed
    as the batch CSV reader types them, and ``source_file`` is the file's name.
    """
    reader = spark.readStream.schema(struct_of(CSV_TEXT_DDL)).option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = reader.csv(landing)
    named = text.select("*", F.col("_metadata.file_name").alias(FILE_COLUMN))
    return typed_events(named, keep=(FILE_COLUMN,))


def write_files(stream: DataFrame, output: str, checkpoint: str, partition_by: tuple[str, ...] = (), trigger: dict | None = None) -> StreamingQuery:
    """Starts an exactly-once Parquet file sink for an append-only stream."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or CATCH_UP)).start(output)


def file_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Streams landed monthly event files into bronze, partitioned by delivering file.

    ``fmt="csv"`` reads the delivered (gzip) CSV files themselves; the default
    reads typed Parquet files that carry ``source_file``. Applies the shop's
    event-type allow-list; each landed file's allowed rows reach bronze
    exactly once.
    """
    if fmt == "csv":
        landed = landed_csv_files(spark, landing, max_files_per_trigger)
    else:
        landed = landed_files(spark, landing, SHOP_EVENTS_DDL, fmt, max_files_per_trigger)
    rows = keep_event_types(landed)
    return write_files(rows.select(*BRONZE_COLUMNS, FILE_COLUMN), bronze, checkpoint, (FILE_COLUMN,), trigger)


def export_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    first: str = "20231101",
    last: str = "20240131",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams landed export shards (``first`` to ``last``) flattened into bronze."""
    shards = select_shards(landed_files(spark, landing, EXPORT_DDL, max_files_per_trigger=max_files_per_trigger), first, last)
    return write_files(export_to_bronze(shards), bronze, checkpoint, trigger=trigger)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The committed bronze rows written by a stream (nine bronze columns)."""
    return spark.read.schema(struct_of(BRONZE_DDL)).parquet(bronze).select(*BRONZE_COLUMNS)


def run(query: StreamingQuery) -> None:
    """Waits for a catch-up stream to finish; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from Exception(str(query.exception()))
