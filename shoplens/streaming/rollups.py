"""Streaming aggregates kept exact while events, late ones included, stream in.

Distinct counts (orders, users) are not additive and Structured Streaming
has no exact streaming ``count_distinct``, so the day-keyed rollups run
per micro-batch (``foreachBatch``): the batch's rows are stored in a table
partitioned by (day, batch) and the target's rows are recomputed for exactly
the days the batch touched, replacing those days' partitions. A late row
therefore updates its own day. Storage and recomputation are keyed by the
batch id, which Spark keeps stable when it re-runs an unfinished batch after
a restart, so a re-run replaces what the failed attempt wrote.

Repeated deliveries are dropped against the stored rows of the same days, so
no copy and no first delivery is ever too late, and the stream keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import utc_day
from shoplens.operators import engagement, performance
from shoplens.operators.clean import clean_events, to_bronze
from shoplens.plans.incremental import DAY_COLUMN, DELIVERY_COLUMN, SILVER_STORE_DDL, recompute_days, replace_partitions
from shoplens.plans.tables import conform, path_exists
from shoplens.schemas import (
    DAILY_ENGAGEMENT_DDL,
    PRODUCT_PERFORMANCE_DDL,
    SHOP_EVENT_COLUMNS,
    SHOP_EVENTS_DDL,
    SILVER_DDL,
    column_names,
    struct_of,
)
from shoplens.streaming.ingest import CATCH_UP

HOURLY_COUNTS_DDL = "hour timestamp, event_type string, events bigint, users bigint"
EVENT_STORE_DDL = SHOP_EVENTS_DDL + f", {DAY_COLUMN} date, {DELIVERY_COLUMN} string"

# Rows of one day that a task compares and writes at a time; larger days are dealt into slices.
ROWS_PER_SLICE = 500_000


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _recompute_per_batch(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    store: str,
    target: str,
    checkpoint: str,
    build: Callable[[DataFrame], DataFrame],
    store_ddl: str,
    trigger: dict | None,
) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        recompute_days(prepare(batch), _batch_name(batch_id), store, target, build, store_ddl)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def product_performance_stream(
    events: DataFrame, store: str, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the exact daily product funnel (true order counts, zero-filled) current.

    ``events`` is a stream of shop event rows; they are cleaned as silver is.
    """
    silver_names = column_names(SILVER_DDL)

    def build(stored: DataFrame) -> DataFrame:
        funnel = performance.product_performance(stored.select(*silver_names), exact_orders=True, zero_fill=True)
        return conform(funnel, PRODUCT_PERFORMANCE_DDL)

    return _recompute_per_batch(
        events, lambda batch: clean_events(to_bronze(batch)), store, target, checkpoint, build, SILVER_STORE_DDL, trigger
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC hour and event type (as given, NULL a group): rows and distinct users.

    Rows without an event time are skipped. Carries the hour's day as ``date``.
    """
    timed = events.filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    return counts.withColumn(DAY_COLUMN, utc_day("hour"))


def hourly_event_counts_stream(
    events: DataFrame, store: str, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps exact hourly counts of events by type current; no row is dropped as late."""
    event_names = list(SHOP_EVENT_COLUMNS)
    return _recompute_per_batch(
        events,
        lambda batch: batch.select(*event_names),
        store,
        target,
        checkpoint,
        lambda stored: hourly_event_counts(stored.select(*event_names)),
        EVENT_STORE_DDL,
        trigger,
    )


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(struct_of(HOURLY_COUNTS_DDL + f", {DAY_COLUMN} date")).parquet(target).select(
        *column_names(HOURLY_COUNTS_DDL)
    )


def unseen_rows(rows: DataFrame, earlier: DataFrame, slices: int = 1) -> DataFrame:
    """The distinct ``rows`` that aren't among ``earlier`` ones; both carry the same columns and their day.

    All rows move between tasks once: a task gets every row of a day, or of one of the ``slices`` that
    large days are dealt into. The result can be written by day as it lies, in few files.
    """
    cols = rows.columns
    both = rows.withColumn("is_stored", F.lit(False)).unionByName(earlier.withColumn("is_stored", F.lit(True)))
    dealt = both.withColumn("slice", F.pmod(F.hash(*cols), F.lit(slices))).repartition(DAY_COLUMN, "slice")
    distinct = dealt.groupBy("slice", *cols).agg(F.max("is_stored").alias("is_stored"))
    return distinct.filter(~F.col("is_stored")).select(*cols)


def dedup_stream(
    events: DataFrame,
    output: str,
    checkpoint: str,
    columns: Sequence[str] = SHOP_EVENT_COLUMNS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Writes each distinct event row once, however late it or its copies arrive.

    Rows are equal when all ``columns``, ``event_time`` among them, are equal (NULL equals NULL, NaN equals
    NaN). ``output`` is partitioned by (date, delivery). Each batch is compared with the stored
    rows of its own days only; rows without an event time count as one more day.
    """
    cols = list(columns)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, delivery = batch.sparkSession, _batch_name(batch_id)
        rows = batch.select(*cols).withColumn(DAY_COLUMN, utc_day("event_time"))
        # One row per calendar day.
        day_rows = dict(rows.groupBy(DAY_COLUMN).count().collect())
        earlier = rows.limit(0)
        if path_exists(spark, output):
            days = [day for day in day_rows if day]
            schema = rows.withColumn(DELIVERY_COLUMN, F.lit(delivery)).schema
            stored = spark.read.schema(schema).parquet(output).filter(F.col(DAY_COLUMN).isNull() | F.col(DAY_COLUMN).isin(days))
            earlier = stored.filter(F.col(DELIVERY_COLUMN) != delivery).select(*rows.columns)
        slices = -(-max(day_rows.values(), default=1) // ROWS_PER_SLICE)
        writer = unseen_rows(rows, earlier, slices).withColumn(DELIVERY_COLUMN, F.lit(delivery)).write
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN, DELIVERY_COLUMN).parquet(output)

    writer = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def daily_engagement_stream(
    events: DataFrame, store: str, target: str, checkpoint: str, trigger: dict | None = None, first_days: str | None = None
) -> StreamingQuery:
    """Keeps daily session engagement current (funnel score: carts and purchases).

    A session-day is new on the first day its session appears in all rows so
    far. Each batch appends (session, its first day in the batch) to a
    compact log beside the store (``first_days``, default ``<store>_first_days``),
    so a session's first day is the minimum over the log, read only for the
    sessions being recomputed -- never a scan of all events. A late row that
    moves a session's first day earlier also changes the new flags of the
    old first day, so that day is recomputed with the batch's days.
    """
    log = first_days or store.rstrip("/") + "_first_days"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivery = _batch_name(batch_id)
        silver = clean_events(to_bronze(batch))
        batch_first = silver.groupBy("user_session").agg(F.min(utc_day("event_time")).alias("first_date"))
        moved = _moved_first_days(spark, batch_first, log, delivery)
        replace_partitions(batch_first.withColumn(DELIVERY_COLUMN, F.lit(delivery)), log, (DELIVERY_COLUMN,))

        def build(stored: DataFrame) -> DataFrame:
            return conform(_engagement_for_days(spark, stored, log), DAILY_ENGAGEMENT_DDL)

        days = recompute_days(silver, delivery, store, target, build, SILVER_STORE_DDL)
        extra = sorted(set(moved) - set(days))
        if extra:
            stored = spark.read.schema(struct_of(SILVER_STORE_DDL)).parquet(store)
            replace_partitions(build(stored.filter(F.col(DAY_COLUMN).isin(*extra))), target, (DAY_COLUMN,))

    writer = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def read_day_partitioned(spark: SparkSession, target: str, ddl: str) -> DataFrame:
    """A target table kept by these streams, with its declared columns."""
    return spark.read.schema(struct_of(ddl)).parquet(target).select(*column_names(ddl))


FIRST_DAYS_DDL = f"user_session string, first_date date, {DELIVERY_COLUMN} string"


def _first_dates(spark: SparkSession, log: str, sessions: DataFrame | None = None, exclude: str | None = None) -> DataFrame:
    """Each session's first day over the log, for ``sessions`` only when given."""
    entries = spark.read.schema(struct_of(FIRST_DAYS_DDL)).parquet(log)
    if exclude is not None:
        entries = entries.filter(F.col(DELIVERY_COLUMN) != exclude)
    if sessions is not None:
        entries = entries.join(sessions.select("user_session").distinct(), "user_session", "left_semi")
    return entries.groupBy("user_session").agg(F.min("first_date").alias("first_date"))


def _moved_first_days(spark: SparkSession, batch_first: DataFrame, log: str, delivery: str) -> list:
    """Old first days of sessions whose first day this batch moves earlier."""
    if not path_exists(spark, log):
        return []
    before = _first_dates(spark, log, sessions=batch_first, exclude=delivery).withColumnRenamed("first_date", "old_first")
    earlier = batch_first.join(before, "user_session").filter(F.col("first_date") < F.col("old_first"))
    # At most one row per calendar day.
    return [r["old_first"] for r in earlier.select("old_first").distinct().collect()]


def _engagement_for_days(spark: SparkSession, stored_days: DataFrame, log: str) -> DataFrame:
    rows = stored_days.select(*column_names(SILVER_DDL))
    return engagement.daily_engagement_with_first_dates(
        rows, _first_dates(spark, log, sessions=rows), cart_type="cart", checkout_type="purchase"
    )
