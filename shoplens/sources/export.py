"""Nested web-analytics export: one shard per day, one row per event with an
array of item structs.

The export lands either as a table with an ``event_date`` shard column or as
one folder per day named ``events_YYYYMMDD``. Flattening makes one bronze row
per item, relabels event names to shop event types and derives the shop user
id from the device id.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import export_event_type, export_user_id
from shoplens.schemas import BRONZE_COLUMNS, OTHER_EVENT_TYPE

# The export fields the flattening reads; reading only these lets the scan
# prune the unused nested columns.
EXPORT_READ_COLUMNS = ("event_date", "event_timestamp", "event_name", "stream_id", "user_pseudo_id", "items")
ITEM_FIELDS = ("item_id", "item_category", "item_brand", "price", "quantity")


def _as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.date):
        return day
    text = day.replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def shard_days(first: str | dt.date, last: str | dt.date) -> list[str]:
    """Shard names ``YYYYMMDD`` for every day from ``first`` to ``last`` inclusive."""
    start, end = _as_date(first), _as_date(last)
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def read_daily_shards(
    spark: SparkSession,
    root: str,
    first: str | dt.date,
    last: str | dt.date,
    fmt: str = "parquet",
    prefix: str = "events_",
    on_missing: str = "skip",
) -> tuple[DataFrame, list[str]]:
    """Scans the per-day shard folders ``<root>/<prefix>YYYYMMDD`` in a range.

    With ``on_missing="skip"`` shards that do not exist are skipped and
    returned as the second element so the caller can report them; with
    ``"fail"`` any missing shard raises ``FileNotFoundError`` naming them.
    All existing shards are read in one scan.
    ``event_date`` is the shard's day, taken from its folder name (a late
    event keeps the day of the shard that delivered it); with a partition
    style prefix such as ``event_date=`` it is the partition column.
    Raises ``FileNotFoundError`` when no shard in the range exists.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = root.rstrip("/")
    present, missing = [], []
    for day in shard_days(first, last):
        path = f"{base}/{prefix}{day}"
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        (present if hpath.getFileSystem(conf).exists(hpath) else missing).append((day, path))
    if on_missing not in ("skip", "fail"):
        raise ValueError("on_missing must be 'skip' or 'fail'")
    if missing and on_missing == "fail":
        raise FileNotFoundError(f"missing export shards under {root}: {', '.join(day for day, _ in missing)}")
    if not present:
        raise FileNotFoundError(f"no export shard between {first} and {last} under {root}")
    reader = spark.read.format(fmt)
    if prefix.endswith("="):
        reader = reader.option("basePath", base)
    df = reader.load([path for _, path in present])
    if "event_date" not in df.columns:
        folder_day = F.regexp_extract(F.col("_metadata.file_path"), re.escape(prefix) + r"(\d{8})", 1)
        df = df.select("*", folder_day.alias("event_date"))
    else:
        df = df.withColumn("event_date", F.col("event_date").cast("string"))
    return df, [day for day, _ in missing]


def select_shards(export: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows of the shards from ``first`` to ``last`` (by shard column, pushed to the scan)."""
    lo, hi = _as_date(first).strftime("%Y%m%d"), _as_date(last).strftime("%Y%m%d")
    return export.filter(F.col("event_date").between(lo, hi))


def shard_scan(export: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """One row per calendar day in the range: its shard name, row count and presence."""
    start, end = _as_date(first), _as_date(last)
    days = export.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day")
    ).withColumn("shard", F.date_format("day", "yyyyMMdd"))
    counts = select_shards(export, start, end).groupBy(F.col("event_date").alias("shard")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        days.join(counts, "shard", "left")
        .select("day", "shard", F.coalesce("rows", F.lit(0)).alias("rows"))
        .select("day", "shard", (F.col("rows") > 0).alias("present"), "rows")
    )


def flatten_items(export: DataFrame) -> DataFrame:
    """One row per item of each event; an event without items keeps one row.

    ``item_index`` is the 1-based position in the array and NULL for an event
    whose items are NULL or empty. Repeated events and items stay.
    """
    exploded = export.select(
        *[c for c in export.columns if c != "items"],
        F.posexplode_outer("items").alias("pos", "item"),
    )
    return exploded.select(
        *[c for c in exploded.columns if c not in ("pos", "item")],
        (F.col("pos") + 1).cast("int").alias("item_index"),
        *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS],
    )


def normalize_event_types(
    export: DataFrame,
    name_col: str = "event_name",
    mapping: Mapping[str, Sequence[str]] | None = None,
    default: str = OTHER_EVENT_TYPE,
) -> DataFrame:
    """Adds ``event_type``: the shop event type of each export event name."""
    return export.withColumn("event_type", export_event_type(F.col(name_col), mapping, default))


def event_type_counts(export: DataFrame) -> DataFrame:
    """One row per distinct event name (NULL included) with its type and event count."""
    return normalize_event_types(
        export.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    ).select("event_name", "event_type", "events")


def user_id_map(export: DataFrame) -> DataFrame:
    """One row per distinct non-NULL device id with its shop user id and event count."""
    return (
        export.filter(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("user_pseudo_id", export_user_id("user_pseudo_id").alias("user_id"), "events")
    )


def export_to_bronze(
    export: DataFrame,
    user_id: Column | None = None,
    session: Column | None = None,
    mapping: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Flattens export events into bronze rows.

    event_time is the microsecond timestamp with the fraction of a second
    dropped; category_id is not exported. By default the user id is the
    device id's leading number when it fits a 32-bit integer and the session
    is the data stream id; ``user_id`` and ``session`` replace them with any
    column expressions over the export's event columns (for example the
    ``ga_session_id`` event parameter), and ``mapping`` replaces the event
    name mapping.
    """
    keep = [c for c in EXPORT_READ_COLUMNS if c in export.columns]
    if user_id is not None or session is not None:
        keep = list(export.columns)
    flat = flatten_items(export.select(*keep))
    return flat.select(
        F.date_trunc("second", F.timestamp_micros("event_timestamp")).alias("event_time"),
        export_event_type(F.col("event_name"), mapping).alias("event_type"),
        F.col("item_id").alias("product_id"),
        F.lit(None).cast("string").alias("category_id"),
        F.col("item_category").alias("category_code"),
        F.col("item_brand").alias("brand"),
        F.col("price").cast("double").alias("price"),
        (export_user_id("user_pseudo_id") if user_id is None else user_id).alias("user_id"),
        (F.col("stream_id") if session is None else session).alias("user_session"),
    ).select(*BRONZE_COLUMNS)


def session_parameter(key: str = "ga_session_id") -> Column:
    """The integer event parameter ``key`` as text, e.g. a per-visit session id."""
    found = F.filter(F.col("event_params"), lambda p: p["key"] == F.lit(key))
    return F.get(found, 0)["int_value"].cast("string")


def ingest_export(export: DataFrame, first: str | dt.date = "20231101", last: str | dt.date = "20240131") -> tuple[DataFrame, DataFrame]:
    """Bronze rows from the export shards in a range, plus the shard report.

    Returns ``(bronze, shards)`` where ``shards`` lists every day in the range
    with its row count. Raises ``ValueError`` when no shard in the range has
    rows, since an empty load would silently empty bronze.
    """
    shards = shard_scan(export, first, last)
    if shards.filter("present").isEmpty():
        raise ValueError(f"no export shard between {first} and {last} has rows")
    return export_to_bronze(select_shards(export, first, last)), shards


def missing_shards(shards: DataFrame) -> DataFrame:
    """Shard days of a scan report that had no rows."""
    return shards.filter(~F.col("present")).select("day", "shard")
