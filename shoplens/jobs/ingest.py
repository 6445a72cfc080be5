"""Ingest, cleaning and data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.inputs import BRONZE_SQL, SILVER_SQL, bronze, export_events, shop_events, silver, table
from shoplens.jobs.stored import warehouse
from shoplens.operators import clean, quality
from shoplens.plans import loads
from shoplens.plans.tables import append_table, overwrite_table, read_typed, reset_table, table_location
from shoplens.schemas import BRONZE_DDL, CLUSTER_KEYS, REQUIRED_COLUMNS, SILVER_DDL
from shoplens.session import new_workspace
from shoplens.sources import csv_files, export

SHARD_SCAN_FIRST = "2023-10-25"
SHARD_SCAN_LAST = "2024-02-05"


def event_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows whose type is one of the four shop event types, all columns kept."""
    return clean.keep_event_types(shop_events(spark, data_dir))


def monthly_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resets bronze, loads every monthly file's allowed rows once and returns bronze."""
    root = new_workspace(spark, "monthly-file-load")
    return loads.load_monthly_files(shop_events(spark, data_dir), table_location(root, "bronze", "events"))


def restartable_file_load(spark: SparkSession, data_dir: str, files_before_stop: int = 3) -> DataFrame:
    """Loads the monthly files, stopping after ``files_before_stop`` files and restarting.

    Returns the ledger's row count per file; bronze equals a single full load.
    """
    root = new_workspace(spark, "restartable-file-load")
    location, ledger = table_location(root, "bronze", "events"), table_location(root, "bronze", "_loaded_files")
    events = shop_events(spark, data_dir)
    loads.load_files_restartable(events, location, ledger, max_files=files_before_stop)
    loads.load_files_restartable(events, location, ledger)
    return loads.load_report(spark, ledger).select("source_file", "rows_loaded")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from bronze, validated, written co-located by its keys and read back."""
    location = table_location(warehouse(spark), "silver", "events")
    overwrite_table(silver(spark, data_dir), location, SILVER_DDL, cluster_keys=CLUSTER_KEYS["silver"], required=REQUIRED_COLUMNS)
    return read_typed(spark, location, SILVER_DDL)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category path with its first three levels and its depth."""
    return clean.category_levels(shop_events(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the columns silver requires, over bronze."""
    return clean.required_columns_check(bronze(spark, data_dir))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the uploaded CSV files' lines into bronze: reset, append, read back."""
    root = new_workspace(spark, "csv-ingest")
    location = table_location(root, "bronze", "events")
    reset_table(spark, location, BRONZE_DDL)
    append_table(csv_files.parse_event_lines(table(spark, data_dir, "event_file_lines")), location, BRONZE_DDL)
    return read_typed(spark, location, BRONZE_DDL)


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every CSV data line; valid rows go to bronze, rejected lines to quarantine.

    The checked lines are written once and both tables and the returned
    verdicts are read from that copy, so the lines are parsed once.
    """
    root = new_workspace(spark, "csv-validate")
    lines = table(spark, data_dir, "event_file_lines")
    checked_at = table_location(root, "staging", "checked_lines")
    csv_files.validate_event_lines(lines).write.mode("overwrite").parquet(checked_at)
    checked = spark.read.parquet(checked_at)
    bronze_at = table_location(root, "bronze", "events")
    reset_table(spark, bronze_at, BRONZE_DDL)
    append_table(csv_files.valid_rows(checked), bronze_at, BRONZE_DDL)
    csv_files.rejected_rows(checked, lines).write.mode("overwrite").parquet(table_location(root, "quarantine", "event_lines"))
    return csv_files.validation_summary(checked)


def export_ingest(spark: SparkSession, data_dir: str, first: str = "20231101", last: str = "20240131") -> DataFrame:
    """Flattens the export shards in a range into bronze (overwritten) and returns it.

    Days without rows are written to a shard report beside bronze; the job
    fails when no shard in the range has rows.
    """
    root = warehouse(spark)
    rows, shards = export.ingest_export(export_events(spark, data_dir), first, last)
    export.missing_shards(shards).write.mode("overwrite").parquet(table_location(root, "bronze", "missing_export_shards"))
    location = table_location(root, "bronze", "events")
    overwrite_table(rows, location, BRONZE_DDL)
    return read_typed(spark, location, BRONZE_DDL)


def export_shard_scan(spark: SparkSession, data_dir: str, first: str = SHARD_SCAN_FIRST, last: str = SHARD_SCAN_LAST) -> DataFrame:
    """Each calendar day in a range with its shard's row count; fails when no shard is present."""
    shards = export.shard_scan(export_events(spark, data_dir), first, last)
    if shards.filter("present").isEmpty():
        raise ValueError(f"no export shard between {first} and {last} has rows")
    return shards


def export_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each export event, events without items kept."""
    flat = export.flatten_items(export_events(spark, data_dir))
    return flat.select(
        "event_date", "event_timestamp", "event_name", "stream_id", "user_pseudo_id",
        "item_index", "item_id", "item_category", "item_brand", "price", "quantity",
    )


def event_type_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export event name with the shop event type it maps to and its event count."""
    return export.event_type_counts(export_events(spark, data_dir))


def export_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export device id with the shop user id derived from it."""
    return export.user_id_map(export_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in a later monthly file than their month, per file and event month."""
    return quality.late_arrivals(shop_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows that occur more than once, with their number of copies."""
    return quality.duplicate_events(shop_events(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: bronze rows that silver drops, by the first required column they miss."""
    rejects = clean.silver_rejects(clean.keep_event_types(shop_events(spark, data_dir)))
    return rejects.groupBy("source_file", "missing_column").agg(F.count(F.lit(1)).alias("rows"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file data-quality counts, written as a table and read back."""
    root = new_workspace(spark, "quality-report")
    location = table_location(root, "quality", "event_file_report")
    quality.quality_report(shop_events(spark, data_dir)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

EVENT_TYPE_FILTER_SQL = """
SELECT * FROM shop_events WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')"""

MONTHLY_FILE_LOAD_SQL = "WITH" + BRONZE_SQL + "\nSELECT * FROM bronze"

CLEAN_EVENTS_SQL = "WITH" + SILVER_SQL + "\nSELECT * FROM silver"

RESTARTABLE_FILE_LOAD_SQL = """
SELECT source_file, CAST(COUNT(*) FILTER (WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS BIGINT) AS rows_loaded
FROM shop_events GROUP BY source_file"""

CATEGORY_LEVELS_SQL = """
SELECT category_code,
       string_split(category_code, '.')[1] AS category_L1,
       string_split(category_code, '.')[2] AS category_L2,
       string_split(category_code, '.')[3] AS category_L3,
       CAST(len(string_split(category_code, '.')) AS INTEGER) AS depth
FROM (SELECT DISTINCT category_code FROM shop_events WHERE category_code IS NOT NULL)"""

REQUIRED_COLUMNS_CHECK_SQL = "WITH" + BRONZE_SQL + """,
counts AS (
  SELECT 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS n FROM bronze
  UNION ALL SELECT 'event_type', COUNT(*) FILTER (WHERE event_type IS NULL) FROM bronze
  UNION ALL SELECT 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM bronze
  UNION ALL SELECT 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM bronze
  UNION ALL SELECT 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM bronze
  UNION ALL SELECT 'user_session', COUNT(*) FILTER (WHERE user_session IS NULL) FROM bronze
)
SELECT column_name, CAST(n AS BIGINT) AS null_rows, n = 0 AS passed FROM counts"""

_LINES_SQL = """
lines AS (
  SELECT source_file, line_number, ANY_VALUE(line) AS line
  FROM event_file_lines WHERE line_number > 1 AND length(line) > 0
  GROUP BY source_file, line_number
)"""

CSV_VALIDATE_COUNTS_SQL = "WITH" + _LINES_SQL + """
SELECT CAST(COUNT(*) AS BIGINT) AS data_lines FROM lines"""

EXPORT_SHARD_SCAN_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-10-25', DATE '2024-02-06', INTERVAL 1 DAY) t(d)
),
counts AS (SELECT event_date AS shard, COUNT(*) AS n FROM export_events GROUP BY 1)
SELECT day, strftime(day, '%Y%m%d') AS shard, COALESCE(n, 0) > 0 AS present, CAST(COALESCE(n, 0) AS BIGINT) AS rows
FROM days LEFT JOIN counts ON counts.shard = strftime(day, '%Y%m%d')"""

EXPORT_FLATTEN_SQL = """
SELECT e.event_date, e.event_timestamp, e.event_name, e.stream_id, e.user_pseudo_id,
       CAST(u.pos AS INTEGER) AS item_index, u.item.item_id AS item_id, u.item.item_category AS item_category,
       u.item.item_brand AS item_brand, u.item.price AS price, u.item.quantity AS quantity
FROM export_events e
LEFT JOIN LATERAL (
  SELECT unnest(e.items) AS item, unnest(range(1, len(e.items) + 1)) AS pos
) u ON TRUE"""

_EVENT_TYPE_CASE = """CASE WHEN event_name = 'purchase' THEN 'purchase'
              WHEN event_name IN ('add_to_cart', 'remove_from_cart', 'begin_checkout', 'add_shipping_info', 'add_payment_info') THEN 'cart'
              WHEN event_name IN ('view_item', 'view_item_list', 'view_promotion', 'select_item', 'select_promotion', 'page_view',
                                  'view_search_results', 'click', 'scroll', 'user_engagement', 'session_start', 'first_visit') THEN 'view'
              ELSE 'other' END"""

EVENT_TYPE_NORMALIZE_SQL = f"""
SELECT event_name, {_EVENT_TYPE_CASE} AS event_type, CAST(COUNT(*) AS BIGINT) AS events
FROM export_events GROUP BY event_name"""

EXPORT_USER_IDS_SQL = """
SELECT user_pseudo_id,
       CASE WHEN regexp_full_match(split_part(user_pseudo_id, '.', 1), '[+-]?[0-9]+')
            THEN CAST(TRY_CAST(split_part(user_pseudo_id, '.', 1) AS INTEGER) AS VARCHAR) END AS user_id,
       CAST(COUNT(*) AS BIGINT) AS events
FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""

EXPORT_INGEST_SQL = f"""
WITH flat AS (
  SELECT e.event_timestamp, e.event_name, e.stream_id, e.user_pseudo_id, u.item
  FROM export_events e
  LEFT JOIN LATERAL (SELECT unnest(e.items) AS item) u ON TRUE
  WHERE e.event_date BETWEEN '20231101' AND '20240131'
)
SELECT date_trunc('second', make_timestamp(event_timestamp)) AS event_time,
       {_EVENT_TYPE_CASE} AS event_type,
       item.item_id AS product_id, CAST(NULL AS VARCHAR) AS category_id, item.item_category AS category_code,
       item.item_brand AS brand, item.price AS price,
       CASE WHEN regexp_full_match(split_part(user_pseudo_id, '.', 1), '[+-]?[0-9]+')
            THEN CAST(TRY_CAST(split_part(user_pseudo_id, '.', 1) AS INTEGER) AS VARCHAR) END AS user_id,
       stream_id AS user_session
FROM flat"""

LATE_ARRIVALS_SQL = """
WITH late AS (
  SELECT * FROM shop_events
  WHERE event_time IS NOT NULL
    AND event_time < CAST(regexp_extract(source_file, 'events-([0-9]{4}-[0-9]{2})-', 1) || '-01' AS TIMESTAMP)
)
SELECT source_file, CAST(date_trunc('month', event_time) AS DATE) AS event_month, CAST(COUNT(*) AS BIGINT) AS late_rows,
       MIN(event_time) AS earliest, MAX(event_time) AS latest
FROM late GROUP BY ALL"""

DUPLICATE_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, source_file,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM shop_events GROUP BY ALL HAVING COUNT(*) > 1"""

QUALITY_REPORT_SQL = """
WITH per_file AS (
  SELECT source_file, COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
         COUNT(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         COUNT(*) FILTER (WHERE price IS NULL) AS null_price,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE user_session IS NULL) AS null_user_session,
         COUNT(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS unknown_types,
         COUNT(*) FILTER (WHERE price IS NOT NULL AND (isnan(price) OR price <= 0)) AS bad_prices
  FROM shop_events GROUP BY source_file
),
distinct_rows AS (
  SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_events) GROUP BY source_file
)
SELECT source_file, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_event_time AS BIGINT) AS null_event_time,
       CAST(null_event_type AS BIGINT) AS null_event_type, CAST(null_product_id AS BIGINT) AS null_product_id,
       CAST(null_price AS BIGINT) AS null_price, CAST(null_user_id AS BIGINT) AS null_user_id,
       CAST(null_user_session AS BIGINT) AS null_user_session, CAST(total_rows - n AS BIGINT) AS repeated_rows,
       CAST(unknown_types AS BIGINT) AS unknown_types, CAST(bad_prices AS BIGINT) AS bad_prices
FROM per_file JOIN distinct_rows USING (source_file)"""

_CSV_FIELDS_SQL = _LINES_SQL + """,
split AS (
  SELECT source_file, line_number, line,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
  FROM lines
),
fields AS (
  SELECT source_file, line_number, line,
         list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM split
)"""


def _time_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( UTC)?')
                 THEN try_strptime(left({text}, 19), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                 THEN try_strptime(left({text}, 19), '%Y-%m-%dT%H:%M:%S') END"""


def _price_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({text} AS DOUBLE) END"


CSV_INGEST_SQL = "WITH" + _CSV_FIELDS_SQL + f""",
typed AS (
  SELECT {_time_sql("NULLIF(f[1], '')")} AS event_time,
         NULLIF(f[2], '') AS event_type, NULLIF(f[3], '') AS product_id, NULLIF(f[4], '') AS category_id,
         NULLIF(f[5], '') AS category_code, NULLIF(f[6], '') AS brand,
         {_price_sql("NULLIF(f[7], '')")} AS price,
         NULLIF(f[8], '') AS user_id, NULLIF(f[9], '') AS user_session
  FROM fields
)
SELECT * FROM typed WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')"""

CSV_VALIDATE_SQL = "WITH" + _CSV_FIELDS_SQL + f""",
trimmed AS (
  SELECT source_file, line_number,
         len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',')) AS n_fields,
         list_transform(f, lambda x: trim(x)) AS t
  FROM fields
),
checked AS (
  SELECT source_file, line_number,
         CASE WHEN n_fields <> 9 THEN 'field_count'
              WHEN ({_time_sql("t[1]")}) IS NULL THEN 'bad_time'
              WHEN lower(t[2]) IS NULL OR lower(t[2]) NOT IN ('view', 'cart', 'remove_from_cart', 'purchase') THEN 'bad_event_type'
              WHEN COALESCE(t[3], '') = '' OR COALESCE(t[8], '') = '' OR COALESCE(t[9], '') = '' THEN 'missing_key'
              WHEN COALESCE(t[7], '') = '' OR ({_price_sql("t[7]")}) IS NULL THEN 'bad_price'
         END AS reason
  FROM trimmed
)
SELECT source_file, line_number, reason IS NULL AS valid, reason FROM checked"""


SILVER_REJECTS_SQL = """
WITH bronze AS (
  SELECT * FROM shop_events WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
),
flagged AS (
  SELECT source_file,
         CASE WHEN event_time IS NULL THEN 'event_time' WHEN event_type IS NULL THEN 'event_type'
              WHEN product_id IS NULL THEN 'product_id' WHEN price IS NULL THEN 'price'
              WHEN user_id IS NULL THEN 'user_id' WHEN user_session IS NULL THEN 'user_session' END AS missing_column
  FROM bronze
)
SELECT source_file, missing_column, CAST(COUNT(*) AS BIGINT) AS rows
FROM flagged WHERE missing_column IS NOT NULL GROUP BY ALL"""
