"""Flat CSV event files.

A delivered file has a header line and then one event per line with nine
comma-separated, double-quote-quoted fields that bind by position, whatever
the header says. Two entry points share one typed conversion:

* ``read_event_csv`` reads (gzip) CSV files with Spark's CSV source;
* ``parse_event_lines`` parses files that arrive as a table of text lines
  (one row per line with its file name and line number).

Neither infers a schema: every field is read as text and converted by the
declared bronze types, so an unparsable value becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import csv_field_count, is_plain_number, parse_event_time, plain_number
from shoplens.schemas import BRONZE_COLUMNS, SHOP_EVENT_TYPES

# The nine delivered fields, read as text before typing.
CSV_TEXT_DDL = ", ".join(f"{name} string" for name in BRONZE_COLUMNS)
_TEXT_SCHEMA = CSV_TEXT_DDL

# Order of the checks a rejected line fails first, and the reason recorded for it.
REJECT_REASONS = ("field_count", "bad_time", "bad_event_type", "missing_key", "bad_price")


def typed_events(text: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Converts the nine text fields to the bronze types; empty text is NULL.

    Columns named in ``keep`` follow unchanged.
    """
    cols = {name: F.nullif(F.col(name), F.lit("")) for name in BRONZE_COLUMNS}
    return text.select(
        parse_event_time(cols["event_time"]).alias("event_time"),
        *[cols[name].alias(name) for name in BRONZE_COLUMNS[1:6]],
        plain_number(cols["price"]).alias("price"),
        cols["user_id"].alias("user_id"),
        cols["user_session"].alias("user_session"),
        *keep,
    )


def keep_shop_event_types(df: DataFrame, allowed: Sequence[str] = SHOP_EVENT_TYPES) -> DataFrame:
    """Keeps rows whose event_type is exactly one of ``allowed``; NULL is dropped."""
    return df.filter(F.col("event_type").isin(*allowed))


def read_event_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    allowed: Sequence[str] = SHOP_EVENT_TYPES,
    with_file: bool = False,
) -> DataFrame:
    """Bronze rows from CSV event files (gzip or plain), all files in one scan.

    Each file's first line is its header and is skipped. With ``with_file``
    each row also carries ``source_file``, the name of the file it came from,
    which the layer refresh and the restartable loads key their work on.
    Gzip files are not splittable, so each is one scan task; convert them to
    Parquet once when they are read repeatedly.
    """
    text = (
        spark.read.schema(_TEXT_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("enforceSchema", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    if not with_file:
        return keep_shop_event_types(typed_events(text), allowed)
    named = text.select("*", F.col("_metadata.file_name").alias("source_file"))
    return keep_shop_event_types(typed_events(named, keep=("source_file",)), allowed)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_number): a line delivered twice counts once."""
    return lines.dropDuplicates(["source_file", "line_number"])


def _fields(line: Column) -> Column:
    return F.from_csv(line, _TEXT_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'})


def parse_event_lines(lines: DataFrame, allowed: Sequence[str] = SHOP_EVENT_TYPES) -> DataFrame:
    """Bronze rows from raw CSV lines (source_file, line_number, line).

    Line 1 of each file is its header and is ignored, as are empty lines.
    Missing trailing fields are NULL and extra fields are ignored.
    """
    data = distinct_lines(lines).filter((F.col("line_number") > 1) & (F.length("line") > 0))
    text = data.select(_fields(F.col("line")).alias("f")).select("f.*")
    return keep_shop_event_types(typed_events(text), allowed)


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Checks every data line and records the first check it fails.

    Returns the line's file and number, ``valid`` and ``reason`` (NULL when
    valid), the trimmed fields and the typed bronze columns of valid lines.
    Checks, in order: exactly nine fields; a time csv ingest accepts; a
    lower-cased event type of the shop; product, user and session present; a
    plain decimal price.
    """
    data = distinct_lines(lines).filter((F.col("line_number") > 1) & (F.length("line") > 0))
    parsed = data.select(
        "source_file",
        "line_number",
        csv_field_count(F.col("line")).alias("n_fields"),
        _fields(F.col("line")).alias("f"),
    )
    trimmed = {name: F.trim(F.col(f"f.{name}")) for name in BRONZE_COLUMNS}
    event_time = parse_event_time(trimmed["event_time"])
    event_type = F.lower(trimmed["event_type"])

    def empty(c: Column) -> Column:
        return c.isNull() | (c == "")

    reason = (
        F.when(F.col("n_fields") != len(BRONZE_COLUMNS), F.lit("field_count"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(~F.coalesce(event_type.isin(*SHOP_EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
        .when(empty(trimmed["product_id"]) | empty(trimmed["user_id"]) | empty(trimmed["user_session"]), F.lit("missing_key"))
        .when(empty(trimmed["price"]) | ~F.coalesce(is_plain_number(trimmed["price"]), F.lit(False)), F.lit("bad_price"))
    )
    return parsed.select(
        "source_file",
        "line_number",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        event_time.alias("event_time"),
        event_type.alias("event_type"),
        *[F.nullif(trimmed[name], F.lit("")).alias(name) for name in BRONZE_COLUMNS[2:6]],
        plain_number(trimmed["price"]).alias("price"),
        F.nullif(trimmed["user_id"], F.lit("")).alias("user_id"),
        F.nullif(trimmed["user_session"], F.lit("")).alias("user_session"),
    )


def validation_summary(checked: DataFrame) -> DataFrame:
    """The per-line verdict: source_file, line_number, valid, reason."""
    return checked.select("source_file", "line_number", "valid", "reason")


def valid_rows(checked: DataFrame) -> DataFrame:
    """Typed bronze rows of the lines that passed every check."""
    return checked.filter("valid").select(*BRONZE_COLUMNS)


def rejected_rows(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for a quarantine table."""
    rejected = checked.filter(~F.col("valid")).select("source_file", "line_number", "reason")
    return rejected.join(distinct_lines(lines).select("source_file", "line_number", "line"), ["source_file", "line_number"])
