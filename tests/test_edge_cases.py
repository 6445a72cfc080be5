"""Edge cases of the readers, the export flattening and the cleaning rules."""

import datetime as dt
import gzip
import os

import pytest
from conftest import events_frame, scratch_dir
from pyspark.sql import functions as F

from shoplens.functions.columns import category_level, export_event_type, export_user_id
from shoplens.operators.clean import clean_events, required_columns_check, to_bronze
from shoplens.sources import csv_files, export
from shoplens.sources.export import export_to_bronze, read_daily_shards
from shoplens.schemas import EXPORT_DDL


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_export_time_drops_fraction(spark):
    item = [("p1", "a.b", "acme", 10.0, 1)]
    df = spark.createDataFrame(
        [("20231114", 1700000000999999, "purchase", "web", "12.7", [], item)], EXPORT_DDL
    )
    row = export_to_bronze(df).first()
    assert row["event_time"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert row["user_id"] == "12"


@pytest.mark.parametrize(
    "pseudo_id, user_id",
    [("12.7", "12"), ("anon", None), ("3000000000.5", None), ("-5.1", "-5"), (None, None), ("2147483647.1", "2147483647")],
)
def test_export_user_id(spark, pseudo_id, user_id):
    assert one(spark, export_user_id(F.col("v")), pseudo_id) == user_id


@pytest.mark.parametrize(
    "name, kind",
    [("remove_from_cart", "cart"), ("scroll", "view"), ("refund", "other"), (None, "other"), ("Purchase", "other"), ("purchase", "purchase")],
)
def test_export_event_type(spark, name, kind):
    assert one(spark, export_event_type(F.col("v")), name) == kind


def test_export_items_flatten(spark):
    item = ("p1", "a.b", "acme", 10.0, 1)
    rows = [
        ("20231114", 1700000000000000, "purchase", "web", "1.1", [], [item, ("p2", None, None, 2.0, 1)]),
        ("20231114", 1700000001000000, "page_view", "web", "1.1", [], []),
        ("20231114", 1700000002000000, "page_view", "web", "1.1", [], None),
    ]
    bronze = export_to_bronze(spark.createDataFrame(rows, EXPORT_DDL))
    assert bronze.count() == 4
    assert bronze.filter(F.col("product_id").isNull()).count() == 2
    assert clean_events(bronze).count() == 2


def test_missing_shard_is_skipped_and_reported(spark):
    root = scratch_dir()
    item = [("p1", "a", "acme", 1.0, 1)]
    for day in ("20240114", "20240116"):
        spark.createDataFrame([(day, 1705190400000000, "purchase", "web", "1.1", [], item)], EXPORT_DDL).write.parquet(
            f"{root}/events_{day}"
        )
    df, missing = read_daily_shards(spark, root, "20240114", "20240116")
    assert missing == ["20240115"]
    assert df.count() == 2
    with pytest.raises(FileNotFoundError):
        read_daily_shards(spark, root, "20240201", "20240203")
    with pytest.raises(FileNotFoundError, match="20240115"):
        read_daily_shards(spark, root, "20240114", "20240116", on_missing="fail")


def test_ingest_without_any_shard_fails(spark):
    empty = spark.createDataFrame([], EXPORT_DDL)
    with pytest.raises(ValueError):
        export.ingest_export(empty, "20240101", "20240102")


def test_category_split(spark):
    assert [one(spark, category_level(F.col("v"), i), "a..c") for i in (1, 2, 3)] == ["a", "", "c"]
    assert [one(spark, category_level(F.col("v"), i), "a/b") for i in (1, 2, 3)] == ["a/b", None, None]


def test_odd_prices_stay_in_silver(spark):
    rows = [
        ("2024-01-01 00:00:00", "purchase", "p", None, None, None, price, "1", "s")
        for price in (0.0, -3.0, float("nan"))
    ]
    assert clean_events(to_bronze(events_frame(spark, rows))).count() == 3


def test_required_columns_check_reports_nulls(spark):
    rows = [("2024-01-01 00:00:00", "view", None, None, None, None, 1.0, "1", "s"), (None, "view", "p", None, None, None, 1.0, "1", "s")]
    checks = {r["column_name"]: (r["null_rows"], r["passed"]) for r in required_columns_check(to_bronze(events_frame(spark, rows))).collect()}
    assert checks["product_id"] == (1, False)
    assert checks["event_time"] == (1, False)
    assert checks["user_id"] == (0, True)


def _csv_lines():
    # Made-up delivered file for the test: a header with a byte-order mark and
    # other names, two time formats, a quoted brand and price, junk lines.
    return [
        "﻿when,kind,product,cat_id,cat,brand,price,user,session",
        "2024-01-01 01:02:03 UTC,view,p1,c1,a.b,acme,10.5,1,s1",
        '2024-01-01T01:02:03Z,purchase,p2,c2,a.c,"Smith, Sons","1,299.00",1,s1',
        "garbage,view,p3,c3,a,acme,3,1,s1",
        "2024-01-01 01:02:04,wishlist,p4,,,,4,1,s1",
        "2024-01-01 01:02:05,cart,p5",
        "",
    ]


def test_read_event_csv_gzip(spark):
    root = scratch_dir()
    path = os.path.join(root, "events-2024-01.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(_csv_lines()) + "\n")
    rows = {r["product_id"]: r for r in csv_files.read_event_csv(spark, path).collect()}
    assert set(rows) == {"p1", "p2", "p3", "p5"}
    assert rows["p1"]["event_time"] == rows["p2"]["event_time"] == dt.datetime(2024, 1, 1, 1, 2, 3)
    assert rows["p1"]["price"] == 10.5
    assert rows["p2"]["brand"] == "Smith, Sons" and rows["p2"]["price"] is None
    assert rows["p3"]["event_time"] is None
    assert rows["p5"]["price"] is None
    named = csv_files.read_event_csv(spark, path, with_file=True)
    assert {r["source_file"] for r in named.collect()} == {"events-2024-01.csv.gz"}
    assert named.columns[-1] == "source_file" and named.count() == 4


def test_parse_event_lines_matches_file_reader(spark):
    lines = spark.createDataFrame(
        [(i + 1, "f.csv", i + 1, text) for i, text in enumerate(_csv_lines())]
        + [(100, "f.csv", 2, _csv_lines()[1])],  # the same line delivered twice
        "line_id long, source_file string, line_number long, line string",
    )
    parsed = sorted(r["product_id"] for r in csv_files.parse_event_lines(lines).collect())
    assert parsed == ["p1", "p2", "p3", "p5"]
    checked = {r["line_number"]: r["reason"] for r in csv_files.validate_event_lines(lines).collect()}
    assert checked == {2: None, 3: "bad_price", 4: "bad_time", 5: "bad_event_type", 6: "field_count"}


def test_export_options_replace_mapping_user_and_session(spark):
    params = [("ga_session_id", 777, None), ("ga_session_number", 2, None)]
    item = [("p1", "a", "acme", 1.0, 1)]
    df = spark.createDataFrame([("20231114", 1700000000000000, "refund", "web", "12.7", params, item)], EXPORT_DDL)
    default = export_to_bronze(df).first()
    assert (default["event_type"], default["user_id"], default["user_session"]) == ("other", "12", "web")
    custom = export_to_bronze(
        df,
        user_id=F.col("user_pseudo_id"),
        session=export.session_parameter("ga_session_id"),
        mapping={"purchase": ("purchase", "refund")},
    ).first()
    assert (custom["event_type"], custom["user_id"], custom["user_session"]) == ("purchase", "12.7", "777")


def test_shard_day_comes_from_the_folder_not_the_event_time(spark):
    root = scratch_dir()
    item = [("p1", "a", "acme", 1.0, 1)]
    late = spark.createDataFrame([("x", 1705190400000000, "purchase", "web", "1.1", [], item)], EXPORT_DDL).drop("event_date")
    late.write.parquet(f"{root}/events_20240115")  # the event happened on 2024-01-14
    df, missing = read_daily_shards(spark, root, "20240114", "20240115")
    assert missing == ["20240114"]
    assert [r["event_date"] for r in df.select("event_date").collect()] == ["20240115"]
    spark.createDataFrame([("20240116", 1705363200000000, "view_item", "web", "1.1", [], item)], EXPORT_DDL).write.partitionBy(
        "event_date"
    ).parquet(f"{root}/by_day")
    by_day, _ = read_daily_shards(spark, f"{root}/by_day", "20240116", "20240116", prefix="event_date=")
    assert [r["event_date"] for r in by_day.select("event_date").collect()] == ["20240116"]
