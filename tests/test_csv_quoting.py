"""Quoted CSV fields: doubled quotes, commas and trailing backslashes, in every reader of event files."""

import os

from conftest import scratch_dir

from shoplens.sources.csv_files import parse_event_lines, read_event_csv
from shoplens.streaming.ingest import landed_csv_files

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
# Brands made up for the test.
LINES = [
    '2023-10-01 00:00:00 UTC,view,1,11,a.b,"Acme ""Pro"", Inc",1.50,7,s1',
    '2023-10-01 00:00:01 UTC,view,2,11,a.b,"Acme\\",2.50,7,s1',
]
WANTED = [("1", 'Acme "Pro", Inc', 1.5, "s1"), ("2", "Acme\\", 2.5, "s1")]


def _rows(df):
    return sorted((r["product_id"], r["brand"], r["price"], r["user_session"]) for r in df.collect())


def _landed():
    folder = scratch_dir()
    with open(os.path.join(folder, "events-2023-10.csv"), "w") as out:
        out.write("\n".join([HEADER, *LINES]) + "\n")
    return folder


def test_files(spark):
    assert _rows(read_event_csv(spark, _landed())) == WANTED


def test_lines(spark):
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate([HEADER, *LINES])], "source_file string, line_number long, line string")
    assert _rows(parse_event_lines(lines)) == WANTED


def test_stream(spark):
    query = landed_csv_files(spark, _landed()).writeStream.format("memory").queryName("quoted").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert _rows(spark.table("quoted")) == WANTED
    spark.catalog.dropTempView("quoted")
