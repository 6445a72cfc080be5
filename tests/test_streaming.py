"""Streams over small landed deliveries, restarted between arrivals."""

import pytest
from conftest import GOLDEN_ROWS, events_frame, scratch_dir
from pyspark.sql import functions as F

from shoplens.operators import engagement, performance
from shoplens.operators.clean import clean_events, to_bronze
from shoplens.schemas import DAILY_ENGAGEMENT_DDL, EXPORT_DDL, PRODUCT_PERFORMANCE_DDL, SHOP_EVENT_COLUMNS
from shoplens.sources.export import export_to_bronze
from shoplens.streaming import ingest, rollups

NAN = float("nan")
# Made-up deliveries. The March file repeats rows (one with no event time,
# one with a NaN price) and carries late rows for January: one for session s1
# and one that moves session s2's first day from February 1 to January 30.
FILES = [
    ("events-2024-01.csv.gz", GOLDEN_ROWS[:5] + [(None, "view", "p9", None, None, None, 1.0, "7", "s7")]),
    ("events-2024-02.csv.gz", GOLDEN_ROWS[5:8] + [("2024-02-02 08:00:00", "view", "p9", None, None, None, NAN, "7", "s7")]),
    (
        "events-2024-03.csv.gz",
        GOLDEN_ROWS[8:]
        + GOLDEN_ROWS[8:9]
        + [
            (None, "view", "p9", None, None, None, 1.0, "7", "s7"),
            ("2024-02-02 08:00:00", "view", "p9", None, None, None, NAN, "7", "s7"),
            ("2024-01-31 23:59:00", "view", "p2", "c2", "tech.audio", "acme", 20.0, "1", "s1"),
            ("2024-01-30 10:00:00", "view", "p3", None, None, None, 5.0, "2", "s2"),
        ],
    ),
]


@pytest.fixture(scope="module")
def frames(spark):
    return [events_frame(spark, rows, name) for name, rows in FILES]


@pytest.fixture(scope="module")
def everything(frames):
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result.cache()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_and_run(frames, landing, start):
    """Lands one file at a time and runs (restarts) the stream after each."""
    for i, frame in enumerate(frames):
        frame.write.mode("append").parquet(f"{landing}/delivery={i}")
        ingest.run(start())


def _stream(spark, landing):
    return ingest.landed_files(spark, landing, max_files_per_trigger=1)


def test_file_ingest_exactly_once(spark, frames, everything):
    root = scratch_dir()
    landing, bronze, checkpoint = root + "/landing", root + "/bronze", root + "/cp"

    def start():
        return ingest.file_ingest(spark, landing, bronze, checkpoint)

    _land_and_run(frames, landing, start)
    ingest.run(start())
    assert _same(ingest.read_bronze(spark, bronze), to_bronze(everything))


def test_export_ingest_stream(spark):
    root = scratch_dir()
    item = [("p1", "a.b", "acme", 10.0, 1)]
    shards = [
        spark.createDataFrame([(day, 1698796800000000 + i * 86400000000, "purchase", "web", "1.1", [], item)], EXPORT_DDL)
        for i, day in enumerate(("20231101", "20231102", "20231103"))
    ]
    landing, bronze, checkpoint = root + "/landing", root + "/bronze", root + "/cp"
    _land_and_run(shards, landing, lambda: ingest.export_ingest(spark, landing, bronze, checkpoint))
    expected = export_to_bronze(shards[0].unionByName(shards[1]).unionByName(shards[2]))
    assert _same(ingest.read_bronze(spark, bronze), expected)


def test_product_performance_stream_updates_late_days(spark, frames, everything):
    root = scratch_dir()
    landing = root + "/landing"
    _land_and_run(
        frames, landing,
        lambda: rollups.product_performance_stream(_stream(spark, landing), root + "/store", root + "/target", root + "/cp"),
    )
    got = rollups.read_day_partitioned(spark, root + "/target", PRODUCT_PERFORMANCE_DDL)
    want = performance.product_performance(clean_events(to_bronze(everything)), exact_orders=True, zero_fill=True)
    assert _same(got, want)


def test_hourly_counts_stream(spark, frames, everything):
    root = scratch_dir()
    landing = root + "/landing"
    _land_and_run(
        frames, landing,
        lambda: rollups.hourly_event_counts_stream(_stream(spark, landing), root + "/store", root + "/target", root + "/cp"),
    )
    got = rollups.read_hourly_counts(spark, root + "/target")
    assert _same(got, rollups.hourly_event_counts(everything).drop("date"))


def test_dedup_stream_counts_null_and_nan_copies_once(spark, frames, everything):
    root = scratch_dir()
    landing = root + "/landing"
    _land_and_run(frames, landing, lambda: rollups.dedup_stream(_stream(spark, landing), root + "/out", root + "/cp"))
    got = spark.read.parquet(root + "/out").select(*SHOP_EVENT_COLUMNS)
    # Over all ten columns, copies in different files are different rows.
    assert got.count() == everything.dropDuplicates().count()
    root2 = scratch_dir()
    landing2 = root2 + "/landing"
    # Over the event columns alone, the three repeated rows count once.
    cols = [c for c in SHOP_EVENT_COLUMNS if c != "source_file"]
    _land_and_run(frames, landing2, lambda: rollups.dedup_stream(_stream(spark, landing2), root2 + "/out", root2 + "/cp", columns=cols))
    events_only = spark.read.parquet(root2 + "/out")
    assert events_only.count() == everything.select(*cols).dropDuplicates().count() == everything.count() - 3


def test_dedup_stream_keeps_a_first_delivery_that_is_months_late(spark):
    # Made-up deliveries: the second brings a row 90 days older than all before, the third brings it again.
    new, old = (("2024-05-01 10:00:00", "view", "p1"), ("2024-02-01 10:00:00", "view", "p2"))
    frames = [events_frame(spark, [(*row, None, None, None, 1.0, "1", "s") for row in rows]) for rows in ([new], [old], [old, new])]
    root = scratch_dir()
    _land_and_run(frames, root + "/landing", lambda: rollups.dedup_stream(_stream(spark, root + "/landing"), root + "/out", root + "/cp"))
    assert sorted(r["product_id"] for r in spark.read.parquet(root + "/out").collect()) == ["p1", "p2"]


def test_unseen_rows_move_between_tasks_once(spark, everything):
    cols = [c for c in SHOP_EVENT_COLUMNS if c != "source_file"]
    rows = everything.select(*cols, F.to_date("event_time").alias("date"))
    earlier = rows.filter("user_id = '7'")
    for slices in (1, 3):
        got = rollups.unseen_rows(rows, earlier, slices)
        assert _same(got, rows.filter("user_id IS NULL OR user_id <> '7'").distinct())
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_daily_engagement_stream_tracks_moved_first_days(spark, frames, everything):
    root = scratch_dir()
    landing = root + "/landing"
    _land_and_run(
        frames, landing,
        lambda: rollups.daily_engagement_stream(_stream(spark, landing), root + "/store", root + "/target", root + "/cp"),
    )
    got = rollups.read_day_partitioned(spark, root + "/target", DAILY_ENGAGEMENT_DDL)
    want = engagement.daily_engagement(clean_events(to_bronze(everything)), cart_type="cart", checkout_type="purchase")
    assert _same(got, want)
    feb1 = got.filter(F.col("date") == "2024-02-01").first()
    assert feb1["new_sessions"] == 0


def test_file_ingest_from_landed_csv_files(spark, frames, everything):
    root = scratch_dir()
    landing, bronze, checkpoint = root + "/landing", root + "/bronze", root + "/cp"
    for i, frame in enumerate(frames):
        # Each delivery lands as a gzip CSV file with a header, times as the shop writes them.
        writer = frame.drop("source_file").coalesce(1).write.option("header", True).option("compression", "gzip")
        writer.option("timestampFormat", "yyyy-MM-dd HH:mm:ss 'UTC'").option("nullValue", "").csv(f"{landing}/delivery={i}")
        ingest.run(ingest.file_ingest(spark, landing, bronze, checkpoint, fmt="csv"))
    got = spark.read.parquet(bronze)
    assert got.select("source_file").distinct().count() == 3
    # A NaN price written as text reads back as no price ("NaN" is not a plain number).
    want = to_bronze(everything).withColumn("price", F.when(~F.isnan("price"), F.col("price")))
    assert _same(ingest.read_bronze(spark, bronze), want)
