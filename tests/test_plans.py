"""Table writes: whole-layer refresh, restartable loads, incremental merge and write guards."""

import datetime as dt
import os

import pytest
from conftest import GOLDEN_ROWS, events_frame, scratch_dir
from shoplens.operators.clean import clean_events, to_bronze
from shoplens.plans.tables import append_table, overwrite_table, read_typed, reset_table
from shoplens.schemas import BRONZE_DDL, SILVER_DDL
from shoplens.sources.csv_files import read_event_csv
from shoplens.sources.tables import preview, register_view

# Made-up deliveries: the golden rows split over three files, with one
# January row arriving late in the March file.
FILES = {
    "events-2024-01.csv.gz": GOLDEN_ROWS[:5],
    "events-2024-02.csv.gz": GOLDEN_ROWS[5:8],
    "events-2024-03.csv.gz": GOLDEN_ROWS[8:] + [("2024-01-31 23:59:00", "view", "p2", "c2", "tech.audio", "acme", 20.0, "1", "s1")],
}


@pytest.fixture(scope="module")
def deliveries(spark):
    frames = [events_frame(spark, rows, name) for name, rows in FILES.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result.cache()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_overwrite_refuses_a_table_the_job_reads(spark, deliveries):
    where = scratch_dir() + "/silver"
    with pytest.raises(ValueError):
        overwrite_table(clean_events(to_bronze(deliveries)), where, SILVER_DDL, reads=(where,))


def test_overwrite_validates_required_columns_before_writing(spark):
    good = ("2024-01-01 00:00:00", "view", "p1", None, None, None, 1.0, "1", "s")
    rows = events_frame(spark, [good, ("2024-01-01 00:00:00", "view", None, None, None, None, 1.0, "1", "s")])
    root = scratch_dir()
    overwrite_table(to_bronze(events_frame(spark, [good])), root + "/bronze", BRONZE_DDL, required=("product_id",))
    with pytest.raises(Exception, match="NULL in required column product_id"):
        overwrite_table(to_bronze(rows), root + "/bronze", BRONZE_DDL, required=("product_id",))
    # The failed write leaves the old table as it was, and nothing beside it.
    assert read_typed(spark, root + "/bronze", BRONZE_DDL).count() == 1 and os.listdir(root) == ["bronze"]


def test_append_adds_and_overwrite_replaces(spark, deliveries):
    location = scratch_dir() + "/bronze"
    bronze = to_bronze(deliveries)
    reset_table(spark, location, BRONZE_DDL)
    append_table(bronze, location, BRONZE_DDL)
    append_table(bronze, location, BRONZE_DDL)
    assert read_typed(spark, location, BRONZE_DDL).count() == 2 * bronze.count()
    overwrite_table(bronze, location, BRONZE_DDL)
    assert _same(read_typed(spark, location, BRONZE_DDL), bronze)
    with pytest.raises(ValueError):
        append_table(bronze.drop("price"), location, BRONZE_DDL)


def test_views_answer_sql_and_previews_are_short(spark, golden):
    view = register_view(golden, "golden_events")
    assert spark.sql("SELECT COUNT(*) AS n FROM golden_events WHERE event_type = 'purchase'").first()["n"] == view.filter("event_type = 'purchase'").count()
    assert preview(view, 3).count() == 3
    assert preview(view.limit(2)).count() == 2
    spark.catalog.dropTempView("golden_events")
