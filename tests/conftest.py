import datetime as dt
import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession

from shoplens.session import DEFAULT_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplens-tests-")
    builder = SparkSession.builder.master("local[*]").appName("shoplens-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _ts(text: str):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# A small invented shop: two January checkouts, a session crossing midnight,
# a product without category or brand, a later return purchase, a row with
# no price and a stray event type.
GOLDEN_ROWS = [
    ("2024-01-31 12:00:00", "purchase", "p1", "c1", "tech.phone", "acme", 100.0, "3", "s3"),
    ("2024-01-31 23:50:00", "view", "p1", "c1", "tech.phone", "acme", 100.0, "1", "s1"),
    ("2024-01-31 23:55:00", "cart", "p1", "c1", "tech.phone", "acme", 100.0, "1", "s1"),
    ("2024-01-31 23:58:00", "purchase", "p1", "c1", "tech.phone", "acme", 100.0, "1", "s1"),
    ("2024-01-31 23:58:00", "purchase", "p2", "c2", "tech.audio.buds.mini", "acme", 20.0, "1", "s1"),
    ("2024-02-01 00:02:00", "view", "p3", None, None, None, 5.0, "1", "s1"),
    ("2024-02-01 10:00:00", "view", "p3", None, None, None, 5.0, "2", "s2"),
    ("2024-02-01 10:03:00", "purchase", "p3", None, None, None, 5.0, "2", "s2"),
    ("2024-03-05 09:00:00", "purchase", "p4", "c4", "home", "bolt", 40.0, "1", "s4"),
    ("2024-03-05 09:01:00", "remove_from_cart", "p2", "c2", "tech.audio.buds.mini", "acme", 20.0, "1", "s4"),
    ("2024-03-05 09:02:00", "view", "p4", "c4", "home", "bolt", None, "1", "s4"),
    ("2024-03-05 09:03:00", "wishlist", "p4", "c4", "home", "bolt", 40.0, "1", "s4"),
]


def events_frame(spark, rows, source_file: str = "events-2024-01.csv.gz"):
    """A shop_events-shaped frame from tuples of the nine bronze fields (times as text)."""
    from shoplens.schemas import SHOP_EVENTS_DDL

    typed = [(_ts(r[0]) if r[0] else None, *r[1:], source_file) for r in rows]
    return spark.createDataFrame(typed, SHOP_EVENTS_DDL)


@pytest.fixture(scope="session")
def golden(spark):
    return events_frame(spark, GOLDEN_ROWS)


def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")
