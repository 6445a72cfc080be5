"""Session helpers: where jobs put the tables they write, and how many range partitions they use."""

import os

import pytest

from shoplens.jobs.inputs import silver
from shoplens.session import checkpoint_root, new_workspace, partitions_for, range_partitioned, scanned_bytes


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default

    def set(self, key, value):
        raise AssertionError("the checkpoint setting cannot change on a running session")


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, configured=None, context_folder=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master, context_folder)


def test_configured_folder_is_used_and_registered():
    session = _Session("yarn", configured="hdfs://shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs://shared/checkpoints"
    assert session.sparkContext.folder == "hdfs://shared/checkpoints/"
    assert new_workspace(session, "load").startswith("hdfs://shared/checkpoints/load-")


def test_local_session_without_setting_gets_its_own_folder():
    session = _Session("local[4]")
    root = checkpoint_root(session)
    assert os.path.isdir(root)
    assert session.sparkContext.folder == root


def test_cluster_session_without_setting_fails_clearly():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_a_join_asks_for_no_more_partitions_than_its_files(spark, sf0001):
    spark.catalog.clearCache()  # rows in memory aren't read from files
    events = silver(spark, sf0001)
    joined = events.join(events.groupBy("user_id").count(), "user_id").join(events.groupBy("product_id").agg({"price": "max"}), "product_id")
    size = os.path.getsize(os.path.join(sf0001, "shop_events.parquet"))
    assert scanned_bytes(events) == size
    assert scanned_bytes(joined) == 3 * size
    assert partitions_for(joined, target_bytes=size) is None


def test_range_partitions_grow_with_the_size_of_the_files(spark, sf0001):
    spark.catalog.clearCache()
    events = silver(spark, sf0001)
    assert partitions_for(events) is None  # small: the session's own count applies
    many = partitions_for(events, target_bytes=1024)
    assert many > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitioned(events, ["event_time"], 5).rdd.getNumPartitions() == 5
