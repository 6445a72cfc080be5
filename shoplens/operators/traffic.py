"""Automated accounts, found by how fast their events follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_day


def automated_users(silver: DataFrame, limit: int = 20, span_seconds: int = 60) -> DataFrame:
    """(user_id) of the users with more than ``limit`` events within some ``span_seconds``.

    Time is cut into slots, and the first ``span_seconds`` of a slot are counted with the one before it as well, so every
    span lies whole in some slot and a crawler's events are counted by many tasks.
    """
    span = span_seconds * 1_000_000
    length = 60 * span
    counts = silver.groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    slot = F.floor(F.col("at") / length)
    slots = F.when(F.col("at") - slot * length < span, F.array(slot - 1, slot)).otherwise(F.array(slot))
    spans = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(0, span - 1)
    busy = counts.withColumn("slot", F.explode(slots)).withColumn("within", F.sum("n").over(spans))
    return busy.filter(F.col("within") > limit).select("user_id").distinct()


def automated_traffic(silver: DataFrame, automated: DataFrame) -> DataFrame:
    """Per day: events and sessions, those of the ``automated`` users, and the share of sessions with a purchase with and without them."""
    marked = silver.join(automated.select("user_id", F.lit(True).alias("bot")), "user_id", "left").withColumn("bot", F.coalesce("bot", F.lit(False)))
    buys = F.col("event_type") == "purchase"
    sessions = marked.groupBy(utc_day("event_time").alias("date"), "user_session").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("bot").alias("bot_events"), F.max(buys).alias("buys"), F.max(buys & ~F.col("bot")).alias("human_buys")
    )
    human = F.col("events") > F.col("bot_events")
    return sessions.groupBy("date").agg(
        F.sum("events").alias("events"),
        F.sum("bot_events").alias("automated_events"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("bot_events") > 0).alias("automated_sessions"),
        (F.count_if("buys") / F.count(F.lit(1))).alias("conversion"),
        F.try_divide(F.count_if("human_buys"), F.count_if(human)).alias("human_conversion"),
    )
