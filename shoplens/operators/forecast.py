"""Daily revenue forecasts per category, with the model chosen by how it would have done in the four weeks before.

Each category is one row with its whole daily series, days without revenue included. The series is as
long as the calendar, not as the data, so all that follows is arithmetic on short arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum
from shoplens.operators.cohorts import purchases

DEFAULT_START = dt.date(2024, 5, 1)
HORIZON = 28

# Weeks of history that a forecast looks back on.
WEEKS = 8


def daily_series(silver: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """(category, series): the revenue of every day from the first purchase of all to the day before ``start``."""
    rows = purchases(silver).filter(F.to_date("event_time") < F.lit(start))
    rows = rows.select(F.col("category_L1").alias("category"), F.to_date("event_time").alias("date"), F.nanvl("price", F.lit(0.0)).alias("price"))
    daily = rows.groupBy("category", "date").agg(money_sum("price").alias("revenue"))
    first = daily.agg(F.min("date")).first()[0] or start
    place = F.datediff("date", F.lit(first)).cast("int")
    revenue = F.map_from_entries(F.collect_list(F.struct(place.alias("day"), F.col("revenue").alias("value"))))
    days = F.sequence(F.lit(0), F.lit(max((start - first).days - 1, 0)))
    return daily.groupBy("category").agg(revenue.alias("revenue")).select("category", F.transform(days, lambda i: F.coalesce(F.try_element_at("revenue", i), F.lit(0.0))).alias("series"))


def sales_forecast(silver: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Revenue per category and day from 28 days before ``start`` to 27 days after it.

    Forecasts for the days before ``start`` (is_backtest) use only purchases made before all of them, and stand beside the
    ``actual`` revenue. For each category the candidate forecast with the least absolute error over the 28 days before
    the forecast's first day is taken. Purchases without a category are a category of their own.
    """
    series = daily_series(silver, start)
    size = F.size("series")
    # Three forecasts of 28 days each; the first only serves to choose the candidate for the second.
    ends = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.struct(i.alias("number"), (size - HORIZON * (2 - i)).alias("end")))
    days = series.select("category", "series", F.explode(ends).alias("origin")).select("category", "series", "origin.*", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead"))
    days = days.withColumn("day", F.col("end") + F.col("ahead")).withColumn("actual", F.when(F.col("number") < 2, F.coalesce(F.get("series", "day"), F.lit(0.0))))
    candidates = candidate_forecasts(F.col("series"), F.col("end"), F.col("day"))
    days = days.withColumns(candidates)
    before = Window.partitionBy("category").orderBy("number").rangeBetween(-1, -1)
    errors = [F.struct(F.coalesce(F.sum(F.abs(F.col(name) - F.col("actual"))).over(before), F.lit(0.0)).alias("error"), F.lit(k).alias("order"), F.col(name).alias("forecast")) for k, name in enumerate(candidates)]
    chosen = days.withColumn("best", F.least(*errors)).filter(F.col("number") > 0)
    return chosen.select(
        F.date_add(F.lit(start), (F.col("day") - F.size("series")).cast("int")).alias("date"), "category", (F.col("number") == 1).alias("is_backtest"), F.col("best.forecast").alias("forecast"), "actual"
    )


def candidate_forecasts(series: Column, end: Column, day: Column) -> dict[str, Column]:
    """Forecasts of ``day`` from the days of ``series`` before ``end``: levels of all recent days and of the same weekday."""
    first = F.greatest(end - 7 * WEEKS, F.lit(0))
    recent = F.when(end > 0, F.slice(series, first + 1, F.greatest(end - first, F.lit(0)))).otherwise(F.array(F.lit(0.0)))
    weekday = F.filter(recent, lambda _, i: (first + i) % 7 == day % 7)
    weekday = F.when(F.size(weekday) > 0, weekday).otherwise(recent)
    return {"median": _median(recent), "mean": _mean(recent), "weekday_median": _median(weekday), "blend": (_mean(weekday) + 3 * _mean(recent)) / 4}


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    low, high = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2
