"""Running totals, row numbers, lags and suffix minima that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, and adaptive execution cannot split a window. These functions cut
each group into slices by a value the caller derives from the order columns,
such as the day of a timestamp. Windows run within (group, slice); what a
slice needs from the others comes from one row per group and slice. There is
one plan for every group size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
# Ranges with about as many distinct values each that exact_quantiles cuts a column into.
VALUE_SLICES = 128


def _sliced(df: DataFrame, slice_by: Column) -> DataFrame:
    return df.withColumn(_SLICE, slice_by)


def _with_slice_values(rows: DataFrame, per_slice: DataFrame, group_cols: list[str]) -> DataFrame:
    """Joins one row per group and slice to all its rows; NULL groups and slices match too."""
    keys = [*group_cols, _SLICE]
    renamed = per_slice.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    match = [rows[k].eqNullSafe(renamed[f"_of_{k}"]) for k in keys]
    return rows.join(renamed, match).drop(*[f"_of_{k}" for k in keys])


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], sums: Mapping[str, Column], slice_by: Column
) -> DataFrame:
    """Adds one column per entry of ``sums``: the running sum of that
    expression over the rows of the same group up to and including this row,
    in ascending ``order_cols`` order.

    ``slice_by`` must never fall as the order columns rise. Rows tied on every
    order column are summed in an arbitrary order among themselves.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    tagged = _sliced(df, slice_by).withColumns({f"_v_{name}": expr for name, expr in sums.items()})
    local = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.withColumns({f"_local_{name}": F.sum(f"_v_{name}").over(local) for name in sums})
    totals = tagged.groupBy(*group_cols, _SLICE).agg(*[F.sum(f"_v_{name}").alias(f"_total_{name}") for name in sums])
    earlier = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, _SLICE, *[F.coalesce(F.sum(f"_total_{name}").over(earlier), F.lit(0)).alias(f"_offset_{name}") for name in sums]
    )
    joined = _with_slice_values(with_local, offsets, group_cols)
    return joined.select(*df.columns, *[(F.col(f"_offset_{name}") + F.col(f"_local_{name}")).alias(name) for name in sums])


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str, slice_by: Column) -> DataFrame:
    """Numbers the rows of each group 1..n in ``order_cols`` order (ties in any order)."""
    return running_totals(df, group_cols, order_cols, {name: F.lit(1).cast("long")}, slice_by)


def least_from_here(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column, name: str, slice_by: Column
) -> DataFrame:
    """Adds ``name``: the least non-NULL ``value`` over this row and every later
    row of its group, in ascending ``order_cols`` order (a suffix minimum).

    Each slice is read backwards with a running minimum, so the time is linear.
    """
    group_cols = list(group_cols)
    tagged = _sliced(df, slice_by).withColumn("_value", value)
    backwards = Window.partitionBy(*group_cols, _SLICE).orderBy(*[F.col(c).desc() for c in order_cols]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.withColumn("_local", F.min("_value").over(backwards))
    least = tagged.groupBy(*group_cols, _SLICE).agg(F.min("_value").alias("_least"))
    later = Window.partitionBy(*group_cols).orderBy(F.col(_SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = least.select(*group_cols, _SLICE, F.min("_least").over(later).alias("_later"))
    return _with_slice_values(with_local, after, group_cols).select(*df.columns, F.least("_local", "_later").alias(name))


def previous_row(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str], name: str, slice_by: Column
) -> DataFrame:
    """Adds ``name``: a struct of ``value_cols`` from the previous row of the same
    group in ascending ``order_cols`` order, NULL on a group's first row (a lag).

    A slice's first row takes the last row of the group's nearest earlier slice.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    tagged = _sliced(df, slice_by).withColumn("_values", F.struct(*value_cols))
    local = tagged.withColumn("_local", F.lag("_values").over(Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)))
    last = tagged.groupBy(*group_cols, _SLICE).agg(F.max_by("_values", F.struct(*order_cols)).alias("_last"))
    earlier = last.select(*group_cols, _SLICE, F.lag("_last").over(Window.partitionBy(*group_cols).orderBy(_SLICE)).alias("_earlier"))
    return _with_slice_values(local, earlier, group_cols).select(*df.columns, F.coalesce("_local", "_earlier").alias(name))


def value_cuts(value: Column) -> Column:
    """An aggregate: approximate quantiles of the numbers in ``value``, NaN left out, that cut them into even slices."""
    return F.percentile_approx(F.when(~F.isnan(value), value), [i / VALUE_SLICES for i in range(1, VALUE_SLICES)])


def value_slice(value: Column, cuts: Sequence[float]) -> Column:
    """How many of the ``cuts`` lie below the value; NaN is above all."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda cut: value > cut))


def exact_quantiles(
    df: DataFrame, columns: str | Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]] | list[float | None]:
    """Exact quantiles of the non-NULL values of one or more columns,
    interpolated linearly between the two nearest ranks (SQL ``percentile``).

    Equal values are counted first, so a frequent value is one row. Slices between
    approximate quantiles keep the ranking spread however skewed the values are;
    NaN ranks last. All columns are ranked in one pass (values are unpivoted to one column with the column
    name as group); only the values at the needed ranks -- two per probability
    and column -- reach the driver. Returns a list for one column name, else a
    dict of lists.
    """
    single = isinstance(columns, str)
    names = [columns] if single else list(columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in names])).alias("x")
    ).select("x.*").filter(F.col("v").isNotNull())
    counted = long.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n"))
    spans = {r["measure"]: r for r in counted.groupBy("measure").agg(F.sum("n").alias("n"), value_cuts(F.col("v")).alias("cuts")).collect()}
    plans, wanted, slice_by = {}, F.lit(False), F.lit(0)
    for c in names:
        n = spans[c]["n"] if c in spans else 0
        plans[c] = [(math.floor(p * (n - 1)), math.ceil(p * (n - 1)), p * (n - 1) - math.floor(p * (n - 1))) for p in probabilities] if n else []
        for rank in {r + 1 for lo, hi, _ in plans[c] for r in (lo, hi)}:
            wanted = wanted | ((F.col("measure") == c) & (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank))
        if n and spans[c]["cuts"]:
            slice_by = F.when(F.col("measure") == c, value_slice(F.col("v"), spans[c]["cuts"])).otherwise(slice_by)
    ranked = running_totals(counted, ["measure"], ["v"], {"upto": F.col("n")}, slice_by)
    picked = [(r["measure"], r["upto"] - r["n"], r["upto"], r["v"]) for r in ranked.filter(wanted).collect()]

    def at(column: str, rank: int) -> float:
        return next(v for measure, before, upto, v in picked if measure == column and before <= rank < upto)

    result = {}
    for c, plan in plans.items():
        values = []
        for lo, hi, frac in plan:
            a, b = at(c, lo), at(c, hi)
            values.append(float(a) if frac == 0 or a == b else float(a) + frac * (float(b) - float(a)))
        result[c] = values if plan else [None for _ in probabilities]
    return result[columns] if single else result
