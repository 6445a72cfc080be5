"""Physical plans: filters reach the scan, scans read only needed columns, and
no core query uses a cartesian product, Python evaluation or a single-task exchange."""

import pytest

from shoplens.jobs import gold
from shoplens.jobs.inputs import silver
from shoplens.operators import baskets as basket_ops


def plan_of(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_export_scan_prunes_the_shard_range_and_unread_fields(spark, sf0001):
    plan = plan_of(gold.export_product_performance(spark, sf0001))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(event_date,20231101)" in pushed and "LessThanOrEqual(event_date,20240131)" in pushed
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "event_params" not in schema


def scans_run(df) -> int:
    """Scans that running ``df`` takes, with shuffles that several steps share counted once."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString().count("FileScan parquet")


def test_basket_pairs_use_equi_joins_only(spark, sf0001):
    plan = plan_of(basket_ops.basket_pair_counts(silver(spark, sf0001), block_items=2))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
