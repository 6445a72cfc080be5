"""Repeated rows are found by a hash first and then compared in full."""

from conftest import events_frame

from shoplens.operators import quality


def test_repeated_rows_are_compared_only_where_their_hash_repeats(spark):
    # Made-up rows: copies with NULLs, NaN and zeros of both signs, and NULLs that only change places.
    def row(product, brand, price):
        return ("2024-01-01 10:00:00", "view", product, None, None, brand, price, "1", "s")

    rows = [row("a", None, float("nan"))] * 2 + [row("b", None, 0.0), row("b", None, -0.0), row("c", None, 1.0), row(None, "c", 1.0)]
    events = events_frame(spark, rows)
    repeated = quality.duplicate_events(events)
    assert "LeftSemi" in repeated._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["product_id"], r["copies"]) for r in repeated.collect()} == {("a", 2), ("b", 2)}
    report = quality.quality_report(events)
    assert "LeftSemi" in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.first()["repeated_rows"] == 2 and report.first()["bad_prices"] == 4
