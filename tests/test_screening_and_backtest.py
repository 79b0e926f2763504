"""Impossible bars and the moving average backtest on small tables with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise.operators.analytics import sma_trend_backtest
from barwise.operators.cleaning import broken_rules
from barwise.plans import bars as bar_jobs


def test_rules_that_bars_break(spark):
    bars = [
        (10.0, 12.0, 9.0, 11.0, 5.0, []),
        (10.0, 10.0, 10.0, 10.0, 0.0, []),
        (None, None, None, None, None, []),
        (10.0, 12.0, 9.0, 0.0, 5.0, ["price", "low"]),
        (10.0, 8.0, None, None, -1.0, ["high", "volume"]),
        (None, 8.0, 9.0, None, 1.0, ["high"]),
    ]
    made = spark.createDataFrame(bars, "open double, high double, low double, close double, volume double, want array<string>")
    assert all(r["broken"] == r["want"] for r in broken_rules(made).collect())


def test_each_bar_is_in_one_of_two_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    good, bad = bar_jobs.screened_bars(spark, root)
    rows = bar_jobs.ingest_bars(spark, root)
    assert good.columns == rows.columns
    both = good.unionByName(bad.select(good.columns))
    assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()


def test_backtest_acts_on_the_day_before(spark):
    rows = [  # short average, long average, return of the day
        (2.0, 1.0, 0.5),  # the first row is no day
        (1.0, 2.0, 0.1),  # in
        (2.0, 1.0, -0.5),
        (2.0, 1.0, -0.2),  # in again
        (1.0 + 1e-12, 1.0, -1.0),  # in; a faulty return
        (2.0, 1.0, 1.0),  # averages were equal
    ]
    made = [("a", dt.date(2024, 1, i + 1), *r) for i, r in enumerate(rows)] + [("b", dt.date(2024, 1, 1), 2.0, 1.0, 0.1)]
    schema = "index_name string, date date, sma_20 double, sma_50 double, daily_return double"
    (found,) = sma_trend_backtest(spark.createDataFrame(made, schema)).collect()
    trend, hold = 1.1 * 0.8, 1.1 * 0.5 * 0.8 * 2.0
    want = ("a", 5, 3, 2, trend - 1, hold - 1, -20.0, -60.0)
    assert tuple(found) == (*want[:4], *map(pytest.approx, want[4:]))
