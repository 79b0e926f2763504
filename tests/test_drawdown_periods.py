"""Drawdown periods of hand-made closes."""

from __future__ import annotations

import datetime as dt

from barwise.operators.analytics import drawdown_periods


def test_peak_trough_and_recovery(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 9)]
    closes = {"A": [100.0, 120.0, 90.0, 108.0, 130.0, 117.0], "B": [5.0, 4.0, 4.0, 5.0, 3.0], "C": [None, 1.0, 2.0]}
    rows = [(name, i, d, c) for i, (name, cs) in enumerate(closes.items()) for d, c in zip(day, cs)]
    df = spark.createDataFrame(rows, "index_name string, index_id long, date date, close double")
    got = sorted(tuple(r) for r in drawdown_periods(df).collect())
    assert got == [
        ("A", day[1], day[2], day[4], 2, -25.0),
        ("A", day[4], day[5], None, 1, -10.0),
        ("B", day[0], day[1], day[3], 2, -20.0),
        ("B", day[3], day[4], None, 1, -40.0),
    ]
