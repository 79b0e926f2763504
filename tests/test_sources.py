"""Vendor fetches, cleaning and the landed raw folder on small made-up rows."""

from __future__ import annotations

import datetime as dt

from barwise.operators import cleaning
from barwise.sources import vendor

FETCH_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, "
    "volume double, dividends double, stock_splits double, fetched_at timestamp"
)
D = dt.date(2024, 3, 1)  # a Friday
T0 = dt.datetime(2024, 3, 1, 21, 0)


def _fetch(ticker, date, close, fetched, volume=10.0, high=None):
    return (ticker, date, close, high if high is not None else close, close, close, volume, 0.0, 0.0, fetched)


def test_latest_fetch_wins_and_keeps_its_nulls(spark):
    rows = [
        _fetch("^A", D, 10.0, T0),
        _fetch("^A", D, 11.0, T0 + dt.timedelta(days=2), volume=None),  # revised, volume now NULL
        _fetch("^A", D, 11.0, T0 + dt.timedelta(days=2), volume=None),  # landed twice
        _fetch("^A", D, 9.0, T0 - dt.timedelta(days=1)),  # older, arrives any time
        _fetch("^B", D, float("nan"), T0),  # NaN is read as NULL
    ]
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    got = {(r["ticker"]): r for r in vendor.merge_bar_fetches(fetches).collect()}
    assert got["^A"]["close"] == 11.0 and got["^A"]["volume"] is None
    assert got["^A"]["fetched_at"] == T0 + dt.timedelta(days=2)
    assert got["^B"]["close"] is None
    assert len(got) == 2


def test_ingest_keeps_configured_tickers_in_range(spark):
    rows = [
        _fetch("^A", D, 10.0, T0),
        _fetch("^A", dt.date(2018, 12, 28), 10.0, T0),  # before the range
        _fetch("^A", dt.date(2024, 12, 31), 10.0, T0),  # end date is excluded
        _fetch("^Z", D, 10.0, T0),  # not configured
    ]
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    tickers = spark.createDataFrame(
        [("Alpha Index", "^A"), ("Alpha Copy", "^A"), ("Dirty", "^a ")], "index_name string, ticker string"
    )
    got = sorted((r["index_name"], r["date"]) for r in vendor.ingest_bars(fetches, tickers).collect())
    assert got == [("Alpha Copy", D), ("Alpha Index", D)]


def test_clean_bars_order_of_steps(spark):
    sat, sun, mon = D + dt.timedelta(days=1), D + dt.timedelta(days=2), D + dt.timedelta(days=3)
    bars = spark.createDataFrame(
        [
            ("s", D, 1.0, 1.0, 1.0, 1.0, 2.7),
            ("s", sat, 2.0, 2.0, 2.0, 2.0, None),  # weekend price fills Monday
            ("s", sun, None, None, None, None, 5.0),  # empty bar: dropped, never fills
            ("s", mon, None, 3.0, None, None, -1.5),
        ],
        "index_name string, date date, open double, high double, low double, close double, volume double",
    )
    got = cleaning.clean_bars(bars).orderBy("date").collect()
    assert [r["date"] for r in got] == [D, mon]
    assert (got[0]["volume"], got[1]["volume"]) == (2, -1)
    assert (got[1]["open"], got[1]["high"], got[1]["close"]) == (2.0, 3.0, 2.0)
