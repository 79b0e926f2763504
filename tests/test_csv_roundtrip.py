"""Raw bars survive a CSV round trip, names and doubles unchanged."""

from __future__ import annotations

import datetime as dt

from barwise.sources.csv_bars import read_bars_csv, write_bars_csv
from barwise.sources.storage import job_path, materialize


def test_csv_roundtrip_keeps_names_and_values(spark):
    names = ["S&P / Tech, Inc.", "Zürich 20 ", 'Quote "Q" 100%', "a=b_c"]
    rows = []
    for i, name in enumerate(names):
        rows.append((name, dt.date(2024, 1, 2), 4549.27001953125, 0.1 + 0.2, None, 1e-7, 123.5))
        rows.append((name, dt.date(2024, 1, 3), -0.0, 1.0, 2.0, 3.0, None))
    bars = spark.createDataFrame(
        rows,
        "index_name string, date date, open double, high double, low double, close double, volume double",
    )
    path = job_path(spark, "csv-test", "bars")
    write_bars_csv(bars, path)
    back = read_bars_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, bars.collect()), key=repr)


def test_partitioned_write_keeps_names(spark):
    df = spark.createDataFrame(
        [("S&P / Tech, Inc.", 1), ("Zürich 20 ", 2), ("x%2Fy", 3)], "index_name string, v int"
    )
    back = materialize(df, job_path(spark, "partition-test", "t"), partition_by="index_name")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
