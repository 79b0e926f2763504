"""Jobs about gaps, crossovers, restatements and chosen indexes on small tables with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import reports
from barwise.operators.analytics import rsi_crossover_outcomes
from barwise.operators.dashboard import dashboard_selection, kpi_summary
from barwise.operators.refetch import refetch_plan
from barwise.operators.reports import report_restatements
from barwise.plans import warehouse as wh_jobs
from barwise.plans.star import star_sql
from conftest import duck, same_rows

D = dt.date


def test_gaps_across_weekends_are_one_range(spark):
    start, end = D(2024, 6, 1), D(2024, 6, 18)  # Saturday to Tuesday
    week = [D(2024, 6, d) for d in (3, 4, 5, 6, 7, 10, 11, 12, 13, 14, 17)]
    bars = [("full", d, 1.0) for d in week]
    bars += [("gaps", d, 1.0) for d in week if d.day not in (3, 7, 10, 13)] + [("gaps", D(2024, 6, 8), 1.0)]
    bars += [("gaps", D(2024, 6, 13), None)]  # a bar without prices
    made = spark.createDataFrame(bars, "index_name string, date date, close double")
    made = made.select("*", *[F.col("close").alias(c) for c in ("open", "high", "low")])
    names = [("full", "F"), ("gaps", "G"), ("none", "N"), ("also none", "N")]
    found = refetch_plan(made, spark.createDataFrame(names, "index_name string, ticker string"), start, end)
    assert sorted(map(tuple, found.collect())) == [
        ("also none", "N", D(2024, 6, 3), D(2024, 6, 18), 11),
        ("gaps", "G", D(2024, 6, 3), D(2024, 6, 4), 1),
        ("gaps", "G", D(2024, 6, 7), D(2024, 6, 11), 2),
        ("gaps", "G", D(2024, 6, 13), D(2024, 6, 14), 1),
        ("none", "N", D(2024, 6, 3), D(2024, 6, 18), 11),
    ]


def test_crossovers_at_both_ends_of_a_series(spark):
    over, under, rest = "Overbought", "Oversold", "Neutral"
    signals = [over, over, rest, over, None, under, under, over]
    closes = [1.0, 2.0, 4.0, 8.0, 0.0, 4.0, 2.0, 1.0]
    rows = [("a", 1, D(2024, 1, i + 1), c, s) for i, (c, s) in enumerate(zip(closes, signals))]
    rows += [("b", 2, D(2024, 1, 1), 1.0, over), ("b", 2, D(2024, 1, 2), 1.0, over)]
    loaded = spark.createDataFrame(rows, "index_name string, index_id long, date date, close double, rsi_signal string")
    found = sorted(map(tuple, rsi_crossover_outcomes(loaded, rows_ahead=2).collect()))
    usual = (3.0 + 3.0 - 1.0 - 0.5 - 0.75) / 5  # the row with a close of 0 and the last two have no outcome
    assert found == [("a", over, 2, 1, -0.5, pytest.approx(usual)), ("a", under, 1, 1, -0.75, pytest.approx(usual))]


def test_only_changed_months_are_restated(spark):
    schema = "index_name string, month date, avg_volatility double, avg_daily_return double, total_monthly_return double"
    jan, feb, mar = D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)
    old = [("a", jan, 0.1, 0.2, 0.3), ("a", feb, None, 0.2, 0.3), ("b", jan, None, 0.1, 0.1), ("c", jan, 1.0, 1.0, 1.0)]
    new = [("a", jan, 0.1, 0.2, 0.4), ("a", feb, 0.1, 0.2, 0.3), ("b", jan, None, 0.1, 0.1), ("a", mar, 1.0, 1.0, 1.0)]
    found = report_restatements(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("a", jan, 0.1, 0.1, 0.2, 0.2, 0.3, 0.4),
        ("a", feb, None, 0.1, 0.2, 0.2, 0.3, 0.3),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatements_equal_two_reports(spark, data_dir, scale):
    root, summaries = f"{data_dir}/{scale}", []
    for fetched in ("fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'", "true"):
        con = duck(root)
        con.execute(f"CREATE OR REPLACE VIEW bar_fetches AS SELECT * FROM '{root}/bar_fetches.parquet' WHERE {fetched}")
        rows = con.execute(star_sql(reports.MONTHLY_SUMMARY_SQL)).fetchall()
        summaries.append({r[:2]: r[2:] for r in rows})
    then, now = summaries
    want = [(*k, *(x for both in zip(then[k], now[k]) for x in both)) for k in then.keys() & now.keys() if then[k] != now[k]]
    assert want and same_rows(wh_jobs.report_restatements(spark, root).collect(), want, rel=1e-7)


def test_restatements_store_no_second_load(spark, tmp_path, monkeypatch):
    early, late = (dt.datetime(y, 1, 15, tzinfo=dt.timezone.utc) for y in (2023, 2024))
    days = [d for i in range(120) if (d := dt.date(2022, 3, 1) + dt.timedelta(i)).weekday() < 5]
    bars = [("T", d, *[100.0 + i % 7] * 4, 10.0, 0.0, 0.0, early) for i, d in enumerate(days)]
    bars.append(("T", days[-1], *[150.0] * 4, 10.0, 0.0, 0.0, late))
    names = "ticker string, date date, open double, high double, low double, close double, volume double"
    tables = {
        "bar_fetches": (bars, f"{names}, dividends double, stock_splits double, fetched_at timestamp"),
        "index_tickers": ([("One", "T")], "index_name string, ticker string"),
        "index_meta": ([("One", "US", "c")], "file_key string, country string, category string"),
        "index_dim": ([], "index_id long, index_name string, country string, category string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    loads, stored = [], wh_jobs.stored_star
    monkeypatch.setattr(wh_jobs, "stored_star", lambda *a: loads.append(a) or stored(*a))
    found = wh_jobs.report_restatements(spark, str(tmp_path)).collect()
    assert [(r["index_name"], r["month"]) for r in found] == [("One", days[-1].replace(day=1))]
    assert len(loads) == 1


def test_dashboard_of_any_names_and_period(spark, data_dir):
    star = wh_jobs._star(spark, f"{data_dir}/odd")
    loaded = star.loaded().checkpoint()
    names = [r[0] for r in loaded.select("index_name").distinct().orderBy("index_name").limit(3).collect()]
    chosen = spark.createDataFrame([(names[0],), (names[2],), (names[2],), ("no such index",)], "index_name string")
    whole = {(r["index_name"], r["period"]): r for r in kpi_summary(loaded).collect()}
    for period in ("6M", "YTD", "1Y", "5Y"):
        found = dashboard_selection(loaded, chosen, period).collect()
        kpis = [(r["index_name"], r["point"], r["value"]) for r in found if r["visual"] == "kpi"]
        present = [n for n in (names[0], names[2]) if (n, period) in whole]
        measures = {p for _, p, _ in kpis}
        assert same_rows(kpis, [(n, m, whole[n, period][m]) for n in present for m in measures])
        assert len({(r["visual"], r["index_name"], r["point"]) for r in found}) == len(found)
    with pytest.raises(ValueError):
        dashboard_selection(loaded, chosen, "2Y")
