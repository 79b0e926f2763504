"""The streamed bar table on made-up fetches landed out of order, with a restart."""

from __future__ import annotations

import datetime as dt

from barwise.schemas import BAR_FETCHES
from barwise.sources.bar_table import BarTable
from barwise.sources.storage import PartedTable
from barwise.streaming.bar_table import start_bar_upsert

D = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, 21, 0)


def _rows(*specs):
    return [("^A", D + dt.timedelta(days=d), c, c, c, c, 1.0, 0.0, 0.0, T0 + dt.timedelta(hours=h)) for d, c, h in specs]


def test_stream_upsert_survives_restart_and_late_fetches(spark, tmp_path):
    source, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    table = BarTable(spark, str(tmp_path / "table"))

    def land(rows):
        spark.createDataFrame(rows, BAR_FETCHES).coalesce(1).write.mode("append").parquet(source)

    land(_rows((0, 10.0, 5), (1, 20.0, 5)))
    land(_rows((0, 11.0, 1)))  # an older fetch arriving late: must not win
    start_bar_upsert(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(_rows((1, 21.0, 9), (2, float("nan"), 9)))  # a revision and a NaN close
    start_bar_upsert(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_bar_upsert(spark, source, table, checkpoint).awaitTermination()  # nothing new: no change
    got = sorted((r["date"], r["close"]) for r in table.read().collect())
    assert got == [(D, 10.0), (D + dt.timedelta(days=1), 21.0), (D + dt.timedelta(days=2), None)]


def test_only_periods_with_news_are_rewritten(spark, tmp_path):
    table = BarTable(spark, str(tmp_path / "table"), period="month")

    def apply(*specs):
        table.upsert(spark.createDataFrame(_rows(*specs), BAR_FETCHES))
        return {p.parent.name: p.name for p in (tmp_path / "table" / "rows").glob("period=*/*.parquet")}

    first = apply((0, 1.0, 5), (40, 2.0, 5))
    assert apply((0, 9.0, 5), (40, 9.0, 4)) == first  # nothing is newer
    second = apply((41, 3.0, 5))
    assert second["period=2024-03-01"] == first["period=2024-03-01"]
    assert second["period=2024-04-01"] != first["period=2024-04-01"]
    assert sorted(r["close"] for r in table.read().collect()) == [1.0, 2.0, 3.0]


def test_news_is_merged_once_there_is_as_much_of_it_as_of_bars(spark, tmp_path):
    table = BarTable(spark, str(tmp_path / "table"))

    def apply(*specs):
        table.upsert(spark.createDataFrame(_rows(*specs), BAR_FETCHES))
        files = {p.name for p in (tmp_path / "table" / "rows").glob("period=*/*.parquet")}
        return files, sorted((r["date"] - D).days * 100 + r["close"] for r in table.read().collect())

    first, _ = apply((0, 1.0, 5), (1, 2.0, 5), (2, 3.0, 5))
    files, closes = apply((1, 7.0, 6))
    assert files == first and closes == [1.0, 107.0, 203.0]
    files, closes = apply((1, 6.0, 5), (2, 8.0, 6))  # the first is older than the news
    assert files == first and closes == [1.0, 107.0, 208.0]
    files, closes = apply((3, 9.0, 6))
    assert not files & first and closes == [1.0, 107.0, 208.0, 309.0]
    assert table.aside.read().isEmpty()


def test_unfinished_change_is_finished(spark, tmp_path, monkeypatch):
    table = BarTable(spark, str(tmp_path / "table"))
    table.upsert(spark.createDataFrame(_rows((0, 1.0, 5)), BAR_FETCHES))
    with monkeypatch.context() as stopped:  # a run that ends before its rows are in place
        stopped.setattr(PartedTable, "_put_in_place", lambda self: None)
        table.upsert(spark.createDataFrame(_rows((1, 2.0, 5)), BAR_FETCHES))
    table.upsert(spark.createDataFrame(_rows((40, 3.0, 5)), BAR_FETCHES))
    assert sorted(r["close"] for r in table.read().collect()) == [1.0, 2.0, 3.0]


def test_alert_stream_retracts_and_adds_after_revisions(spark, tmp_path):
    from pyspark.sql import functions as F

    from barwise.functions.numeric import round_half_away
    from barwise.operators import cleaning, indicators
    from barwise.sources import vendor
    from barwise.streaming.rsi_alerts import AlertTable, start_rsi_alerts

    source, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    table = AlertTable(spark, str(tmp_path / "alerts"))
    tickers = spark.createDataFrame([("Test Index", "^T"), ("Other", "^O")], "index_name string, ticker string")
    meta = spark.createDataFrame([("Test_Index", "US", None)], "file_key string, country string, category string")
    days = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(120)]
    days = [d for d in days if d.weekday() < 5][:80]

    def fetches(closes, hours):
        return [
            ("^T", d, c, c, c, c, 1.0, 0.0, 0.0, T0 + dt.timedelta(hours=hours)) for d, c in zip(days, closes)
        ]

    rising = [100.0 + i for i in range(80)]
    revised = rising[:60] + [150.0 - 3 * i for i in range(20)]  # a late revision turns the tail down

    def land(rows):
        spark.createDataFrame(rows, BAR_FETCHES).coalesce(1).write.mode("append").parquet(source)

    land(fetches(rising, 1))
    start_rsi_alerts(spark, source, table, tickers, meta, checkpoint).awaitTermination()
    before = {r["date"] for r in table.read().collect()}
    land(fetches(revised, 2))
    start_rsi_alerts(spark, source, table, tickers, meta, checkpoint).awaitTermination()
    got = sorted((r["index_name"], r["date"], r["rsi"], r["rsi_signal"]) for r in table.read().collect())

    bars = vendor.merge_bar_fetches(spark.createDataFrame(fetches(rising, 1) + fetches(revised, 2), BAR_FETCHES))
    raw = vendor.series_bars(bars, tickers)
    feats = indicators.compute_features(cleaning.clean_bars(raw))
    want = sorted(
        ("Test Index", r["date"], r["rsi"], r["rsi_signal"])
        for r in feats.where(F.col("rsi_signal").isin("Overbought", "Oversold"))
        .select("date", round_half_away("rsi", 2).alias("rsi"), "rsi_signal")
        .collect()
    )
    assert got == want
    assert before - {d for _, d, _, _ in got}  # some alerts were retracted
    assert any(s == "Oversold" for *_, s in got)  # and new ones appeared


def test_alerts_follow_a_revision_that_leaves_the_merged_bars_alone(spark, tmp_path):
    from barwise.streaming.rsi_alerts import AlertTable

    table = AlertTable(spark, str(tmp_path / "alerts"))
    tickers = spark.createDataFrame([("Test Index", "^A")], "index_name string, ticker string")
    meta = spark.createDataFrame([("Test_Index", "US", None)], "file_key string, country string, category string")

    def apply(*specs):
        table.apply(spark.createDataFrame(_rows(*specs), BAR_FETCHES), tickers, meta)
        files = {p.name for p in (tmp_path / "alerts" / "bars" / "rows").glob("period=*/*.parquet")}
        return files, {(r["date"], r["rsi_signal"]) for r in table.read().collect()}

    last = D + dt.timedelta(days=119)  # a Friday
    first, alerts = apply(*[(i, 100.0 + i, 1) for i in range(120)])
    assert (last, "Overbought") in alerts
    files, alerts = apply(*[(i, 300.0 - 2 * i, 2) for i in range(90, 120)])
    assert files == first and (last, "Oversold") in alerts and (last, "Overbought") not in alerts
