"""What is kept between runs follows its inputs and never changes under a reader."""

from __future__ import annotations

import datetime as dt

from barwise.functions.numeric import round_half_away
from barwise.schemas import BAR_FETCHES
from barwise.sources.storage import files_key, materialize, run_path, shared_root


def test_key_follows_files_and_parameters(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/a.parquet")
    first = files_key(spark, str(tmp_path), ["a"], "2020")
    assert first == files_key(spark, str(tmp_path), ["a"], "2020")
    assert first != files_key(spark, str(tmp_path), ["a"], "2021")
    spark.range(500).write.mode("overwrite").parquet(f"{tmp_path}/a.parquet")
    assert first != files_key(spark, str(tmp_path), ["a"], "2020")


def test_folder_is_not_the_context_s_own(spark):
    assert shared_root(spark) != spark.sparkContext.getCheckpointDir()


def test_results_outlive_later_runs(spark):
    first = materialize(spark.range(3), run_path(spark, "numbers"))
    second = materialize(spark.range(5), run_path(spark, "numbers"))
    assert (first.count(), second.count()) == (3, 5)


def test_large_values_survive_rounding(spark):
    values = spark.createDataFrame([(1.5e18,), (1.005,), (-2.5,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in values.select(round_half_away("v", 2)).collect()] == [1.5e18, 1.01, -2.5, None, None]


def test_facts_join_a_stored_table_of_ids(spark, tmp_path):
    from barwise.plans.star import stored_star
    from barwise.sources.tables import Inputs

    days = [dt.date(2023, 1, 2) + dt.timedelta(i) for i in range(90)]
    fetched = dt.datetime(2024, 1, 1)
    rows = [("^A", d, 9.0 + d.day, 9.0, 9.0, 9.0 + d.day, 1.0, 0.0, 0.0, fetched) for d in days]
    inputs = Inputs(
        fetches=spark.createDataFrame(rows, BAR_FETCHES),
        tickers=spark.createDataFrame([("A B", "^A")], "index_name string, ticker string"),
        meta=spark.createDataFrame([("A_B", "US", None)], "file_key string, country string, category string"),
        dim=spark.createDataFrame([], "index_id long, index_name string, country string, category string"),
    )
    star = stored_star(spark, inputs, str(tmp_path / "star"))
    assert any("/series_ids/" in f for f in star.ohlcv.inputFiles())
    assert {r["index_id"] for r in star.ohlcv.collect()} == {1}
