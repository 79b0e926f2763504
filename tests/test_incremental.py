"""Incremental extension and revision backfill equal a full recompute."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import cleaning, incremental, indicators
from barwise.sources import vendor
from barwise.sources.tables import Inputs

from conftest import same_rows


def test_append_after_cutoff_equals_full_recompute(spark, data_dir):
    inputs = Inputs.read(spark, f"{data_dir}/sf0.001")
    clean = cleaning.clean_bars(vendor.ingest_bars(inputs.fetches, inputs.tickers)).cache()
    cutoff = dt.date(2023, 12, 31)
    full = indicators.compute_features(clean)
    stored = indicators.compute_features(clean.where(F.col("date") <= cutoff))
    fresh = incremental.append_features(stored, clean, cutoff)
    want = full.where(F.col("date") > cutoff)
    assert fresh.columns == want.columns
    assert same_rows(fresh.collect(), want.collect(), rel=1e-7)


def test_backfill_only_changed_series(spark, data_dir):
    inputs = Inputs.read(spark, f"{data_dir}/sf0.001")
    as_of = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    changed = vendor.revised_series(inputs.fetches, inputs.tickers, as_of)
    raw = vendor.ingest_bars(inputs.fetches, inputs.tickers)
    rows = incremental.backfill_revised(raw, changed)
    full = indicators.compute_features(cleaning.clean_bars(raw))
    want = full.join(changed, "index_name").where(F.col("date") >= F.col("first_changed"))
    assert same_rows(rows.collect(), want.select(rows.columns).collect(), rel=1e-9)
    old = vendor.ingest_bars(inputs.fetches.where(F.col("fetched_at") < F.lit(as_of)), inputs.tickers)
    diff = raw.exceptAll(old).select("index_name").distinct()
    assert sorted(r[0] for r in diff.collect()) == sorted(r[0] for r in changed.select("index_name").collect())


def test_append_derives_clean_bars_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Two series, one of which begins after the cutoff.
    days = spark.range(120).select(F.expr("date_add(date'2023-10-01', int(id))").alias("date"), F.expr("100 + id % 7D").alias("close"))
    series = spark.createDataFrame([("a", "2023-10-01"), ("b", "2023-12-02")], "index_name string, first string")
    clean = series.join(F.broadcast(days), F.expr("date >= first"))
    clean = clean.selectExpr("index_name", "date", "close open", "close high", "close low", "close", "0L volume").cache()
    cutoff = dt.date(2023, 12, 1)
    stored = indicators.compute_features(clean.where(F.col("date") <= cutoff))
    fresh = incremental.append_features(stored, clean.mapInArrow(counted, clean.schema), cutoff).collect()
    want = indicators.compute_features(clean).where(F.col("date") > cutoff)
    assert same_rows(fresh, want.collect(), rel=1e-7)
    assert {r["index_name"] for r in fresh} == {"a", "b"} and seen.value == clean.count()
