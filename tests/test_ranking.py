"""Distributed global ranking equals a single-partition window rank."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.functions.ranking import global_rank


def test_global_rank_matches_window_rank(spark):
    rows = [(f"s{i % 37}", float((i * 7919) % 23)) for i in range(500)] + [("null", None)]
    df = spark.createDataFrame(rows, "name string, v double").repartition(7)
    order = [F.col("v").desc_nulls_first()]
    got = global_rank(df, order, "r", kind="rank").select("name", "v", "r")
    want = df.select("name", "v", F.rank().over(Window.orderBy(*order)).alias("r"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_global_row_number_with_offset_is_dense(spark):
    df = spark.createDataFrame([(f"name{i:04d}",) for i in range(300)], "name string").repartition(5)
    got = global_rank(df, [F.col("name")], "id", kind="row_number", offset=41)
    ids = sorted((r["name"], r["id"]) for r in got.collect())
    assert [i for _, i in ids] == list(range(42, 342))
