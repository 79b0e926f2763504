"""The feature store after appends and revisions holds what a full recompute gives."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barwise.operators import cleaning, indicators
from barwise.plans.bars import append_new_dates, backfill_revisions
from barwise.schemas import FEATURE_COLUMNS, FEATURES
from barwise.sources import vendor
from barwise.sources.feature_store import FeatureStore
from barwise.sources.tables import Inputs

from conftest import same_rows

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def features(inputs, fetched="true", dated="true"):
    clean = cleaning.clean_bars(vendor.ingest_bars(inputs.fetches.where(fetched), inputs.tickers))
    return indicators.compute_features(clean.where(dated)).select(*FEATURE_COLUMNS)


def files(path) -> dict[str, int]:
    """Time of the last change of each data file."""
    found = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_append_and_revision_equal_full_recompute(spark, data_dir, tmp_path):
    for scale in ("sf0.001", "odd"):
        root, cutoff = f"{data_dir}/{scale}", dt.date(2023, 12, 31)
        inputs, path = Inputs.read(spark, root), f"{tmp_path}/{scale}"
        store = FeatureStore(spark, path, buckets=3)
        old = features(inputs, F.col("fetched_at") < F.lit(AS_OF), F.col("date") <= F.lit(cutoff))
        store.replace(old, old.groupBy("index_name").agg(F.min("date").alias("first_date")))
        before = files(path)

        # New dates leave the files of earlier years alone, and a second run gives the same store.
        for _ in range(2):
            append_new_dates(spark, root, store, cutoff)
            after = files(path)
            assert before and all(after[f] == t for f, t in before.items())
        backfill_revisions(spark, root, store, AS_OF)
        assert same_rows(store.read().collect(), features(inputs).collect(), rel=1e-7)


def test_replace_touches_only_its_partitions(spark, tmp_path):
    def rows(*keys):
        made = spark.createDataFrame(keys, "index_name string, date string, close double")
        made = made.withColumn("date", F.to_date("date"))
        return made.select(*[F.col(c) if c in made.columns else F.lit(None).alias(c) for c in FEATURE_COLUMNS])

    def since(name, date):
        return spark.createDataFrame([(name, date)], "index_name string, first_date string").withColumn(
            "first_date", F.to_date("first_date")
        )

    store = FeatureStore(spark, f"{tmp_path}/store", buckets=64)
    stored = [("a", "2020-05-01", 1.0), ("a", "2021-05-01", 2.0), ("a", "2022-05-01", 3.0), ("b", "2021-05-01", 4.0)]
    first = rows(*stored)
    store.replace(first, first.groupBy("index_name").agg(F.min("date").alias("first_date")))
    before = files(store.path)
    # The series loses its last year altogether: that partition has nothing left but must not keep the old row.
    store.replace(rows(("a", "2021-06-01", 9.0)), since("a", "2021-01-01"))
    found = {(r["index_name"], str(r["date"]), r["close"]) for r in store.read().collect()}
    assert found == {("a", "2020-05-01", 1.0), ("a", "2021-06-01", 9.0), ("b", "2021-05-01", 4.0)}
    kept = {f for f, t in files(store.path).items() if before.get(f) == t}
    assert len(kept) == 2


def test_first_rows_are_derived_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    names = spark.range(100).select(F.concat(F.lit("s"), "id").alias("index_name"))
    rows = names.select(
        *[(F.lit("2020-05-01") if f.name == "date" else F.col("index_name") if f.name == "index_name" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEATURES]
    ).mapInArrow(counted, FEATURES)
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.replace(rows, rows.groupBy("index_name").agg(F.min("date").alias("first_date")))
    assert (store.read().count(), seen.value) == (100, 100)
