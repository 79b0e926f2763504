"""Jobs from vendor fetches to raw bars, clean bars and indicators.

Each job takes ``(spark, root)``, ``root`` being the folder of the input
tables, and returns a DataFrame.  Jobs that publish a dataset write it under
the shared checkpoint folder (``sources.storage.job_path``), replacing their
earlier output, and return the rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import END_DATE, PRICE_COLUMNS, REVISION_AS_OF, START_DATE
from barwise.operators import cleaning, incremental, indicators, refetch
from barwise.sources import vendor
from barwise.sources.bar_table import BarTable
from barwise.sources.csv_bars import read_bars_csv, write_bars_csv
from barwise.sources.feature_store import FeatureStore
from barwise.sources.storage import input_scope, job_path, materialize, run_path
from barwise.sources.tables import Inputs, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return vendor.ingest_bars(read_table(spark, root, "bar_fetches"), read_table(spark, root, "index_tickers"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bars(_raw(spark, root))


def select_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch of a configured ticker in the date range, tagged with its series."""
    return vendor.select_universe(
        read_table(spark, root, "bar_fetches"), read_table(spark, root, "index_tickers")
    )


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars per series (latest fetch wins), written partitioned by series."""
    return materialize(_raw(spark, root), run_path(spark, "raw_bars"), partition_by="index_name")


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges that the vendor should be asked for again, per configured series."""
    return refetch.refetch_plan(_raw(spark, root), read_table(spark, root, "index_tickers"))


def merge_bar_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every fetch into the stored ticker/date bar table; a rerun changes nothing."""
    table = BarTable(spark, job_path(spark, "latest_bars", input_scope(root)))
    table.upsert(read_table(spark, root, "bar_fetches"))
    return table.read()


def screened_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Raw bars to go on to cleaning, and those that cannot be true, with the rules they break.

    Both are written in one pass, to a folder each.
    """
    judged = cleaning.broken_rules(_raw(spark, root)).withColumn("bad", F.size("broken") > 0)
    path = run_path(spark, "screened_bars")
    judged.write.partitionBy("bad").parquet(path)
    stored = spark.read.schema(judged.schema).parquet(path)
    return stored.where("not bad").drop("broken", "bad"), stored.where("bad").drop("bad")


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars that cannot be true, one row for each rule that they break."""
    _, bad = screened_bars(spark, root)
    return bad.select("index_name", "date", F.explode("broken").alias("rule"), *PRICE_COLUMNS, "volume")


def drop_empty_bars(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_empty_bars(_raw(spark, root))


def forward_fill_prices(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.forward_fill_prices(_raw(spark, root))


def drop_weekends(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_weekends(_raw(spark, root))


def coerce_bar_types(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_bar_types(_raw(spark, root))


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars, written to their own path (never over the raw bars)."""
    return materialize(_clean(spark, root), run_path(spark, "clean_bars"))


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return indicators.daily_return(_clean(spark, root))


def sma_20(spark: SparkSession, root: str) -> DataFrame:
    return indicators.sma(_clean(spark, root), 20)


def sma_50(spark: SparkSession, root: str) -> DataFrame:
    return indicators.sma(_clean(spark, root), 50)


def volatility_7d(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volatility(_clean(spark, root), 7)


def volatility_30d(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volatility(_clean(spark, root), 30)


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return indicators.gain_loss(_clean(spark, root))


def ewm_mean(spark: SparkSession, root: str) -> DataFrame:
    return indicators.ewm_mean(_clean(spark, root))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi(_clean(spark, root))


def rsi_signal(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi_signal(_clean(spark, root))


def trim_warmup(spark: SparkSession, root: str) -> DataFrame:
    features = indicators.sma(_clean(spark, root), 50)
    return indicators.trim_warmup(features)


def compute_features(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed features, written to their own path (never over the clean bars)."""
    features = indicators.compute_features(_clean(spark, root))
    return materialize(features, run_path(spark, "features"), partition_by=None)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars written as one CSV folder per series, then read back with a fixed schema."""
    path = run_path(spark, "raw_csv")
    write_bars_csv(_raw(spark, root), path)
    return read_bars_csv(spark, path)


def append_new_dates(
    spark: SparkSession,
    root: str,
    store: FeatureStore,
    cutoff: dt.date,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Extend the feature store by the dates after ``cutoff``; returns the new rows.

    The store holds the rows up to the cutoff, which stay as they are. The new
    ones equal those of a full recompute. A rerun replaces what it added.
    """
    inputs = Inputs.read(spark, root)
    clean = cleaning.clean_bars(vendor.ingest_bars(inputs.fetches, inputs.tickers, start, end))
    stored = store.read().where(F.col("date") <= F.lit(cutoff))
    fresh = incremental.append_features(stored, clean, cutoff)
    fresh = materialize(fresh, run_path(spark, "appended_features"))
    series = fresh.select("index_name").unionByName(store.read().select("index_name")).distinct()
    store.replace(fresh, series.withColumn("first_date", F.date_add(F.lit(cutoff), 1)))
    return fresh


def backfill_revisions(
    spark: SparkSession,
    root: str,
    store: FeatureStore,
    as_of: dt.datetime = REVISION_AS_OF,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Correct the feature store for fetches that arrived at or after ``as_of``.

    A series changed when a bar was added or revised (NULL against a value
    counts). Its rows from the first changed date on are recomputed over the
    current bars and replace the stored ones; they are returned with that date.
    """
    inputs = Inputs.read(spark, root)
    raw, changed = vendor.bar_revisions(inputs.fetches, inputs.tickers, as_of, start, end)
    changed = materialize(changed, run_path(spark, "changed_series"))
    rows = materialize(incremental.backfill_revised(raw, changed), run_path(spark, "revised_features"))
    store.replace(rows, changed.withColumnRenamed("first_changed", "first_date"))
    return rows
