"""Explicit schemas of every dataset the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_FETCHES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDEX_TICKERS = T.StructType(
    [T.StructField("index_name", T.StringType()), T.StructField("ticker", T.StringType())]
)

INDEX_META = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

INDEX_DIM = T.StructType(
    [
        T.StructField("index_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

RAW_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_BARS = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

BAR_TABLE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
INDICATOR_COLUMNS = (
    "daily_return",
    "sma_20",
    "sma_50",
    "volatility_7d",
    "volatility_30d",
    "rsi",
    "rsi_signal",
)
FEATURE_COLUMNS = ("index_name", "date") + OHLCV_COLUMNS + INDICATOR_COLUMNS

_FEATURE_TYPES = {
    "index_name": T.StringType(),
    "date": T.DateType(),
    "volume": T.LongType(),
    "rsi_signal": T.StringType(),
}
FEATURES = T.StructType(
    [T.StructField(c, _FEATURE_TYPES.get(c, T.DoubleType())) for c in FEATURE_COLUMNS]
)

TABLE_SCHEMAS = {
    "bar_fetches": BAR_FETCHES,
    "index_tickers": INDEX_TICKERS,
    "index_meta": INDEX_META,
    "index_dim": INDEX_DIM,
    "raw_files": RAW_FILES,
}
