"""Star-schema load: series identity, index dimension upsert, fact tables.

A series is loaded under the display name read back from its file key, and
only when the metadata table knows that key.  The dimension keeps every
existing row unchanged and numbers new names after the greatest existing id,
in binary string order; numbering is distributed (see ``functions.ranking``).
Facts take the smallest id of their display name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.names import display_name, file_key
from barwise.functions.ranking import global_rank
from barwise.schemas import INDICATOR_COLUMNS, OHLCV_COLUMNS


def series_identity(features: DataFrame, meta: DataFrame, key: str = "index_name") -> DataFrame:
    """Known series of ``features``: ``series, file_key, index_name, country, category``.

    ``series`` is the name the features carry; ``index_name`` is the display
    name derived from the file key.  The distinct on the series key reuses the
    features' partitioning, so it adds no shuffle.
    """
    series = features.select(F.col(key).alias("series")).distinct()
    keyed = series.select("series", file_key("series").alias("file_key"))
    return keyed.join(meta, "file_key").select(
        "series",
        "file_key",
        display_name("file_key").alias("index_name"),
        "country",
        "category",
    )


def known_series(features: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per known file key: ``file_key, index_name, country, category``."""
    return (
        series_identity(features, meta)
        .select("file_key", "index_name", "country", "category")
        .dropDuplicates(["file_key"])
    )


def skipped_series(features: DataFrame, meta: DataFrame) -> DataFrame:
    """Series with features whose file key has no metadata, with their row counts."""
    counts = features.groupBy("index_name").agg(F.count(F.lit(1)).alias("feature_rows"))
    keyed = counts.withColumn("file_key", file_key("index_name"))
    return keyed.join(meta.select("file_key"), "file_key", "left_anti").select(
        "index_name", "file_key", "feature_rows"
    )


def upsert_index_dim(dim: DataFrame, known: DataFrame) -> DataFrame:
    """The whole new dimension: existing rows unchanged plus numbered new names.

    New names are display names equal to no existing ``index_name``; they get
    ids M+1, M+2, ... in ascending binary string order, M being the greatest
    existing id (0 when empty).  Attributes of a new name come from its known
    series (the smallest file key if several share the name).
    """
    existing = dim.select("index_id", "index_name", "country", "category")
    candidates = known.groupBy("index_name").agg(
        F.min_by(F.struct("country", "category"), "file_key").alias("attrs")
    )
    new_names = candidates.join(existing.select("index_name"), "index_name", "left_anti").select(
        "index_name", "attrs.country", "attrs.category"
    )
    top = dim.select(F.coalesce(F.max("index_id"), F.lit(0)).cast("long")).scalar()
    numbered = global_rank(
        new_names, [F.col("index_name")], "index_id", kind="row_number", offset=top
    )
    return existing.unionByName(numbered.select("index_id", "index_name", "country", "category"))


def series_ids(identity: DataFrame, dim: DataFrame) -> DataFrame:
    """``series -> index_id``: the smallest id whose name is the series' display name."""
    ids = dim.groupBy("index_name").agg(F.min("index_id").alias("index_id"))
    return identity.join(ids, "index_name").select("series", "index_id", "index_name")


def load_facts(features: DataFrame, ids: DataFrame, key: str = "index_name") -> tuple[DataFrame, DataFrame]:
    """``(daily_ohlcv, technical_indicators)`` rows of the known series.

    ``ids`` holds one row per loaded series, so it is broadcast behind a size
    check; the features are not reshuffled.
    """
    mapping = ids.select(F.col("series").alias(key), "index_id")
    tagged = features.join(mapping, key)
    ohlcv = tagged.select("index_id", "date", *OHLCV_COLUMNS)
    ti = tagged.select("index_id", "date", *INDICATOR_COLUMNS)
    return ohlcv, ti


def name_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``index_name`` from the dimension to fact rows keyed by ``index_id``."""
    names = dim.select("index_id", "index_name")
    return facts.join(names, "index_id")


def load_summary(dim: DataFrame, ohlcv: DataFrame, ti: DataFrame) -> DataFrame:
    """One row per loaded id: attributes, fact row counts and first/last date."""
    o = ohlcv.groupBy("index_id").agg(
        F.count(F.lit(1)).alias("ohlcv_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    t = ti.groupBy("index_id").agg(F.count(F.lit(1)).alias("indicator_rows"))
    return (
        o.join(t, "index_id", "left")
        .join(dim, "index_id")
        .select(
            "index_id",
            "index_name",
            "country",
            "category",
            "ohlcv_rows",
            F.coalesce("indicator_rows", F.lit(0)).alias("indicator_rows"),
            "first_date",
            "last_date",
        )
    )


# Reference SQL (DuckDB dialect).  ``features`` is the trimmed feature view;
# ``index_meta`` and ``index_dim`` are the input tables.

SERIES_IDENTITY_SQL = """
SELECT s.series, s.file_key,
  replace(replace(s.file_key, '_', ' '), 'S P', 'S&P') AS index_name,
  m.country, m.category
FROM (SELECT DISTINCT index_name AS series,
        replace(replace(index_name, ' ', '_'), '/', '_') AS file_key
      FROM features) s
JOIN index_meta m ON m.file_key = s.file_key
"""

KNOWN_SERIES_SQL = """
SELECT DISTINCT file_key, index_name, country, category FROM series_identity
"""

SKIPPED_SERIES_SQL = """
SELECT index_name, replace(replace(index_name, ' ', '_'), '/', '_') AS file_key,
  count(*) AS feature_rows
FROM features
WHERE replace(replace(index_name, ' ', '_'), '/', '_') NOT IN (SELECT file_key FROM index_meta)
GROUP BY index_name
"""

UPSERT_INDEX_DIM_SQL = """
SELECT index_id, index_name, country, category FROM index_dim
UNION ALL
SELECT (SELECT coalesce(max(index_id), 0) FROM index_dim)
         + row_number() OVER (ORDER BY index_name) AS index_id,
       index_name, country, category
FROM (
  SELECT index_name, arg_min(country, file_key) AS country, arg_min(category, file_key) AS category
  FROM (SELECT index_name, file_key, country, category FROM series_identity)
  GROUP BY index_name
) c
WHERE index_name NOT IN (SELECT index_name FROM index_dim)
"""

SERIES_IDS_SQL = """
SELECT s.series, d.index_id, s.index_name
FROM series_identity s
JOIN (SELECT index_name, min(index_id) AS index_id FROM dim GROUP BY index_name) d
  ON d.index_name = s.index_name
"""

LOAD_DAILY_OHLCV_SQL = """
SELECT i.index_id, f.date, f.open, f.high, f.low, f.close, f.volume
FROM features f JOIN series_ids i ON i.series = f.index_name
"""

LOAD_TECHNICAL_INDICATORS_SQL = """
SELECT i.index_id, f.date, f.daily_return, f.sma_20, f.sma_50, f.volatility_7d,
  f.volatility_30d, f.rsi, f.rsi_signal
FROM features f JOIN series_ids i ON i.series = f.index_name
"""

NAMED_TI_SQL = """
SELECT d.index_name, t.* FROM ti t JOIN dim d ON d.index_id = t.index_id
"""

NAMED_OHLCV_SQL = """
SELECT d.index_name, o.* FROM ohlcv o JOIN dim d ON d.index_id = o.index_id
"""

WAREHOUSE_LOAD_SQL = """
SELECT o.index_id, d.index_name, d.country, d.category, o.ohlcv_rows, t.indicator_rows,
  o.first_date, o.last_date
FROM (SELECT index_id, count(*) AS ohlcv_rows, min(date) AS first_date, max(date) AS last_date
      FROM ohlcv GROUP BY index_id) o
JOIN (SELECT index_id, count(*) AS indicator_rows FROM ti GROUP BY index_id) t
  ON t.index_id = o.index_id
JOIN dim d ON d.index_id = o.index_id
"""
