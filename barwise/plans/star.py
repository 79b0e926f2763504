"""Build the loaded star schema from the input tables.

The load is ingest -> clean -> indicators -> known series -> dimension
upsert -> facts.  ``stored_star`` (used by the analytical jobs) writes the
features and the dimension under a folder named by a fingerprint of the
inputs, so every analytical job over the same inputs reads them instead of
rebuilding the pipeline, and a lost executor never sends a job back to the
raw fetches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barwise.config import END_DATE, START_DATE
from barwise.functions.sqlchain import chain
from barwise.operators import cleaning, indicators, warehouse
from barwise.operators.dashboard import LOADED_SQL
from barwise.sources import vendor
from barwise.sources.storage import StageRun, files_key
from barwise.sources.tables import Inputs


INPUT_TABLES = ("bar_fetches", "index_tickers", "index_meta", "index_dim")


def features_from_fetches(
    inputs: Inputs, start: dt.date = START_DATE, end: dt.date = END_DATE
) -> DataFrame:
    """Trimmed feature rows of every configured series (lazy)."""
    raw = vendor.ingest_bars(inputs.fetches, inputs.tickers, start, end)
    return indicators.compute_features(cleaning.clean_bars(raw))


@dataclass(frozen=True)
class Star:
    """The loaded warehouse: dimension, both fact tables and the features behind them."""

    features: DataFrame
    identity: DataFrame
    dim: DataFrame
    ohlcv: DataFrame
    ti: DataFrame

    def named_ti(self) -> DataFrame:
        return warehouse.name_facts(self.ti, self.dim)

    def named_ohlcv(self) -> DataFrame:
        return warehouse.name_facts(self.ohlcv, self.dim)

    def loaded(self) -> DataFrame:
        """Indicator facts with the close of the same id and date, named by the dimension."""
        prices = self.ohlcv.select("index_id", "date", "close")
        return self.named_ti().join(prices, ["index_id", "date"]).select(
            "index_name", "index_id", "date", "close", "daily_return", "volatility_30d", "rsi_signal"
        )


def star_from_features(features: DataFrame, meta: DataFrame, dim: DataFrame) -> Star:
    """Known series, upserted dimension and facts over already materialised features."""
    identity = warehouse.series_identity(features, meta)
    new_dim = warehouse.upsert_index_dim(dim, identity).checkpoint()
    ids = warehouse.series_ids(identity, new_dim)
    ohlcv, ti = warehouse.load_facts(features, ids)
    return Star(features=features, identity=identity, dim=new_dim, ohlcv=ohlcv, ti=ti)


def star_key(spark: SparkSession, root: str) -> str:
    """A key that changes whenever the inputs or the defaults of the load change."""
    return files_key(spark, root, INPUT_TABLES, START_DATE, END_DATE)


def stored_star(
    spark: SparkSession,
    inputs: Inputs,
    base: str,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> Star:
    """The load kept under ``base``: features and dimension are written once and reused.

    Analytical jobs over the same inputs read the written features and
    dimension instead of rebuilding them from the raw fetches; a stopped
    build resumes at the first stage that was not finished.
    """
    stages = StageRun(spark, base)
    done = stages.finished()
    features = stages.run("features", lambda: features_from_fetches(inputs, start, end), done)
    identity = warehouse.series_identity(features, inputs.meta)
    dim = stages.run("indexes", lambda: warehouse.upsert_index_dim(inputs.dim, identity), done)
    # With a known size, this short table is broadcast and the features are not shuffled to meet it.
    ids = stages.run("series_ids", lambda: warehouse.series_ids(identity, dim), done)
    ohlcv, ti = warehouse.load_facts(features, ids)
    return Star(features=features, identity=identity, dim=dim, ohlcv=ohlcv, ti=ti)


# Reference SQL stages (DuckDB dialect) from the input tables to the named facts.
STAR_STAGES = (
    ("ingest_bars", vendor.INGEST_BARS_SQL),
    ("clean_bars", cleaning.CLEAN_BARS_SQL),
    ("indicators", indicators.INDICATORS_SQL),
    ("features", indicators.FEATURES_SQL),
    ("series_identity", warehouse.SERIES_IDENTITY_SQL),
    ("dim", warehouse.UPSERT_INDEX_DIM_SQL),
    ("series_ids", warehouse.SERIES_IDS_SQL),
    ("ohlcv", warehouse.LOAD_DAILY_OHLCV_SQL),
    ("ti", warehouse.LOAD_TECHNICAL_INDICATORS_SQL),
    ("named_ti", warehouse.NAMED_TI_SQL),
    ("named_ohlcv", warehouse.NAMED_OHLCV_SQL),
    ("loaded", LOADED_SQL),
)


def star_sql(final: str, *extra: tuple[str, str]) -> str:
    """Reference SQL of a query over the star schema, with optional extra stages."""
    return chain(*STAR_STAGES, *extra, final=final)
