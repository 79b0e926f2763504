"""Defaults shared by the jobs.  Every value is also a function parameter."""

from __future__ import annotations

import datetime as dt

# Date range of the configured universe: start inclusive, end exclusive.
START_DATE = dt.date(2019, 1, 1)
END_DATE = dt.date(2024, 12, 31)

PRICE_COLUMNS = ("open", "high", "low", "close")

# Fetches at or after this instant (UTC) count as arriving after the last run.
REVISION_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# Feature rows up to this date are taken as already stored by an earlier run.
INCREMENTAL_CUTOFF = dt.date(2023, 12, 31)

# Indicator parameters.
SMA_SHORT = 20
SMA_LONG = 50
VOL_SHORT = 7
VOL_LONG = 30
RSI_PERIOD = 14
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Labels of the RSI signal, exactly as stored.
OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
NEUTRAL = "Neutral"

TRADING_DAYS_PER_YEAR = 252
DAYS_PER_YEAR = 365.25

# Dashboard periods: label -> months back from the anchor date (None = year to date).
PERIOD_MONTHS = {"6M": 6, "YTD": None, "1Y": 12, "5Y": 60}

# Severity threshold of the drawdown report, in percent.
SEVERE_DRAWDOWN_PCT = -10.0

# Row limits of the top-k reports.
WORST_DRAWDOWNS_K = 20
DRAWDOWN_REPORT_K = 50
RECENT_SIGNALS_K = 100

# Rows after an RSI crossover over which its outcome is measured.
OUTCOME_ROWS = 20

# Averages closer than this share of the larger one count as equal.
EQUAL_WITHIN = 1e-9

# When the monthly report was last published (UTC).
REPORT_PUBLISHED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

HISTOGRAM_WIDTH = 0.005
