"""DataFrame -> DataFrame operators: cleaning, indicators, warehouse, analytics, reports, dashboard."""
