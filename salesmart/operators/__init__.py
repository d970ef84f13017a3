"""Lazy DataFrame operators: cleaning, features, star schema, rollups, KPIs,
statistics, forecasts, dashboard measures, report figures and quality checks."""
