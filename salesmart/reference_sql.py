"""DuckDB SQL stating what a query returns, one ``.sql`` file per query in
``salesmart/sql``. The files share the cleaning steps through ``_clean_prelude.sql``,
which is prepended to each, and statements over forecasts share ``_forecast_prelude.sql``.
Tests compare each query with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "_clean_prelude.sql"
FORECAST_PRELUDE = "_forecast_prelude.sql"
# A statement that needs the forecasts defines CTE series(k, date, y) before this line.
FORECAST_MARK = "-- FORECASTS"


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    return compose_sql((SQL_DIR / f"{name}.sql").read_text())


def compose_sql(body: str) -> str:
    """Prepend the shared steps a statement body builds on."""
    if body.lstrip().upper().startswith("-- STANDALONE"):
        return body
    prelude = (SQL_DIR / PRELUDE).read_text().rstrip()
    if FORECAST_MARK in body:
        series, final = body.split(FORECAST_MARK, 1)
        forecasts = (SQL_DIR / FORECAST_PRELUDE).read_text().rstrip()
        return f"{prelude}\n{series.rstrip()}\n{forecasts}\n{final.strip()}"
    return f"{prelude}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.name.startswith("_")}
