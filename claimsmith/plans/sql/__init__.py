"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each ``<query>.sql`` selects from the cleaned-table CTEs in ``_silver_views.sql``,
which are computed from the raw tables under their own names.  Tests run the
Spark job and the SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def with_views(body: str) -> str:
    """A query ``body`` preceded by the cleaned-table CTEs it may select from."""
    views = (_HERE / "_silver_views.sql").read_text()
    return f"WITH\n{views}\n{body}"


def reference_sql(name: str) -> str:
    return with_views((_HERE / f"{name}.sql").read_text())
