"""Plain SQL statements of what some jobs return, for checking them.

Each ``<name>.sql`` states the result of the job of the same name over
views named after the input tables (``feed_records``, ``vendor_field_map``,
``product_price``, ``schema_drift_log``). The statements are written for
DuckDB; tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every statement of this folder by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
