"""Reference SQL of the deterministic queries, one ``sql/NAME.sql`` file per query.

Each file states what its query returns in plain SQL over the stored tables (one
view per table, named like the table) for a single-machine SQL engine; the test
suite runs both on small tables and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
