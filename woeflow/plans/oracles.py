"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<query>.sql`` file is a DuckDB statement over the input tables
registered as views under their names. Tests run it next to the Spark job and
compare the two results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
