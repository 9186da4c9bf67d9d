"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables as
views under their table names. The test suite runs these statements over the
same Parquet tables and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
