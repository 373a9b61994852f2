"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes, over the source tables registered as views under their
names, the same rows as the job it is named after; the test suite compares
the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def read_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
