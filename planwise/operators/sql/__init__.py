"""SQL statements (DuckDB dialect) of what the planning jobs return at the default parameters
(as-of 2025-06-15, first year 2025), written independently of the Spark code to check it."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stating the result of the job `name`."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
