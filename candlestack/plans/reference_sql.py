"""DuckDB SQL stating what some jobs return, kept beside the jobs as a check.

Each ``sql/<job>.sql`` file reads the input tables as views named after the
tables and returns the rows the job of that name must return.  Tests run
both and compare.  Jobs whose result SQL cannot state exactly (estimates,
written files, failures) have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def text(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: text(name) for name in available()}
