"""Independent SQL statements of what some queries return, for checking the
Spark jobs against another engine. Each statement reads the tables as views
named after them and is kept in ``sql/<query>.sql``."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
