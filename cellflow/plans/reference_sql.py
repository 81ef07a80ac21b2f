"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job, written for DuckDB over the
input tables registered as views under their names. It states what each job returns, is used
by the test-suite as an independent oracle, and is not used by the jobs themselves."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
