"""Reference SQL (DuckDB dialect) restating what some jobs return.

Each file computes one job's result from the landed tables registered as
views under their own names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement of ``<name>.sql``, with the shared history-row prelude
    substituted for ``{history_rows}``."""
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    prelude = (HERE / "history_rows.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return text.replace("{history_rows}", f"({prelude})")
