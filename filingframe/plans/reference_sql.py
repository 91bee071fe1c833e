"""Reference SQL of the queries, for DuckDB over views ``num``, ``sub`` and
``industry_lines``.

Each ``sql/<name>.sql`` file states what one query returns in plain SQL; the
test suite runs it in DuckDB and compares the rows with the Spark job.  The
files build on the shared stages of ``sql/flagship_stages.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAGES = "flagship_stages"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != STAGES)


def statement(name: str) -> str:
    """Complete SQL of one query: the shared stages followed by its own text."""
    stages = (SQL_DIR / f"{STAGES}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    lines = [ln for ln in stages.splitlines() if not ln.lstrip().startswith("--")]
    return "WITH " + "\n".join(lines).strip() + "\n" + body


def statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
