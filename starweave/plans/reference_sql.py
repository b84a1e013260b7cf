"""Plain-SQL statements of what the jobs compute, for cross-checking in another engine.

Each ``sql/<job>.sql`` file holds the final part of one statement; ``star.sql``
holds the shared common table expressions (staging, dimensions, fact) that the
statement may use. The SQL is written for DuckDB over the feed tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")


def reference_sql(name: str) -> str | None:
    """The full statement for job ``name``, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    if name == "star" or not path.exists():
        return None
    prelude = _strip_comments((SQL_DIR / "star.sql").read_text()).strip()
    body = _strip_comments(path.read_text()).strip()
    return f"WITH {prelude}\n{body}"
