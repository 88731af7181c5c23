"""Reference SQL of the jobs, for checking them with DuckDB.

Each ``sql/NAME.sql`` file states what job ``NAME`` returns over the raw tables,
registered as views under their names. Bodies may use two shared views: ``wide``
(the wide table joined literally, as in ``sql/wide_order_fact.sql``) and
``enriched`` (``sql/enriched_wide_fact.sql``). A body is either a ``SELECT`` or
continues the shared ``WITH`` list with ``, name AS (...)``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name``."""
    if name == "wide_order_fact":
        return _read(name)
    body = _read(name)
    return (f"WITH wide AS (\n{_read('wide_order_fact')}\n), enriched AS (\n"
            f"{_read('enriched_wide_fact')}\n)\n{body}")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
