"""Result SQL for the report and ledger jobs, one file per job, named for what it computes.

Each file is plain SQL over the stored tables registered as views under their
table names (``dre_hierarchy``, ``ledger_book``, ``ledger_csv_rows``,
``entry_requests``, ``entry_deletions``).  The test suite runs it on DuckDB and
compares the result with the Spark job, so each file states independently what
its job must return.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
