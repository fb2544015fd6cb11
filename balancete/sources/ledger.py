"""Mapping the stored ledger onto working names and back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from balancete.schema import LEDGER_COLUMNS, rename, reverse

STORED_LEDGER = list(LEDGER_COLUMNS)


def conform_columns(ledger: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns to working names so the ledger joins with the hierarchy.

    ``mapping`` (source name -> working name) defaults to the stored ledger's
    names; columns outside it pass through unchanged.
    """
    return rename(ledger, mapping or LEDGER_COLUMNS)


def to_stored_names(ledger: DataFrame) -> DataFrame:
    """Give a working-name ledger its stored names, in stored column order."""
    stored = rename(ledger, reverse(LEDGER_COLUMNS))
    ordered = [c for c in STORED_LEDGER if c in stored.columns]
    return stored.select(*ordered, *[c for c in stored.columns if c not in ordered])
