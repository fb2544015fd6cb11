"""Readers and writers: stored Parquet tables, ledger CSV exports and table versions."""
