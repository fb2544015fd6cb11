"""Reconciliation and data-quality jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import audit
from balancete.operators import imports as imp
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables


def _hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of entries equal in every business field: likely double postings."""
    return audit.duplicate_postings(tables.read_ledger(spark, root))


def deletion_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Which deletion requests removed an entry, repeated one, or named none."""
    return audit.deletion_outcomes(tables.read_deletions(spark, root), tables.read_ledger(spark, root))


def unreached_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Saved money that never reaches the income statement, by reason."""
    return audit.unreached_amounts(tables.read_ledger(spark, root), _hierarchy(spark, root))


def ledger_hierarchy_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Saved entries whose key exists in the hierarchy but never with their account."""
    return audit.ledger_hierarchy_mismatch(tables.read_ledger(spark, root), _hierarchy(spark, root))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: saved entries, amounts and first and last dates."""
    return audit.account_activity(tables.read_ledger(spark, root))


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per entry month: saved entries booked after the month closed (5-day grace)."""
    return audit.late_postings(tables.read_ledger(spark, root))


def idle_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchy accounts no ledger entry uses."""
    return audit.idle_accounts(_hierarchy(spark, root), tables.read_ledger(spark, root))


def repeated_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Entry-form requests repeating the session's previous request within a minute."""
    return audit.repeated_submissions(tables.read_requests(spark, root))


def redelivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines a file's latest delivery changed, added or removed against the previous delivery."""
    return imp.redelivery_corrections(tables.read_csv_rows(spark, root))
