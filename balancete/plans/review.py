"""Jobs for accountants over a folder of stored tables: what changed late, what differs, what to repair and what to plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import imports as imp
from balancete.operators import review
from balancete.plans.maintenance import ledger_parts, read_ledger, rebuild_balances, save_ledger
from balancete.session import work_path
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables
from balancete.sources.csv_files import write_ledger_csv
from balancete.sources.store import save_version


def _hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))


def restated_months(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Statement lines of past months that late postings changed."""
    return review.restated_months(_hierarchy(spark, root), read_ledger(spark, root, ledger_path))


def reconcile_imports(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Imported and saved amounts per month, account and key, with their difference."""
    imported = imp.ledger_rows(imp.parsed_latest(tables.read_csv_rows(spark, root)))
    return review.reconcile_imports(imported, read_ledger(spark, root, ledger_path))


def misread_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Imported amounts that a wrongly guessed number format makes too large."""
    return review.misread_amounts(tables.read_csv_rows(spark, root))


def statement_drilldown(
    spark: SparkSession, root: str, ledger_path: str | None = None, output: str | None = None
) -> DataFrame:
    """The entries behind every statement line, stored so that one line's entries lie in a folder of their own.

    Spark splits the rows of a line with very many entries over several files.
    """
    found = review.statement_drilldown(_hierarchy(spark, root), read_ledger(spark, root, ledger_path))
    stored = save_version(found.hint("rebalance", "level", "line_order"), "drilldown", output, ["level", "line_order"])
    return stored.select(
        "line_label", F.col("line_order").cast("long").alias("line_order"), F.col("level").cast("int").alias("level"),
        "entry_id", "times", "amount",
    )


def repair_hierarchy_keys(
    spark: SparkSession, root: str, ledger_path: str | None = None, ledger_out: str | None = None
) -> DataFrame:
    """Give stray entries the one key that their cost centre and account allow; returns all stray entries found.

    The repaired ledger is a new version that holds only the changed entries anew, with new balances.
    """
    parts = ledger_parts(spark, root, ledger_path)
    ledger = read_ledger(spark, root, ledger_path)
    stray = save_version(review.stray_entries(ledger, _hierarchy(spark, root)), "stray_entries")
    keys = stray.where("new_key is not null").select("entry_id", "new_key")
    repaired = ledger.join(keys, "entry_id").withColumn("hierarchy_key", F.col("new_key")).drop("new_key")
    saved, _ = save_ledger(spark, root, parts, repaired, removed=keys, path=ledger_out)
    rebuild_balances(saved)
    return stray


def draft_next_budget(
    spark: SparkSession, root: str, year: int = 2025, ledger_path: str | None = None,
    draft_path: str | None = None, left_out_path: str | None = None,
) -> DataFrame:
    """Next year's budget from the saved entries of ``year``, as a ledger CSV that planners load and edit.

    The totals that the entry form would refuse go to a table of their own.
    """
    draft, left_out = review.next_budget(read_ledger(spark, root, ledger_path), _hierarchy(spark, root), year)
    draft = save_version(draft, "budget_draft")
    write_ledger_csv(draft, draft_path or work_path(spark, "budget_csv"))
    save_version(left_out, "budget_left_out", left_out_path)
    return draft
