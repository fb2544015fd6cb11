"""Statement and balance jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables (see
``balancete.sources.tables``) and returns a DataFrame.  Jobs that must store a
table write it to a fresh path (never over an existing one) and return the rows
read back from what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import format_brl as brl_text
from balancete.operators import balances as bal
from balancete.operators import hierarchy as hier
from balancete.plans import statement as stmt
from balancete.plans.maintenance import read_ledger
from balancete.schema import COMMITTED, MAX_DEPTH, PENDING
from balancete.session import work_path
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables
from balancete.sources.csv_files import CSV_OPTIONS
from balancete.sources.store import path_exists, save_version, write_new_table


def _hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))


def _ledger(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    return read_ledger(spark, root, ledger_path)


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Saved balance per (account, hierarchy key)."""
    return bal.account_balances(_ledger(spark, root))


def refresh_balances(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rebuild the stored balance table so every report depth reads it instead of the ledger.

    The balances are written as Parquet to ``path`` (a fresh folder by default;
    an existing path is refused) with an entry count per pair, so later ledger
    changes can update them incrementally; the stored balances are returned.
    """
    stored = save_version(bal.balance_table(_ledger(spark, root)), "balances", path)
    return stored.select(*bal.PAIR, "balance")


def statement_from_stored_balances(
    spark: SparkSession, root: str, balances_path: str, depth: int = MAX_DEPTH
) -> DataFrame:
    """The ordered statement at ``depth`` from a stored balance table (see ``refresh_balances``).

    Reads the small balance table instead of aggregating the ledger again, so
    every depth the page offers costs one small join.
    """
    stmt.check_depth(depth)
    stored = spark.read.parquet(balances_path)
    return stmt.order_lines(stmt.statement_from_balances(_hierarchy(spark, root), stored, depth))


def attach_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every hierarchy row, stored column names, with its pair's saved balance or NULL."""
    joined = bal.attach_balances(_hierarchy(spark, root), bal.account_balances(_ledger(spark, root)))
    return hsrc.to_stored_names(joined)


def filter_levels(spark: SparkSession, root: str, levels: tuple[int, ...] = (1,)) -> DataFrame:
    """Hierarchy rows at the chosen levels (the page's default depth 1), stored names."""
    return hsrc.to_stored_names(hier.filter_levels(_hierarchy(spark, root), levels))


def filter_statement_group(spark: SparkSession, root: str, group: str = "DRG") -> DataFrame:
    """Hierarchy rows of the reported statement group, stored names."""
    return hsrc.to_stored_names(hier.filter_statement_group(_hierarchy(spark, root), group))


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Balances summed per line over the whole hierarchy, before any group or level filter."""
    h = _hierarchy(spark, root)
    return bal.line_totals(bal.attach_balances(h, bal.account_balances(_ledger(spark, root))))


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every hierarchy row's balance with missing balances as 0.00: source_pos, balance."""
    h = _hierarchy(spark, root)
    joined = bal.attach_balances(h, bal.account_balances(_ledger(spark, root)))
    return bal.zero_fill(joined).select("source_pos", "balance")


def income_statement(
    spark: SparkSession, root: str, depth: int = MAX_DEPTH, ledger_path: str | None = None
) -> DataFrame:
    """The ordered income statement of saved entries down to ``depth`` (default 4).

    ``ledger_path`` reads a stored ledger version, ``'latest'`` the newest one.
    """
    return stmt.income_statement(_hierarchy(spark, root), _ledger(spark, root, ledger_path), depth)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The depth-4 statement with each line's 1-based display position."""
    lines = stmt.statement_from_balances(
        _hierarchy(spark, root), bal.account_balances(_ledger(spark, root)), MAX_DEPTH
    )
    return stmt.numbered_lines(lines)


def income_statement_each_depth(spark: SparkSession, root: str) -> DataFrame:
    """The statement at depths 1 to 4 in one run."""
    return stmt.income_statement_each_depth(_hierarchy(spark, root), _ledger(spark, root))


def income_statement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Depth-4 statement per calendar month of entry date."""
    return stmt.income_statement_by_month(_hierarchy(spark, root), _ledger(spark, root))


def statement_with_pending(spark: SparkSession, root: str) -> DataFrame:
    """Depth-4 statement as it would read once every staged entry is saved."""
    return stmt.income_statement(
        _hierarchy(spark, root), _ledger(spark, root), MAX_DEPTH, statuses=(COMMITTED, PENDING)
    )


def statement_change_on_commit(spark: SparkSession, root: str) -> DataFrame:
    """Per depth-4 line: total before and after saving staged entries, and the change."""
    return stmt.statement_change_on_commit(_hierarchy(spark, root), _ledger(spark, root))


def statement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per level: line count and total of the depth-4 statement beside the saved ledger total."""
    return stmt.statement_reconciliation(_hierarchy(spark, root), _ledger(spark, root))


def statement_status(spark: SparkSession, root: str, depth: int = 1) -> DataFrame:
    """``no_input``, ``no_lines`` or ``ok`` for the statement at ``depth``."""
    return stmt.statement_status(_hierarchy(spark, root), _ledger(spark, root), depth)


def statement_report_job(
    spark: SparkSession,
    root: str,
    depth: int = 1,
    output: str | None = None,
    output_format: str = "parquet",
    ledger_path: str | None = None,
) -> DataFrame:
    """Read hierarchy and ledger, build the statement at ``depth``, format it and write the report.

    ``depth`` outside 1..4 is rejected before anything is read.  The report goes
    to ``output`` (a fresh folder by default) and an existing folder is refused.
    With ``output_format='csv'`` the report is a ``;``-separated file with a
    header, as the page would export it.  ``ledger_path`` reports a stored ledger
    version.  Returns the stored report.
    """
    stmt.check_depth(depth)
    target = output or work_path(spark, "statement_report")
    if path_exists(spark, target):
        raise FileExistsError(f"report folder already exists: {target}")
    report = stmt.present_statement(
        stmt.income_statement(_hierarchy(spark, root), _ledger(spark, root, ledger_path), depth)
    )
    if output_format == "csv":
        report.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target, header=True, emptyValue="")
        return spark.read.options(**CSV_OPTIONS).csv(
            target, header=True, schema="line_order bigint, level int, grupo_dre string, valor_total string"
        )
    write_new_table(report, target)
    return spark.read.parquet(target).orderBy("line_order", "grupo_dre", "level")


def format_brl(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger amount as Brazilian currency text: entry_id, saldo_brl."""
    return _ledger(spark, root).select("entry_id", brl_text(F.col("amount")).alias("saldo_brl"))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger with working column names."""
    return _ledger(spark, root).select(
        "entry_id", "status", "entry_date", "hierarchy_key", "account_code",
        "account_desc", "cost_center", "amount", "created_at",
    )


def read_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy scanned by column name, working names."""
    return _hierarchy(spark, root)


def cost_centers(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct cost centres the entry form offers."""
    return hier.cost_centers(_hierarchy(spark, root))


def accounts(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct accounts the entry form offers."""
    return hier.accounts(_hierarchy(spark, root))


def hierarchy_double_counting(spark: SparkSession, root: str) -> DataFrame:
    """(line, account, key) named by several hierarchy rows."""
    return hier.double_counting(_hierarchy(spark, root))


def hierarchy_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers shared by several (label, level) pairs."""
    return hier.label_conflicts(_hierarchy(spark, root))
