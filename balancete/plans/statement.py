"""The income statement and its variants, as lazy DataFrame plans.

Plan shape for one statement: ledger scan (status pushed to Parquet) -> partial
sum per (account, key) -> shuffle -> final sum -> join with the filtered
hierarchy (the small balance side broadcast when adaptive execution sees it is
small) -> partial sum per line -> shuffle -> final sum -> sort.  The big table
is read once and shuffled once, already reduced to one row per pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import format_brl
from balancete.operators.balances import (
    LINE,
    PAIR,
    account_balances,
    attach_balances,
    line_totals,
    zero_if_null,
)
from balancete.operators.hierarchy import statement_rows
from balancete.schema import COMMITTED, INCOME_STATEMENT_GROUP, MAX_DEPTH, MIN_DEPTH, PENDING
from balancete.session import reuse


def check_depth(depth: int) -> int:
    if not isinstance(depth, int) or isinstance(depth, bool) or not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be an integer from {MIN_DEPTH} to {MAX_DEPTH}, got {depth!r}")
    return depth


def order_lines(statement: DataFrame) -> DataFrame:
    """Display order: line order number, then label (code points), then level."""
    return statement.orderBy("line_order", "line_label", "level")


def statement_from_balances(
    h: DataFrame, balances: DataFrame, depth: int = MAX_DEPTH, group: str = INCOME_STATEMENT_GROUP
) -> DataFrame:
    """Unordered statement lines at ``depth`` from a balance table (account_code, hierarchy_key, balance).

    Every line of the group is kept; a line whose rows match no balance totals
    0.00.  Cost centre is not a join key, and a pair named twice on one line
    counts twice.  Depth only selects rows: no total is rolled up across levels.
    """
    return line_totals(attach_balances(statement_rows(h, depth, group), balances))


def income_statement(
    h: DataFrame,
    ledger: DataFrame,
    depth: int = 1,
    group: str = INCOME_STATEMENT_GROUP,
    statuses: tuple[str, ...] = (COMMITTED,),
) -> DataFrame:
    """Ordered statement lines (line_label, line_order, level, total) down to ``depth``.

    Balances come from ledger rows with one of ``statuses`` (saved entries by
    default), so staged entries never change the statement.
    """
    check_depth(depth)
    return order_lines(statement_from_balances(h, account_balances(ledger, statuses), depth, group))


def income_statement_each_depth(h: DataFrame, ledger: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """The statement at every depth the page offers, computed once.

    A line of level L belongs to the statement of every depth N >= L with the
    same total, so the depth-4 statement is fanned out to its depths instead of
    being recomputed four times.  Columns: depth, line_label, line_order, level, total.
    """
    lines = statement_from_balances(h, account_balances(ledger), MAX_DEPTH, group)
    depths = F.sequence(F.greatest(F.col("level"), F.lit(MIN_DEPTH)), F.lit(MAX_DEPTH))
    return (
        lines.select(F.explode(depths).alias("depth"), *LINE, "total")
        .orderBy("depth", "line_order", "line_label", "level")
    )


def income_statement_by_month(h: DataFrame, ledger: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Depth-4 statement for each calendar month that has a saved entry.

    One aggregate per (month, account, key) over the saved entries, stored
    once, feeds both the monthly balances and the month list, so the ledger
    is read once.
    Every line appears in every month: the month list is one aggregated row
    (bounded by the calendar span of the ledger) fanned out to each line.
    Columns: month, line_label, line_order, level, total.
    """
    per_month = reuse(
        ledger.where((F.col("status") == COMMITTED) & F.col("entry_date").isNotNull())
        .groupBy(F.trunc("entry_date", "month").alias("month"), *PAIR)
        .agg(F.sum("amount").alias("balance"))
    )
    monthly = per_month.where(F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull())
    rows = statement_rows(h, MAX_DEPTH, group)
    contributions = (
        rows.join(monthly, on=PAIR, how="inner")
        .groupBy("month", *LINE)
        .agg(F.sum("balance").alias("total"))
    )
    month_list = per_month.agg(F.array_sort(F.collect_set("month")).alias("months"))
    lines = rows.select(*LINE).distinct()
    grid = lines.crossJoin(F.broadcast(month_list)).select(F.explode("months").alias("month"), *LINE)
    return (
        grid.join(contributions, on=["month", *LINE], how="left")
        .select("month", *LINE, zero_if_null(F.col("total"), "decimal(38,2)").alias("total"))
        .orderBy("month", "line_order", "line_label", "level")
    )


def statement_change_on_commit(h: DataFrame, ledger: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Per depth-4 line: total before and after committing pending entries, and the change.

    Both statements come from one scan: each pair carries a saved-only and a
    saved-plus-staged balance.
    """
    pairs = (
        ledger.where(
            F.col("status").isin([COMMITTED, PENDING])
            & F.col("account_code").isNotNull()
            & F.col("hierarchy_key").isNotNull()
        )
        .groupBy(*PAIR)
        .agg(
            F.sum(F.when(F.col("status") == COMMITTED, F.col("amount"))).alias("before"),
            F.sum("amount").alias("after"),
        )
    )
    joined = statement_rows(h, MAX_DEPTH, group).join(pairs, on=PAIR, how="left")
    totals = (
        joined.groupBy(*LINE)
        .agg(
            zero_if_null(F.sum("before"), "decimal(38,2)").alias("before"),
            zero_if_null(F.sum("after"), "decimal(38,2)").alias("after"),
        )
        .withColumn("change", (F.col("after") - F.col("before")).cast("decimal(38,2)"))
    )
    return order_lines(totals)


def statement_reconciliation(h: DataFrame, ledger: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Per level of the depth-4 statement: line count and total, beside the whole saved ledger total.

    The ledger total covers every saved entry, including those that never reach
    the statement, so the gap shows money that leaves the report.  Both come
    from one per-pair aggregate, stored once, so the ledger is read once.
    """
    per_pair = reuse(ledger.where(F.col("status") == COMMITTED).groupBy(*PAIR).agg(F.sum("amount").alias("balance")))
    balances = per_pair.where(F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull()).select(
        *PAIR, zero_if_null(F.col("balance"), "decimal(28,2)").alias("balance")
    )
    lines = statement_from_balances(h, balances, MAX_DEPTH, group)
    per_level = lines.groupBy("level").agg(
        F.count("*").alias("line_count"), F.sum("total").cast("decimal(38,2)").alias("level_total")
    )
    ledger_total = per_pair.agg(
        zero_if_null(F.sum("balance"), "decimal(38,2)").cast("decimal(38,2)").alias("ledger_total")
    )
    return per_level.crossJoin(F.broadcast(ledger_total)).orderBy("level")


def statement_status(h: DataFrame, ledger: DataFrame, depth: int = 1, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """One row telling apart missing input (``no_input``), no lines at ``depth`` (``no_lines``) and ``ok``.

    Each test reads at most one row of its input (``limit(1)``), so the status
    costs no full scan of the ledger.
    """
    check_depth(depth)

    def any_row(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).agg((F.count(F.lit(1)) > 0).alias(name))

    saved = ledger.where(
        (F.col("status") == COMMITTED) & F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull()
    )
    flags = (
        any_row(h, "has_hierarchy")
        .crossJoin(any_row(saved, "has_ledger"))
        .crossJoin(any_row(statement_rows(h, depth, group), "has_lines"))
    )
    return flags.select(
        F.when(~(F.col("has_hierarchy") & F.col("has_ledger")), F.lit("no_input"))
        .when(~F.col("has_lines"), F.lit("no_lines"))
        .otherwise(F.lit("ok"))
        .alias("status")
    )


def present_statement(statement: DataFrame) -> DataFrame:
    """The report as the page shows it: order, level, label and the total in Brazilian currency.

    Columns: line_order, level, grupo_dre, valor_total.
    """
    return statement.select(
        "line_order",
        "level",
        F.col("line_label").alias("grupo_dre"),
        format_brl(F.col("total")).alias("valor_total"),
    )


def numbered_lines(statement: DataFrame) -> DataFrame:
    """Statement lines with their 1-based display position ``line_pos``.

    The statement has one row per hierarchy line, so it is bounded by the
    hierarchy, never by the ledger; one ordered window over it is cheap.
    """
    w = Window.orderBy("line_order", "line_label", "level")
    return statement.select(F.row_number().over(w).cast("bigint").alias("line_pos"), *LINE, "total")
