"""Balances per (account, hierarchy key) and their attachment to hierarchy rows.

Balances are aggregated from the ledger *before* any join: the sum runs with a
map-side partial aggregate, so a hot key (one pair holding a large share of the
entries) is pre-summed inside each task and only one partial row per task and
pair crosses the shuffle.  The joined side is then the small balance table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.schema import COMMITTED

PAIR = ["account_code", "hierarchy_key"]
LINE = ["line_label", "line_order", "level"]


def zero_if_null(c: Column, sql_type: str) -> Column:
    """``c``, or zero of ``sql_type`` when ``c`` is NULL."""
    return F.coalesce(c, F.lit(0).cast(sql_type))


def account_balances(ledger: DataFrame, statuses: Iterable[str] = (COMMITTED,)) -> DataFrame:
    """Sum amounts per (account, hierarchy key) over rows with one of ``statuses``.

    Rows with a NULL account or key are left out; NULL amounts add nothing and a
    pair with only NULL amounts has balance 0.00.  Dates and cost centres play
    no part.  Columns: account_code, hierarchy_key, balance ``decimal(28,2)``.
    """
    return (
        ledger.where(
            F.col("status").isin(list(statuses))
            & F.col("account_code").isNotNull()
            & F.col("hierarchy_key").isNotNull()
        )
        .groupBy(*PAIR)
        .agg(zero_if_null(F.sum("amount"), "decimal(28,2)").alias("balance"))
    )


def attach_balances(h: DataFrame, balances: DataFrame) -> DataFrame:
    """Left-join every hierarchy row to the balance of its (account, key) pair.

    Hierarchy rows are never deduplicated: a pair named twice on one line is
    counted twice later.  Balances of pairs no hierarchy row names are dropped.
    The hierarchy is the preserved side, so only the balance side can be
    broadcast; adaptive execution does so when its runtime size is small.
    """
    return h.join(balances.select(*PAIR, "balance"), on=PAIR, how="left").select(*h.columns, "balance")


def zero_fill(df: DataFrame, column: str = "balance", sql_type: str = "decimal(28,2)") -> DataFrame:
    """Replace NULL in ``column`` with zero."""
    return df.withColumn(column, zero_if_null(F.col(column), sql_type))


def line_totals(joined: DataFrame, value: str = "balance") -> DataFrame:
    """Sum ``value`` per statement line (label, order, level).

    Rows with a NULL label, order or level belong to no line.  A hierarchy row
    counts once per appearance; NULL adds nothing; a line of only NULL totals
    0.00.  Columns: line_label, line_order, level, total ``decimal(38,2)``.
    """
    return (
        joined.where(F.col("line_label").isNotNull() & F.col("line_order").isNotNull() & F.col("level").isNotNull())
        .groupBy(*LINE)
        .agg(zero_if_null(F.sum(value), "decimal(38,2)").alias("total"))
    )


def balance_table(ledger: DataFrame, statuses: Iterable[str] = (COMMITTED,)) -> DataFrame:
    """The stored form of the balances: account_balances plus ``entries`` per pair.

    The count lets a later change be applied incrementally (see
    :func:`adjust_balances`) and still drop a pair once its last entry is gone.
    """
    return (
        ledger.where(
            F.col("status").isin(list(statuses))
            & F.col("account_code").isNotNull()
            & F.col("hierarchy_key").isNotNull()
        )
        .groupBy(*PAIR)
        .agg(
            zero_if_null(F.sum("amount"), "decimal(28,2)").alias("balance"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def adjust_balances(stored: DataFrame, changes: DataFrame, sign: int) -> DataFrame:
    """Apply saved entries that appeared (``sign=1``) or disappeared (``sign=-1``) to a balance table.

    ``changes`` holds only the changed ledger rows, so the cost follows the
    size of the change, not of the ledger: they are summed per pair (map-side)
    and full-outer-joined to the stored table.  A pair whose entry count falls
    to zero is dropped, exactly as a rebuild from the whole ledger would.
    """
    delta = balance_table(changes.withColumn("status", F.lit(COMMITTED))).select(
        *PAIR, F.col("balance").alias("_delta"), F.col("entries").alias("_n")
    )
    merged = stored.join(delta, on=PAIR, how="full_outer").select(
        *PAIR,
        (zero_if_null(F.col("balance"), "decimal(28,2)") + F.lit(sign) * zero_if_null(F.col("_delta"), "decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("balance"),
        (F.coalesce(F.col("entries"), F.lit(0)) + F.lit(sign) * F.coalesce(F.col("_n"), F.lit(0))).alias("entries"),
    )
    return merged.where(F.col("entries") > 0)
