"""Selections and profiles of the reporting hierarchy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.schema import INCOME_STATEMENT_GROUP


def filter_levels(h: DataFrame, levels: Iterable[int] = (1,)) -> DataFrame:
    """Keep hierarchy rows whose level is in ``levels``; NULL levels are dropped."""
    return h.where(F.col("level").isin(list(levels)))


def filter_statement_group(h: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Keep the rows of one statement group, matched exactly (case and spaces count)."""
    return h.where(F.col("statement_group") == F.lit(group))


def statement_rows(h: DataFrame, depth: int, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Hierarchy rows that make up the statement at ``depth``.

    Rows of ``group`` with level at most ``depth`` and a label and order number.
    Both filters are plain column predicates, so they reach the Parquet scan.
    """
    return filter_statement_group(h, group).where(
        (F.col("level") <= F.lit(depth)) & F.col("line_label").isNotNull() & F.col("line_order").isNotNull()
    )


def cost_centers(h: DataFrame) -> DataFrame:
    """Distinct non-NULL cost centres of the whole hierarchy, sorted by code point."""
    return h.select("cost_center").where(F.col("cost_center").isNotNull()).distinct().orderBy("cost_center")


def accounts(h: DataFrame) -> DataFrame:
    """Distinct non-NULL account codes of the whole hierarchy, sorted by code point."""
    return h.select("account_code").where(F.col("account_code").isNotNull()).distinct().orderBy("account_code")


def first_labels(h: DataFrame) -> DataFrame:
    """Per (account, key): the label of the hierarchy row with the smallest ``source_pos``.

    This is the account description the entry form looks up.  ``min_by`` keeps a
    NULL label when that first row has one.  The aggregate is partial per task,
    so a pair repeated on many rows is reduced before the shuffle.
    """
    return (
        h.where(F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull())
        .groupBy("account_code", "hierarchy_key")
        .agg(F.min_by("line_label", "source_pos").alias("account_desc"))
    )


def double_counting(h: DataFrame) -> DataFrame:
    """(line, account, key) combinations named by two or more rows, NULL equal to NULL.

    Such a pair's balance is added to the line once per row.  Columns:
    line_label, line_order, level, account_code, hierarchy_key, rows, cost_centers.
    """
    keys = ["line_label", "line_order", "level", "account_code", "hierarchy_key"]
    return (
        h.groupBy(*keys)
        .agg(F.count("*").alias("rows"), F.countDistinct("cost_center").alias("cost_centers"))
        .where(F.col("rows") >= 2)
    )


def label_conflicts(h: DataFrame) -> DataFrame:
    """Order numbers used by two or more distinct (label, level) pairs, NULL label counted.

    Columns: line_order, variants.
    """
    return (
        h.select("line_order", "line_label", "level")
        .distinct()
        .groupBy("line_order")
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") >= 2)
    )
