"""Checks and drafts that accountants work on: late changes, import differences, stray entries and the next budget."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import parse_br_amount, parse_plain_amount
from balancete.operators import imports as imp
from balancete.operators.balances import PAIR
from balancete.operators.hierarchy import first_labels, statement_rows
from balancete.operators.requests import TRIPLE, hierarchy_triples
from balancete.schema import COMMITTED, MAX_DEPTH

LINE = ["line_label", "line_order", "level"]
CLOSING_DAYS = 5  # a month is reported this long after its end
# Digits, a point and one or two more digits: no Brazilian amount looks so.
PLAIN_CENTS = r"^[+-]?[0-9]+\.[0-9]{1,2}$"


def _money(c, name: str, kind: str = "decimal(38,2)"):
    return F.coalesce(c, F.lit(0)).cast(kind).alias(name)


def restated_months(h: DataFrame, ledger: DataFrame) -> DataFrame:
    """Statement lines of past months that changed after the month was first reported.

    A month's first report has the saved entries booked up to five days after its end (UTC), the current one has all.
    Columns: month, line, ``reported``, ``current`` and ``change``.  Both sums come from one pass over the ledger,
    which leaves a row per month, account and key.
    """
    month = F.trunc("entry_date", "month")
    closing = F.date_add(F.add_months(month, 1), CLOSING_DAYS).cast("string")
    in_time = F.col("created_at") <= F.concat(closing, F.lit(" 00:00:00+00:00")).cast("timestamp")
    pairs = ledger.where(F.col("status") == COMMITTED).groupBy(month.alias("month"), *PAIR).agg(
        F.sum(F.when(in_time, F.col("amount"))).alias("reported"), F.sum("amount").alias("current")
    )
    lines = statement_rows(h, MAX_DEPTH).join(pairs, PAIR).groupBy("month", *LINE).agg(
        _money(F.sum("reported"), "reported"), _money(F.sum("current"), "current")
    )
    return lines.where("reported <> current").withColumn("change", (F.col("current") - F.col("reported")).cast("decimal(38,2)"))


def reconcile_imports(imported: DataFrame, ledger: DataFrame) -> DataFrame:
    """Entries and amounts of the imported files beside those of the saved ledger, per month, account and key.

    Both sides are summed in one grouping, where NULL keys form groups like any other, so nothing is lost on either side.
    """
    fields = [F.trunc("entry_date", "month").alias("month"), *PAIR, "amount"]
    sides = imported.select(*fields, F.lit(True).alias("is_import")).union(
        ledger.where(F.col("status") == COMMITTED).select(*fields, F.lit(False))
    )
    return sides.groupBy("month", *PAIR).agg(
        F.count_if(~F.col("is_import")).alias("ledger_entries"), F.count_if("is_import").alias("import_entries"),
        _money(F.sum(F.when(~F.col("is_import"), F.col("amount"))), "ledger_amount"),
        _money(F.sum(F.when(F.col("is_import"), F.col("amount"))), "import_amount"),
    ).withColumn("difference", (F.col("import_amount") - F.col("ledger_amount")).cast("decimal(38,2)"))


def misread_amounts(rows: DataFrame) -> DataFrame:
    """Imported dot-decimal amounts that load ten or a hundred times too large.

    One Brazilian amount makes a whole delivery Brazilian, so its points count as thousands marks.  Only each file's
    latest delivery matters.  Columns: file_name, line_no, saldo_txt, loaded_amount, true_amount.
    """
    brazilian = imp.detect_amount_format(rows).where(F.col("amount_format") == imp.BR).select(*imp.DELIVERY)
    lines = imp.latest_deliveries(rows.select(*imp.DELIVERY, "line_no", "saldo_txt")).where(F.trim("saldo_txt").rlike(PLAIN_CENTS))
    return lines.join(brazilian, imp.DELIVERY, "left_semi").select(
        "file_name", "line_no", "saldo_txt", parse_br_amount(F.col("saldo_txt")).alias("loaded_amount"),
        parse_plain_amount(F.col("saldo_txt")).alias("true_amount"),
    )


def statement_drilldown(h: DataFrame, ledger: DataFrame) -> DataFrame:
    """The saved entries behind each statement line; ``times`` tells how often the line names the entry's account and key.

    The amounts of a line (``times`` x the entry's) add up to its total in the statement.
    """
    named = statement_rows(h, MAX_DEPTH).groupBy(*LINE, *PAIR).agg(F.count("*").alias("times"))
    return ledger.where(F.col("status") == COMMITTED).select("entry_id", "amount", *PAIR).join(named, PAIR).select(
        *LINE, "entry_id", "times", _money(F.col("times") * F.col("amount"), "amount", "decimal(28,2)")
    )


def stray_entries(ledger: DataFrame, h: DataFrame) -> DataFrame:
    """Entries whose account and key no hierarchy row has, with the keys that their cost centre and account allow.

    Columns: entry_id, old_key, candidates (how many keys), new_key (the only one, else NULL).
    """
    pairs = h.select(*PAIR).distinct()
    offered = hierarchy_triples(h).groupBy("cost_center", "account_code").agg(
        F.count("*").alias("candidates"), F.min("hierarchy_key").alias("only_key")
    )
    stray = ledger.join(pairs, PAIR, "left_anti").join(offered, ["cost_center", "account_code"], "left")
    return stray.select(
        "entry_id", F.col("hierarchy_key").alias("old_key"), F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only_key")).alias("new_key"),
    )


def next_budget(ledger: DataFrame, h: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Monthly totals of the saved entries of ``year`` as next year's entries, and the totals left out.

    A total is drafted if the hierarchy has its cost centre, account and key together, as the entry form demands.
    """
    saved = ledger.where((F.col("status") == COMMITTED) & (F.year("entry_date") == year))
    totals = saved.groupBy(F.trunc("entry_date", "month").alias("month"), *TRIPLE).agg(_money(F.sum("amount"), "amount", "decimal(28,2)"))
    known = hierarchy_triples(h).join(first_labels(h), PAIR, "left").withColumn("known", F.lit(True))
    same = reduce(lambda a, b: a & b, (totals[c].eqNullSafe(known[c]) for c in TRIPLE))
    marked = totals.join(known, same, "left").select(
        "month", *(totals[c] for c in TRIPLE), "amount", "account_desc", F.coalesce("known", F.lit(False)).alias("known")
    )
    draft = marked.where("known").select(
        F.add_months("month", 12).alias("entry_date"), "hierarchy_key", "account_code", "account_desc", "cost_center", "amount"
    )
    return draft, marked.where("not known").select("month", *TRIPLE, "amount")
