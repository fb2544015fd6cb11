"""Reconciliation and data-quality checks over the ledger and the hierarchy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.balances import PAIR
from balancete.operators.numbering import last_value_before
from balancete.schema import COMMITTED, INCOME_STATEMENT_GROUP

BUSINESS_FIELDS = ["entry_date", "hierarchy_key", "account_code", "account_desc", "cost_center", "amount"]


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Groups of two or more entries equal in every business field (NULL equal to NULL).

    Columns: first_entry_id, entries, entry_ids (ascending).  Repeated groups
    are found first with a map-side count per group; only the entries of those
    groups (a small share of the ledger) are joined back, null-safely, to
    gather their ids, so no id list is built for the many single entries.
    """
    groups = (
        ledger.groupBy(*BUSINESS_FIELDS)
        .agg(F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") >= 2)
    )
    members = ledger.alias("l").join(
        groups.alias("g"),
        on=reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"g.{c}")) for c in BUSINESS_FIELDS]),
        how="inner",
    )
    return members.groupBy("g.first_entry_id", "g.entries").agg(
        F.array_sort(F.collect_list("l.entry_id")).alias("entry_ids")
    ).select("first_entry_id", "entries", "entry_ids")


def deletion_outcomes(deletions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per deletion request: ``deleted`` (first request for an existing entry), ``repeated`` or ``unknown``.

    The first request per entry is a grouped ``min`` over (requested_at,
    deletion_id), combined map-side, so an entry requested many times never
    gathers its requests in one task.  The ledger is first cut down to the
    requested ids by a semi join with the (small, distinct) requested ids, so
    only those entries are shuffled, never the whole ledger.
    Columns: deletion_id, entry_id, outcome, status.
    """
    first = deletions.groupBy("entry_id").agg(
        F.min(F.struct("requested_at", "deletion_id")).getField("deletion_id").alias("_first_id")
    )
    requested = first.select("entry_id")
    statuses = ledger.select("entry_id", "status", F.lit(True).alias("_known")).join(
        requested, on="entry_id", how="left_semi"
    )
    return (
        deletions.join(first, on="entry_id", how="left")
        .join(statuses, on="entry_id", how="left")
        .select(
            "deletion_id",
            "entry_id",
            F.when(F.col("_known").isNull(), F.lit("unknown"))
            .when(F.col("deletion_id") == F.col("_first_id"), F.lit("deleted"))
            .otherwise(F.lit("repeated"))
            .alias("outcome"),
            "status",
        )
    )


def pair_reach(h: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Per hierarchy (account, key): whether any of its rows is a statement line of ``group``."""
    return h.groupBy(*PAIR).agg(
        F.bool_or(
            F.col("statement_group").eqNullSafe(F.lit(group)) & F.col("line_label").isNotNull() & F.col("line_order").isNotNull()
        ).alias("_on_statement")
    )


def unreached_amounts(ledger: DataFrame, h: DataFrame, group: str = INCOME_STATEMENT_GROUP) -> DataFrame:
    """Saved money that never reaches the statement, by reason: null_key, no_hierarchy_row, outside_statement.

    The ledger is first reduced to one row per pair (map-side), so the join with
    the hierarchy's pair table handles pairs, not entries.
    Columns: reason, entries, amount.
    """
    per_pair = (
        ledger.where(F.col("status") == COMMITTED)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_entries"), F.sum("amount").alias("_amount"))
    )
    reach = pair_reach(h, group)
    reasons = per_pair.join(reach, on=PAIR, how="left").select(
        F.when(F.col("account_code").isNull() | F.col("hierarchy_key").isNull(), F.lit("null_key"))
        .when(F.col("_on_statement").isNull(), F.lit("no_hierarchy_row"))
        .when(~F.col("_on_statement"), F.lit("outside_statement"))
        .alias("reason"),
        "_entries",
        "_amount",
    )
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.sum("_entries").cast("bigint").alias("entries"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        )
    )


def ledger_hierarchy_mismatch(ledger: DataFrame, h: DataFrame) -> DataFrame:
    """Saved entries whose key is in the hierarchy but never with the entry's account.

    Columns: entry_id, hierarchy_key, account_code, saldo.
    """
    keys = h.select("hierarchy_key").where(F.col("hierarchy_key").isNotNull()).distinct()
    pairs = h.select(*PAIR).distinct()
    saved = ledger.where(
        (F.col("status") == COMMITTED) & F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull()
    )
    return (
        saved.join(keys, on="hierarchy_key", how="left_semi")
        .join(pairs, on=PAIR, how="left_anti")
        .select("entry_id", "hierarchy_key", "account_code", F.col("amount").alias("saldo"))
    )


def account_activity(ledger: DataFrame) -> DataFrame:
    """Per account of saved entries: entries, null_amounts, amount, first_date, last_date."""
    return (
        ledger.where((F.col("status") == COMMITTED) & F.col("account_code").isNotNull())
        .groupBy("account_code")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("amount").isNull()).cast("bigint").alias("null_amounts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
        )
    )


def late_postings(ledger: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per entry month: saved entries booked after the month closed.

    An entry is late when the date it was staged (``created_at``, UTC) falls
    more than ``grace_days`` after the last day of its entry month, so it
    changed a month already reported.  Columns: month, late_entries,
    late_amount, max_delay_days (days from entry date to booking).
    """
    booked = F.to_date("created_at")
    closes = F.date_add(F.last_day("entry_date"), grace_days)
    return (
        ledger.where(
            (F.col("status") == COMMITTED) & F.col("entry_date").isNotNull() & F.col("created_at").isNotNull() & (booked > closes)
        )
        .groupBy(F.trunc("entry_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_entries"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("late_amount"),
            F.max(F.datediff(booked, F.col("entry_date"))).alias("max_delay_days"),
        )
    )


def idle_accounts(h: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hierarchy accounts that no ledger entry (saved or staged) uses.

    Columns: account_code, hierarchy_rows (rows naming the account).
    """
    used = ledger.select("account_code").where(F.col("account_code").isNotNull()).distinct()
    return (
        h.where(F.col("account_code").isNotNull())
        .groupBy("account_code")
        .agg(F.count(F.lit(1)).alias("hierarchy_rows"))
        .join(used, on="account_code", how="left_anti")
    )


def repeated_submissions(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Requests that repeat the same session's previous request within ``within_seconds``.

    A repeat has the same form, date, cost centre, account, key and amount
    (NULL equal to NULL) as the request just before it in the session, by
    (submitted_at, request_id): a double click.  The previous request is found
    per (session, hour) bucket with a carry from the session's earlier hours,
    so even a session holding most requests is spread over many tasks.
    Columns: request_id, previous_request_id, seconds_apart.
    """
    fields = ["form", "entry_date", "cost_center", "account_code", "hierarchy_key", "amount"]
    row = F.struct(F.col("submitted_at").alias("t"), F.col("request_id").alias("id"), *[F.col(c) for c in fields])
    with_prev = last_value_before(
        requests.select("session_id", "submitted_at", "request_id", *fields, row.alias("_row")),
        ["session_id"],
        ["submitted_at", "request_id"],
        "_row",
        "_prev",
        F.date_trunc("hour", F.col("submitted_at")),
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_prev").getField(c)) for c in fields])
    apart = F.unix_micros("submitted_at") - F.unix_micros(F.col("_prev").getField("t"))
    return with_prev.where(
        F.col("_prev").isNotNull() & same & (apart <= F.lit(within_seconds * 1_000_000))
    ).select(
        "request_id",
        F.col("_prev").getField("id").alias("previous_request_id"),
        (apart / F.lit(1_000_000)).cast("double").alias("seconds_apart"),
    )
