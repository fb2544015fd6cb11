"""Ledger changes as DataFrame transformations: stage, commit, discard, delete.

The working ledger is one table with a ``status`` column (``committed`` for
saved entries, ``pending`` for staged ones) instead of two in-memory frames.
Every change returns a new ledger frame; callers store it as a new table
version, so a failed job never leaves a half-written ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.numbering import bucket_width, dense_number, id_range
from balancete.functions import round_to_cents
from balancete.operators.hierarchy import first_labels
from balancete.operators.requests import valid_requests
from balancete.schema import COMMITTED, PENDING

# Staged entries are numbered in submission order; a time slice of 2**32
# microseconds (about 72 minutes) bounds the rows numbered by one task.
SUBMISSION_SLICE_MICROS = 1 << 32


def combine_ledgers(*ledgers: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeats stay and missing columns become NULL."""
    combined = ledgers[0]
    for other in ledgers[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined


def pending_count(ledger: DataFrame) -> DataFrame:
    """One row: the number of staged entries."""
    return ledger.agg(F.count_if(F.col("status") == PENDING).cast("bigint").alias("pending"))


def number_entries(ledger: DataFrame, name: str = "row_id", start: int = 0) -> DataFrame:
    """Dense ids from ``start``: saved entries first, then the rest, each by entry_id.

    Entry ids are unique, so an id range bounds every numbering bucket.
    """
    rank = F.when(F.col("status") == COMMITTED, F.lit(0)).otherwise(F.lit(1))
    width = bucket_width(ledger, "entry_id")
    return dense_number(
        ledger,
        order_by=[rank, F.col("entry_id")],
        bucket=F.struct(rank.alias("r"), id_range(F.col("entry_id"), width).alias("b")),
        name=name,
        start=start,
    )


def exclude_entries(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Entries whose id is not in ``ids`` (a frame with ``entry_id``); unknown ids are ignored."""
    return ledger.join(ids.select("entry_id"), on="entry_id", how="left_anti")


def commit_pending(ledger: DataFrame) -> DataFrame:
    """Every staged entry becomes saved; nothing else changes.  Idempotent."""
    return ledger.withColumn(
        "status", F.when(F.col("status") == PENDING, F.lit(COMMITTED)).otherwise(F.col("status"))
    )


def discard_pending(ledger: DataFrame) -> DataFrame:
    """Only the saved entries.  Idempotent."""
    return ledger.where(F.col("status") == COMMITTED)


def delete_entries(ledger: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove the selected entries, saved or staged.  Status never changes."""
    return exclude_entries(ledger, deletions)


def next_entry_id(ledger: DataFrame) -> DataFrame:
    """One row, ``_start``: the largest entry id + 1, or 0 for an empty ledger."""
    return ledger.agg(F.coalesce(F.max("entry_id") + 1, F.lit(0)).cast("bigint").alias("_start"))


def staged_rows(ledger: DataFrame, requests: DataFrame, h: DataFrame, *more: str) -> DataFrame:
    """Valid requests as new pending ledger rows with ids continuing the ledger's.

    Ids are consecutive in (submitted_at, request_id) order from the ledger's
    largest id + 1.  ``created_at`` is the submission time; ``more`` names
    columns of the requests to keep.
    """
    slice_ = F.floor(F.unix_micros(F.col("submitted_at")) / F.lit(SUBMISSION_SLICE_MICROS))
    numbered = dense_number(
        valid_requests(requests, h),
        order_by=[F.col("submitted_at"), F.col("request_id")],
        bucket=slice_,
        name="_seq",
    )
    described = numbered.join(first_labels(h), on=["account_code", "hierarchy_key"], how="left")
    start = F.broadcast(next_entry_id(ledger))
    return described.crossJoin(start).select(
        (F.col("_start") + F.col("_seq")).alias("entry_id"),
        F.lit(PENDING).alias("status"),
        "entry_date",
        "hierarchy_key",
        "account_code",
        "account_desc",
        "cost_center",
        round_to_cents(F.col("amount")).alias("amount"),
        F.col("submitted_at").alias("created_at"),
        *more,
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """``entry_id, change, old_status, new_status`` of the entries that appeared, went or changed their status."""
    state = lambda ledger, name: ledger.select("entry_id", F.struct("status").alias(name))
    both = state(before, "old").join(state(after, "new"), "entry_id", "full")
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.where("not old <=> new").select(
        "entry_id", change.alias("change"), F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status")
    )


def stage_entries(ledger: DataFrame, requests: DataFrame, h: DataFrame) -> DataFrame:
    """The ledger plus every valid request as a pending entry (repeats included)."""
    return combine_ledgers(ledger, staged_rows(ledger, requests, h))


def post_entries(ledger: DataFrame, requests: DataFrame, h: DataFrame) -> DataFrame:
    """Stage the valid requests and save them with everything already staged."""
    return commit_pending(stage_entries(ledger, requests, h))
