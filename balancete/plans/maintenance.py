"""Ledger maintenance jobs: stage, save, discard and delete entries, and export the ledger.

Each job reads the stored tables of a folder (or, with ``ledger_path``, a
ledger version an earlier job stored, so jobs chain), applies the change,
stores the new ledger as a new table version (``ledger_out`` or a fresh
folder; nothing is overwritten) and returns its rows in stored column names.  A version
shares the unchanged folders of the one before (see ``balancete.sources.versions``).  Jobs that change saved
entries also store a new balance table for the reports (at ``balances_out``,
or a fresh folder): rebuilt from the new ledger, or, given the path of the
previous balance table, updated from the changed entries alone.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import balances as bal
from balancete.operators import ledger as led
from balancete.functions import round_to_cents
from balancete.operators.requests import valid_requests
from balancete.plans import statement as stmt
from balancete.plans.entry_form import statement_form_requests
from balancete.schema import COMMITTED, MAX_DEPTH, PENDING
from balancete.session import work_path
from balancete.sources import hierarchy as hsrc
from balancete.sources import ledger as lsrc
from balancete.sources import tables
from balancete.sources.csv_files import write_ledger_csv
from balancete.sources.store import latest_version_path, save_version, write_new_table
from balancete.sources.versions import (
    DELETED,
    ENTRIES,
    LIST,
    REMOVED,
    REQUESTS,
    Part,
    narrowed,
    new_requests,
    read_entries,
    read_parts,
    used_ids,
    write_parts,
)

NOT_STAGED = f"not status <=> '{PENDING}'"
SAVED = f"status = '{COMMITTED}'"


def _ledger_name(root: str) -> str:
    """Each data folder has its own ledger versions."""
    return f"ledger-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def ledger_parts(spark: SparkSession, root: str, ledger_path: str | None = None) -> list[Part]:
    """The folders of the ledger a job starts from: ``root``'s ledger_book, or a stored version.

    ``ledger_path`` is a version folder written by an earlier job, or
    ``'latest'`` for the newest one of ``root``, so jobs can be chained (stage,
    then save).
    """
    if ledger_path == "latest":
        ledger_path = latest_version_path(spark, _ledger_name(root), f"{LIST}/_SUCCESS")
        if ledger_path is None:
            raise FileNotFoundError(f"no stored ledger version of {root} yet")
    return read_parts(spark, ledger_path) if ledger_path else [Part(ENTRIES, tables.table_path(root, tables.LEDGER))]


def read_ledger(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """The entries of ``root``'s ledger_book, or of a stored version (see :func:`ledger_parts`)."""
    return read_entries(spark, ledger_parts(spark, root, ledger_path))


def save_ledger(
    spark: SparkSession,
    root: str,
    kept: list[Part],
    entries: DataFrame | None = None,
    removed: DataFrame | None = None,
    deleted: DataFrame | None = None,
    path: str | None = None,
) -> tuple[DataFrame, str]:
    """Store a new version: the folders ``kept`` without the ids in ``removed`` or ``deleted``, then new ``entries`` (working names).

    Entries may have a ``request_id``; the version then knows these requests.
    Returns the version's entries (working names) and its folder.
    """
    path, parts = path or work_path(spark, _ledger_name(root)), list(kept)
    for kind, ids in ((REMOVED, removed), (DELETED, deleted)):
        if ids is not None:
            parts.append(Part(kind, write_new_table(ids.select("entry_id").distinct(), f"{path}/{kind}")))
    if entries is not None:
        folder = write_new_table(lsrc.to_stored_names(entries), f"{path}/{ENTRIES}")
        parts += [Part(ENTRIES, folder)] + ([Part(REQUESTS, folder)] if "request_id" in entries.columns else [])
    write_parts(spark, path, parts)
    return read_entries(spark, parts), path


def rebuild_balances(ledger: DataFrame, path: str | None = None) -> DataFrame:
    """Store the saved balances of ``ledger`` as a new table; returns the stored rows.

    The stored table also keeps an entry count per pair so that later changes
    can be applied incrementally with :func:`update_balances`.
    """
    return save_version(bal.balance_table(ledger), "balances", path).select(*bal.PAIR, "balance")


def update_balances(
    spark: SparkSession, stored_path: str, appeared: DataFrame, disappeared: DataFrame, path: str | None = None
) -> DataFrame:
    """A new balance table from a stored one and the saved entries a change added or removed.

    Reads only the stored balances and the changed rows, never the whole ledger.
    """
    stored = spark.read.parquet(stored_path)
    if "entries" not in stored.columns:
        raise ValueError(f"{stored_path} holds no entry counts; rebuild it with rebuild_balances or refresh_balances")
    adjusted = bal.adjust_balances(bal.adjust_balances(stored, appeared, 1), disappeared, -1)
    return save_version(adjusted, "balances", path).select(*bal.PAIR, "balance")


def _hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))


def restore_version(spark: SparkSession, root: str, ledger_path: str, ledger_out: str | None = None) -> DataFrame:
    """Make an earlier version the newest one again.  Only its list is written."""
    return lsrc.to_stored_names(save_ledger(spark, root, ledger_parts(spark, root, ledger_path), path=ledger_out)[0])


def _staged(spark: SparkSession, parts: list[Part], requests: DataFrame, h: DataFrame) -> DataFrame:
    """Pending entries for the valid requests that the ledger hasn't taken in yet, with their ``request_id``."""
    return led.staged_rows(used_ids(spark, parts), new_requests(spark, parts, requests), h, "request_id")


def stage_entries(
    spark: SparkSession,
    root: str,
    ledger_path: str | None = None,
    ledger_out: str | None = None,
    received_before: str | None = None,
) -> DataFrame:
    """Append every valid request as a pending entry and store the new ledger version.

    Requests that the version started from already holds are not staged again.
    ``received_before`` leaves those for later that arrived at this time (text with its zone) or after it.
    """
    parts, requests = ledger_parts(spark, root, ledger_path), tables.read_requests(spark, root)
    if received_before:
        requests = requests.where(F.col("received_at") < F.lit(received_before).cast("timestamp"))
    staged = _staged(spark, parts, requests, _hierarchy(spark, root))
    return lsrc.to_stored_names(save_ledger(spark, root, parts, staged, path=ledger_out)[0])


def commit_pending(
    spark: SparkSession,
    root: str,
    balances_path: str | None = None,
    balances_out: str | None = None,
    ledger_path: str | None = None,
    ledger_out: str | None = None,
) -> DataFrame:
    """Save every staged entry; store the new version and the new balances.

    With ``balances_path`` (a balance table stored by an earlier job) the new
    balances add just the staged entries to it; otherwise they are rebuilt.
    """
    parts = ledger_parts(spark, root, ledger_path)
    staged = read_entries(spark, parts).where(F.col("status") == PENDING)
    saved, _ = save_ledger(spark, root, narrowed(parts, NOT_STAGED), led.commit_pending(staged), path=ledger_out)
    if balances_path:
        update_balances(spark, balances_path, staged, staged.limit(0), balances_out)
    else:
        rebuild_balances(saved, balances_out)
    return lsrc.to_stored_names(saved)


def post_entries(
    spark: SparkSession,
    root: str,
    balances_path: str | None = None,
    balances_out: str | None = None,
    ledger_path: str | None = None,
    ledger_out: str | None = None,
    every_form: bool = False,
) -> DataFrame:
    """Stage the statement-form requests (or those of ``every_form``) and save them with everything already there.

    Afterwards every entry is saved.  With ``balances_path`` the new balances add the previously staged entries
    and the new ones to that stored table; otherwise they are rebuilt.
    """
    parts, requests = ledger_parts(spark, root, ledger_path), tables.read_requests(spark, root)
    new = _staged(spark, parts, requests if every_form else statement_form_requests(requests), _hierarchy(spark, root))
    unsaved = read_entries(spark, parts).where(~F.col("status").eqNullSafe(F.lit(COMMITTED)))
    appeared = led.combine_ledgers(new, unsaved).withColumn("status", F.lit(COMMITTED))
    posted, _ = save_ledger(spark, root, narrowed(parts, SAVED), appeared, path=ledger_out)
    if balances_path:
        update_balances(spark, balances_path, appeared, appeared.limit(0), balances_out)
    else:
        rebuild_balances(posted, balances_out)
    return lsrc.to_stored_names(posted)


def discard_pending(
    spark: SparkSession, root: str, ledger_path: str | None = None, ledger_out: str | None = None
) -> DataFrame:
    """Drop every staged entry and store the new version, which needs no new data."""
    kept = narrowed(ledger_parts(spark, root, ledger_path), SAVED)
    return lsrc.to_stored_names(save_ledger(spark, root, kept, path=ledger_out)[0])


def delete_entries(
    spark: SparkSession,
    root: str,
    balances_path: str | None = None,
    balances_out: str | None = None,
    ledger_path: str | None = None,
    ledger_out: str | None = None,
) -> DataFrame:
    """Delete the selected entries, saved or staged; store the new version and the new balances.

    With ``balances_path`` the new balances subtract just the deleted saved
    entries from that stored table; otherwise they are rebuilt.
    """
    parts, deletions = ledger_parts(spark, root, ledger_path), tables.read_deletions(spark, root)
    remaining, _ = save_ledger(spark, root, parts, deleted=deletions, path=ledger_out)
    if balances_path:
        removed = read_entries(spark, parts).where(F.col("status") == COMMITTED).join(
            deletions.select("entry_id").distinct(), on="entry_id", how="left_semi"
        )
        update_balances(spark, balances_path, removed.limit(0), removed, balances_out)
    else:
        rebuild_balances(remaining, balances_out)
    return lsrc.to_stored_names(remaining)


def delete_then_statement(
    spark: SparkSession, root: str, ledger_path: str | None = None, ledger_out: str | None = None
) -> DataFrame:
    """Delete the selected entries, store the remaining ledger, then report its depth-4 statement."""
    parts = ledger_parts(spark, root, ledger_path)
    remaining, _ = save_ledger(spark, root, parts, deleted=tables.read_deletions(spark, root), path=ledger_out)
    return stmt.income_statement(_hierarchy(spark, root), remaining, MAX_DEPTH)


def exclude_entries(spark: SparkSession, root: str) -> DataFrame:
    """entry_id, status of the entries not selected for deletion."""
    return led.exclude_entries(tables.read_ledger(spark, root), tables.read_deletions(spark, root)).select(
        "entry_id", "status"
    )


def combine_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """The ledger and the valid requests (as pending rows without id or description), repeats kept."""
    ledger = tables.read_ledger(spark, root)
    valid = valid_requests(tables.read_requests(spark, root), _hierarchy(spark, root))
    staged = valid.select(
        F.lit(None).cast("bigint").alias("entry_id"),
        F.lit(PENDING).alias("status"),
        "entry_date",
        "hierarchy_key",
        "account_code",
        F.lit(None).cast("string").alias("account_desc"),
        "cost_center",
        round_to_cents(F.col("amount")).alias("amount"),
        F.col("submitted_at").alias("created_at"),
        "request_id",
    )
    return lsrc.to_stored_names(led.combine_ledgers(ledger, staged))


def number_entries(spark: SparkSession, root: str) -> DataFrame:
    """entry_id, row_id: dense ids from 0, saved entries first."""
    return led.number_entries(tables.read_ledger(spark, root)).select("entry_id", "row_id")


def pending_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of staged entries."""
    return led.pending_count(tables.read_ledger(spark, root))


def save_and_refresh(
    spark: SparkSession,
    root: str,
    export_path: str | None = None,
    ledger_path: str | None = None,
    ledger_out: str | None = None,
) -> DataFrame:
    """The save button: commit staged entries, export the saved ledger as CSV, rebuild balances.

    The export is a ``;``-separated CSV folder with the source headers, written
    to a fresh folder.  Returns the stored balances.
    """
    parts = ledger_parts(spark, root, ledger_path)
    staged = read_entries(spark, parts).where(F.col("status") == PENDING)
    saved, _ = save_ledger(spark, root, narrowed(parts, NOT_STAGED), led.commit_pending(staged), path=ledger_out)
    write_ledger_csv(saved, export_path or work_path(spark, "ledger_export"))
    return rebuild_balances(saved)


def close_ledger(spark: SparkSession, root: str, ledger_path: str | None = None, export_path: str | None = None) -> DataFrame:
    """Close a period: drop unsaved entries, apply all deletions, post all requests, and report the depth-4 statement.

    Each step stores a version that the next one starts from; the last one holds only saved entries, is exported
    as CSV and gets its own balance table, from which the statement comes.  Closing the ``'latest'`` version again
    changes nothing: requests are taken in once, and new entries never get an id that somebody asked to delete.
    """
    discarded, deleted, posted, balances = (work_path(spark, name) for name in (*[_ledger_name(root)] * 3, "balances"))
    discard_pending(spark, root, ledger_path, discarded)
    save_ledger(spark, root, read_parts(spark, discarded), deleted=tables.read_deletions(spark, root), path=deleted)
    post_entries(spark, root, balances_out=balances, ledger_path=deleted, ledger_out=posted, every_form=True)
    write_ledger_csv(read_ledger(spark, root, posted), export_path or work_path(spark, "ledger_export"))
    stored = spark.read.parquet(balances).select(*bal.PAIR, "balance")
    return stmt.order_lines(stmt.statement_from_balances(_hierarchy(spark, root), stored, MAX_DEPTH))


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """What staging, saving, deleting and then undoing the last two changes did to each entry of the ledger.

    One row per version and entry that differs from the version before: ``change`` is ``added``, ``removed`` or
    ``changed``, with the status before and after.
    """
    paths = [work_path(spark, _ledger_name(root)) for _ in range(4)]
    stage_entries(spark, root, ledger_out=paths[0])
    commit_pending(spark, root, ledger_path=paths[0], ledger_out=paths[1])
    delete_entries(spark, root, ledger_path=paths[1], ledger_out=paths[2])
    restore_version(spark, root, paths[0], paths[3])
    changes = [
        led.compare_versions(read_ledger(spark, root, before), read_ledger(spark, root, after)).select(F.lit(version).alias("version"), "*")
        for version, (before, after) in enumerate(zip([None, *paths], paths), 1)
    ]
    return reduce(DataFrame.union, changes)
