"""Ledger versions: each one is a list of folders, most of which it shares with the version before.

A change writes only what is new and then the version's list, so it costs its own
size and leaves all existing files as they are.  The list goes in one write at the
end: a job that stops earlier leaves no version.  It has these kinds of folders:

* ``entries``: ledger rows; ``rows`` says which of them count in this version
* ``removed``: ids of entries that no longer count in the folders listed before, since newer ones replace them
* ``deleted``: the same for entries that somebody deleted
* ``requests``: rows whose ``request_id`` this ledger has taken in, whatever became of them
* ``rejected``: requests that it refused, with the reason
* ``events``: what happened in browser sessions, kept for ledgers that follow them live
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.schema import LEDGER_COLUMNS, rename
from balancete.sources.ledger import to_stored_names
from balancete.sources.store import write_new_table

ENTRIES = "entries"
REMOVED = "removed"
DELETED = "deleted"
REQUESTS = "requests"
REJECTED = "rejected"
EVENTS = "events"
LIST = "parts"  # subfolder with the list


@dataclass(frozen=True)
class Part:
    kind: str
    path: str
    rows: str = "true"


def read_parts(spark: SparkSession, version: str) -> list[Part]:
    """The list of a stored version: one row per change since the ledger was first stored whole."""
    rows = spark.read.parquet(f"{version}/{LIST}").orderBy("position").collect()
    return [Part(row.kind, row.path, row.rows) for row in rows]


def write_parts(spark: SparkSession, version: str, parts: list[Part]) -> None:
    rows = [(place, part.kind, part.path, part.rows) for place, part in enumerate(parts)]
    write_new_table(spark.createDataFrame(rows, "position int, kind string, path string, rows string").coalesce(1), f"{version}/{LIST}")


def narrowed(parts: list[Part], rows: str) -> list[Part]:
    """The same folders, with only those entries that also meet the condition ``rows`` on stored columns."""
    return [replace(p, rows=rows if p.rows == "true" else f"({p.rows}) and ({rows})") if p.kind == ENTRIES else p for p in parts]


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_entries(spark: SparkSession, parts: list[Part], with_requests: bool = False) -> DataFrame:
    """All entries that a list of folders holds, with working column names.

    ``with_requests`` adds the ``request_id`` of entries that came from one.
    """
    removed, alike = (), defaultdict(list)
    for part in reversed(parts):
        if part.kind in (REMOVED, DELETED):
            removed += (part.path,)
        elif part.kind == ENTRIES:
            alike[removed, part.rows].append(part.path)
    frames = []
    for (hidden, rows), paths in alike.items():
        found = _read(spark, paths).where(rows)
        if not with_requests:
            found = found.drop("request_id")
        found = found.join(spark.read.parquet(*hidden), "entry_id", "left_anti") if hidden else found
        frames.append(rename(to_stored_names(found), LEDGER_COLUMNS))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def used_ids(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """``entry_id``: every id that an entry has or had, or that someone asked to delete."""
    paths = [part.path for part in parts if part.kind in (ENTRIES, REMOVED, DELETED)]
    return reduce(DataFrame.union, [spark.read.parquet(path).select("entry_id") for path in dict.fromkeys(paths)])


def new_requests(spark: SparkSession, parts: list[Part], requests: DataFrame) -> DataFrame:
    """The requests that this ledger hasn't taken in yet."""
    paths = [part.path for part in parts if part.kind == REQUESTS]
    if not paths:
        return requests
    return requests.join(_read(spark, paths).where("request_id is not null").select("request_id"), "request_id", "left_anti")


def read_rows(spark: SparkSession, parts: list[Part], kind: str) -> DataFrame | None:
    """All rows of the folders of one kind, None if the version has none."""
    paths = [part.path for part in parts if part.kind == kind]
    return _read(spark, paths) if paths else None
