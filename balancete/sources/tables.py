"""The stored tables of one budgeting data folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``dre_hierarchy``    the flattened reporting hierarchy
* ``ledger_book``      the working ledger, saved and staged entries
* ``ledger_csv_rows``  ledger CSV export lines as read, all text
* ``entry_requests``   entry-form submissions
* ``entry_deletions``  entries selected for deletion
* ``session_actions``  page loads, saves and discards of browser sessions
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.schema import LEDGER_COLUMNS, REQUEST_COLUMNS, rename

HIERARCHY = "dre_hierarchy"
LEDGER = "ledger_book"
CSV_ROWS = "ledger_csv_rows"
REQUESTS = "entry_requests"
DELETIONS = "entry_deletions"
ACTIONS = "session_actions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The working ledger with working column names."""
    return rename(read_table(spark, root, LEDGER), LEDGER_COLUMNS)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Entry-form requests with working column names."""
    return rename(read_table(spark, root, REQUESTS), REQUEST_COLUMNS)


def read_deletions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELETIONS)


def read_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CSV_ROWS)


def conform_stream(ledger: DataFrame) -> DataFrame:
    """A stored-name ledger frame (batch or stream) with working column names."""
    return rename(ledger, LEDGER_COLUMNS)
