"""Session replay job over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.replay import replay
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables


def replay_session_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fate of every saved entry and valid request once all sessions' edits are replayed in time order."""
    h = hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))
    return replay(
        tables.read_requests(spark, root),
        tables.read_deletions(spark, root),
        tables.read_table(spark, root, tables.ACTIONS),
        tables.read_ledger(spark, root),
        h,
    )
