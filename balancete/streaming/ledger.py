"""Live balances and a live statement.

Balances are a streaming aggregation per (account, key): its state store
holds one running sum per pair (bounded by the pairs, never by the entries)
and is checkpointed, so a restart resumes without losing or double counting an
entry.  After each batch the complete balance table, or the statement built
from it against the fixed hierarchy, is published as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balancete.operators import balances as bal
from balancete.plans.statement import statement_from_balances
from balancete.schema import MAX_DEPTH
from balancete.streaming.publish import publisher


def with_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_balance_stream(
    ledger: DataFrame, publish_root: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep saved balances per (account, key) current; publish them after each batch."""
    writer = (
        bal.account_balances(ledger)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publisher(publish_root, checkpoint=checkpoint_path))
    )
    return with_trigger(writer, available_now).start()


def start_statement_stream(
    ledger: DataFrame,
    h: DataFrame,
    publish_root: str,
    checkpoint_path: str,
    depth: int = MAX_DEPTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the statement at ``depth`` current against the fixed hierarchy ``h``."""
    writer = (
        bal.account_balances(ledger)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publisher(publish_root, lambda balances: statement_from_balances(h, balances, depth), checkpoint_path))
    )
    return with_trigger(writer, available_now).start()
