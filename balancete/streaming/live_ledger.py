"""Ledgers that grow while entry-form requests and other session events arrive.

After each micro-batch a new ledger version is stored (see
``balancete.sources.versions``), which batch reports read like any other.  The
version's list names everything that the batch brought: entries, refused requests
and, for :func:`start_live_ledger`, the events.  It is written once, at the end,
so a batch counts fully or not at all, also when it is repeated after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.functions import round_to_cents
from balancete.operators import ledger as led
from balancete.operators.hierarchy import first_labels
from balancete.operators.numbering import first_value_after
from balancete.operators.requests import ACCEPTED, classify
from balancete.schema import COMMITTED, PENDING
from balancete.sources.ledger import to_stored_names
from balancete.sources.store import write_new_table
from balancete.sources.versions import (
    DELETED,
    ENTRIES,
    EVENTS,
    LIST,
    REJECTED,
    REMOVED,
    REQUESTS,
    Part,
    new_requests,
    read_entries,
    read_parts,
    read_rows,
    used_ids,
    write_parts,
)
from balancete.streaming.ledger import with_trigger
from balancete.streaming.publish import SUCCESS, committed_versions, next_folder

DROPPED = "dropped"
REVISIONS = 8  # corrections of live entries after which they are stored together again
REQUEST_FIELDS = ["form", "entry_date", "cost_center", "account_code", "hierarchy_key", "amount"]


def current_parts(spark: SparkSession, root: str) -> list[Part] | None:
    """The newest version that a stream stored under ``root``, None if there is none yet."""
    versions = committed_versions(spark, root, f"{LIST}/{SUCCESS}")
    return read_parts(spark, versions[-1][1]) if versions else None


def _version_sink(root: str, checkpoint: str, start: list[Part], change: Callable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: ``change(batch, parts, folder)`` gives the parts of the next version."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, root, f"{LIST}/{SUCCESS}")
        folder = next_folder(versions, root, checkpoint, batch_id)
        if folder is None:
            return
        batch = batch.persist()
        try:
            write_parts(spark, folder, change(batch, read_parts(spark, versions[-1][1]) if versions else start, folder))
        finally:
            batch.unpersist()

    return store


def _rejected(classified: DataFrame, folder: str) -> Part:
    refused = classified.where(F.col("outcome") != ACCEPTED).select("request_id", "submitted_at", F.col("outcome").alias("reject_reason"))
    return Part(REJECTED, write_new_table(refused, f"{folder}/{REJECTED}"))


def start_request_staging(
    requests: DataFrame, h: DataFrame, start: list[Part], root: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving valid requests to the ledger ``start`` as pending entries; refused ones go to its ``rejected`` rows.

    Each request is taken in once, also if it arrives again.
    """

    def change(batch: DataFrame, parts: list[Part], folder: str) -> list[Part]:
        new = new_requests(batch.sparkSession, parts, batch.dropDuplicates(["request_id"]))
        staged = led.staged_rows(used_ids(batch.sparkSession, parts), new, h, "request_id")
        entries = write_new_table(to_stored_names(staged), f"{folder}/{ENTRIES}")
        return [*parts, Part(ENTRIES, entries), Part(REQUESTS, entries), _rejected(classify(new, h), folder)]

    writer = requests.writeStream.option("checkpointLocation", checkpoint_path)
    return with_trigger(writer.foreachBatch(_version_sink(root, checkpoint_path, start, change)), available_now).start()


def session_events(requests: DataFrame, actions: DataFrame, deletions: DataFrame) -> DataFrame:
    """Requests, saves, discards, page loads and deletions as one stream of events.

    In a session they go by ``at``, then ``source`` (actions before requests), then ``id``.
    """
    event = lambda rows, at, source, number, kind, **more: rows.select(
        "session_id", F.col(at).alias("at"), F.lit(source).alias("source"), F.col(number).alias("id"), kind.alias("kind"),
        *(more.get(name, F.lit(None)).cast(requests.schema[name].dataType).alias(name) for name in REQUEST_FIELDS),
        more.get("entry_id", F.lit(None)).cast("long").alias("entry_id"),
    )
    fields = {name: F.col(name) for name in REQUEST_FIELDS}
    return event(requests, "submitted_at", 1, "request_id", F.lit("request"), **fields).union(
        event(actions, "acted_at", 0, "action_id", F.col("action"))
    ).union(event(deletions, "requested_at", 2, "deletion_id", F.lit("delete"), entry_id=F.col("entry_id")))


def decide(events: DataFrame) -> DataFrame:
    """Every accepted request with its ``status``: committed, pending or dropped.

    The first later event of its session that saves or gives up what is staged decides; a statement-form request
    saves itself.  Sessions may be long: each hour of one is looked at on its own.
    """
    statement = (F.col("kind") == "request") & (F.col("form") == "statement")
    decision = F.when((F.col("kind") == "save") | statement, COMMITTED).when(F.col("kind").isin("discard", "open"), DROPPED)
    order = ["at", "source", "id"]
    marked = events.withColumn("decision", F.when(decision.isNotNull(), F.struct(*order, decision.alias("status"))))
    decided = first_value_after(marked, ["session_id"], order, "decision", "next", F.date_trunc("hour", "at"))
    return decided.where("kind = 'request'").withColumn("status", F.coalesce("next.status", F.lit(PENDING))).drop("decision", "next")


def start_live_ledger(
    events: DataFrame, h: DataFrame, start: list[Part], root: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one ledger, begun as ``start``, in step with the :func:`session_events` of all sessions.

    Events may come late and in any order: a batch decides anew about all requests of the sessions that it touches.
    Deletions only reach entries of ``start``.  A request's entry keeps its id, the request's number above all
    ids of ``start``.
    """
    # Requests count from 0, so their entries get ids that nobody has used.
    first_id = used_ids(h.sparkSession, start).agg(F.coalesce(F.max("entry_id") + 1, F.lit(0))).first()[0]

    def change(batch: DataFrame, parts: list[Part], folder: str) -> list[Part]:
        spark = batch.sparkSession
        old = lambda *kinds: [part for part in parts[len(start):] if part.kind in kinds]
        gone = write_new_table(batch.where("kind = 'delete'").select("entry_id").distinct(), f"{folder}/{DELETED}")
        checked = classify(batch.where("kind = 'request'"), h)
        refused = _rejected(checked.withColumnsRenamed({"id": "request_id", "at": "submitted_at"}), folder)
        accepted = checked.where(F.col("outcome") == ACCEPTED).select(*batch.columns)
        news = accepted.union(batch.where("kind not in ('request', 'delete')"))
        log = [*old(EVENTS), Part(EVENTS, write_new_table(news, f"{folder}/{EVENTS}"))]

        touched = spark.read.parquet(log[-1].path).select("session_id").distinct()
        known = read_rows(spark, log, EVENTS).join(touched, "session_id", "left_semi").dropDuplicates(["source", "id"])
        decided = decide(known).withColumn("entry_id", F.col("id") + first_id)
        described = decided.where(F.col("status") != DROPPED).join(first_labels(h), ["account_code", "hierarchy_key"], "left")
        entries = described.select(
            "entry_id", "status", "entry_date", "hierarchy_key", "account_code", "account_desc", "cost_center",
            round_to_cents(F.col("amount")).alias("amount"), F.col("at").alias("created_at"), F.col("id").alias("request_id"),
        )
        live = [
            *old(ENTRIES, REMOVED),
            Part(REMOVED, write_new_table(decided.select("entry_id"), f"{folder}/{REMOVED}")),
            Part(ENTRIES, write_new_table(to_stored_names(entries), f"{folder}/{ENTRIES}")),
        ]
        if len(live) > 2 * REVISIONS:
            together = to_stored_names(read_entries(spark, live, with_requests=True))
            live = [Part(ENTRIES, write_new_table(together, f"{folder}/together"))]
        # Deletions stand before the live entries, so they don't reach them.
        return [*start, *old(DELETED), Part(DELETED, gone), *live, *log, *old(REJECTED), refused]

    writer = events.writeStream.option("checkpointLocation", checkpoint_path)
    return with_trigger(writer.foreachBatch(_version_sink(root, checkpoint_path, start, change)), available_now).start()
