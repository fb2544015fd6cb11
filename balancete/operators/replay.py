"""Replaying browser sessions to rebuild the saved ledger, lost updates included.

The page keeps its own copy of the saved ledger from the moment it is loaded, and
a list of staged entries.  What happens between two page loads of a session is a
*visit*; a session that acts before its first recorded page load starts with a
visit too.  The events of a visit:

* ``open``    the page loads the saved ledger; nothing is staged;
* ``stage``   (editor form, valid request): the entry joins the staged ones;
* ``save``    the copy plus everything staged is saved and becomes the copy; a save
  with nothing staged still writes the copy;
* ``post``    (statement form, valid request): the entry is staged, then all is saved;
* ``discard`` the staged entries are dropped;
* ``delete``  (a deletion request): the entry leaves the copy, then the copy is saved
  (staged entries stay staged).

A save overwrites the stored ledger with the visit's copy, so changes that others
saved after this page was loaded are lost.  The saved ledger in the end is the one
written by the last save.  Saves form a tree: a save's parent is the visit's
previous save, or for its first save the last save (by anyone) before the page was
loaded.  The final ledger is what the saves on the path from the last save to the
root did.

Everything is computed with joins and bucketed windows: "previous save" and "next
decision" lookups run per slice of time, with a running carry over the small table
of slices, so no session and no busy hour is sorted whole in one task; the path is
found by pointer doubling over visits, storing each round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.operators.numbering import first_value_after, last_value_before
from balancete.operators.requests import ACCEPTED, classify
from balancete.session import reuse, work_path
from balancete.sources.store import write_new_table

OPEN, SAVE, DISCARD = "open", "save", "discard"
STAGE, POST, DELETE, REFUSED = "stage", "post", "delete", "refused"


def _event(rows: DataFrame, at: str, source: int, number: str, kind: Column) -> DataFrame:
    """``ord`` is (time, source, id): unique, so events never tie."""
    of = lambda name: (F.col(name) if name in rows.columns and source else F.lit(None)).cast("bigint").alias(name)
    return rows.select(
        "session_id",
        F.struct(F.col(at).alias("t"), F.lit(source).alias("src"), F.col(number).alias("id")).alias("ord"),
        kind.alias("kind"),
        of("request_id"),
        of("entry_id"),
    )


def _slice(unit: str) -> Column:
    return F.date_trunc(unit, F.col("ord").getField("t"))


def events(requests: DataFrame, deletions: DataFrame, actions: DataFrame, h: DataFrame) -> DataFrame:
    """Every request, deletion and recorded action as one ordered event, with its ``visit``.

    Refused requests change nothing but show that the page was loaded.  At equal
    times actions come first, then requests, then deletions.
    """
    asked = classify(requests, h)
    form = F.when(F.col("form") == "statement", POST).otherwise(STAGE)
    rows = (
        _event(actions.where(F.col("action").isin(OPEN, SAVE, DISCARD)), "acted_at", 0, "action_id", F.col("action"))
        .unionByName(_event(asked, "submitted_at", 1, "request_id", F.when(F.col("outcome") == ACCEPTED, form).otherwise(REFUSED)))
        .unionByName(_event(deletions, "requested_at", 2, "deletion_id", F.lit(DELETE)))
        .withColumn("_open", F.when(F.col("kind") == OPEN, F.col("ord")))
    )
    rows = last_value_before(rows, ["session_id"], ["ord"], "_open", "_opened", _slice("day"))
    opened = F.coalesce("_open", "_opened").getField("id")
    return rows.select(F.struct("session_id", opened.alias("opened")).alias("visit"), "ord", "kind", "request_id", "entry_id")


def save_tree(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all saves, visits with the save they loaded).

    ``loaded`` is the last save by anyone strictly before the visit's start
    (NULL: the visit loaded the initial ledger).
    """
    saves = ev.where(F.col("kind").isin(SAVE, POST, DELETE)).withColumn("save", F.col("ord"))
    # A visit's start marker sorts before its own first event (flag 0 < 1),
    # so a visit never counts its own first save as the ledger it loaded.
    markers = ev.groupBy("visit").agg(F.min("ord").alias("ord")).select(
        "visit", "ord", F.lit(0).alias("_flag"), F.lit(None).cast(saves.schema["save"].dataType).alias("save")
    )
    stream = markers.unionByName(saves.select("visit", "ord", F.lit(1).alias("_flag"), "save")).withColumn("_all", F.lit(0))
    loaded = (
        last_value_before(stream, ["_all"], ["ord", "_flag"], "save", "loaded", _slice("minute"))
        .where(F.col("save").isNull())
        .select("visit", "loaded")
    )
    return saves, loaded


def final_path(saves: DataFrame, loaded: DataFrame, max_rounds: int = 32) -> DataFrame:
    """Visits on the path from the last save to the root, each with its cutoff save.

    ``next_visit`` did the save that a visit loaded, with that save as the
    cutoff.  Pointer doubling: once the first n visits of the path are known, a
    table of jumps over n visits gives the next n, and joined with itself the
    jumps over 2n.  The jumps end when all lead beyond the root.  Both tables are
    stored after every second doubling, so that plans stay short.
    """
    save_visit = saves.select(F.col("save").alias("loaded"), F.col("visit").alias("next_visit"))
    savers = saves.select("visit").distinct()
    jump = loaded.join(savers, on="visit", how="left_semi").join(save_visit, on="loaded", how="inner")
    jump = reuse(jump.select("visit", "next_visit", F.col("loaded").alias("next_cutoff")))
    last = saves.agg(F.max_by("visit", "save").alias("visit"), F.max("save").alias("cutoff"))
    path = reuse(last.where(F.col("visit").isNotNull()))
    for _ in range(max_rounds):
        if jump.isEmpty():
            return path
        for _ in range(2):
            reached = path.join(jump, on="visit", how="inner")
            path = path.unionByName(reached.select(F.col("next_visit").alias("visit"), F.col("next_cutoff").alias("cutoff")))
            jump = jump.alias("a").join(jump.alias("b"), F.col("a.next_visit") == F.col("b.visit"), "inner").select(
                F.col("a.visit"), F.col("b.next_visit"), F.col("b.next_cutoff")
            )
        path, jump = reuse(path), reuse(jump)
    raise RuntimeError("save path longer than 4**max_rounds visits")


def replay(requests: DataFrame, deletions: DataFrame, actions: DataFrame, ledger: DataFrame, h: DataFrame) -> DataFrame:
    """Fate of every saved entry and every valid request after replaying all sessions.

    Columns: entry_id (ledger entries), request_id (requested entries),
    session_id (the session that staged a requested entry), outcome, in_final_ledger.
    Outcomes: ``kept``; ``deleted`` (a deletion on the final path removed it);
    ``restored_deletion`` (deleted only by saves that were later overwritten);
    ``lost_update`` (saved, then overwritten by a page that never saw it);
    ``discarded`` (staged, then dropped by the user); ``never_saved`` (staged, but
    the visit ended without a save or discard).
    """
    # Narrow rows that every step below reads, so they are written once as a table.
    stored = write_new_table(events(requests, deletions, actions, h), work_path(ledger.sparkSession, "session_events"))
    ev = ledger.sparkSession.read.parquet(stored)
    saves, loaded = save_tree(ev)
    path = final_path(saves, loaded)
    on_path = saves.join(path, on="visit", how="inner").where(F.col("save") <= F.col("cutoff")).select(
        "save", F.lit(True).alias("on_path")
    )
    saves = saves.join(on_path, on="save", how="left").withColumn("on_path", F.coalesce("on_path", F.lit(False)))

    # The visit's first save, post or discard after a request decides on it; a
    # post's own request row sorts before the save it triggers (flag 0 < 1).
    decisions = ev.where(F.col("kind").isin(SAVE, POST, DISCARD)).select(
        "visit", "ord", F.lit(1).alias("_flag"), F.lit(None).cast("bigint").alias("request_id"), F.col("ord").alias("decision")
    )
    staged = ev.where(F.col("kind").isin(STAGE, POST)).select(
        "visit", "ord", F.lit(0).alias("_flag"), "request_id", F.lit(None).cast(ev.schema["ord"].dataType).alias("decision")
    )
    decided = first_value_after(
        staged.unionByName(decisions), ["visit"], ["ord", "_flag"], "decision", "decided_by", _slice("hour")
    ).where(F.col("request_id").isNotNull())
    requested = decided.join(saves.select(F.col("save").alias("decided_by"), "on_path"), on="decided_by", how="left").select(
        F.lit(None).cast("bigint").alias("entry_id"),
        "request_id",
        F.col("visit.session_id").alias("session_id"),
        F.when(F.col("decided_by").isNull(), F.lit("never_saved"))
        .when(F.col("on_path").isNull(), F.lit("discarded"))
        .when(F.col("on_path"), F.lit("kept"))
        .otherwise(F.lit("lost_update"))
        .alias("outcome"),
    )

    deletes = saves.where(F.col("kind") == DELETE).groupBy("entry_id").agg(
        F.bool_or("on_path").alias("_on"), F.max(F.lit(True)).alias("_any")
    )
    base = ledger.where(F.col("status") == "committed").select("entry_id").join(deletes, on="entry_id", how="left")
    kept = base.select(
        "entry_id",
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("session_id"),
        F.when(F.col("_on"), F.lit("deleted"))
        .when(F.col("_any"), F.lit("restored_deletion"))
        .otherwise(F.lit("kept"))
        .alias("outcome"),
    )
    return kept.unionByName(requested).withColumn("in_final_ledger", F.col("outcome").isin(["kept", "restored_deletion"]))
