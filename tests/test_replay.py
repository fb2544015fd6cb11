"""Session replay checked against a brute-force, one-event-at-a-time simulation.

The scenarios are made up for the test: a few sessions loading the page, staging,
saving, discarding, posting and deleting at random times (with ties and hour
boundaries), some requests invalid and some deletions naming unknown entries.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from balancete.operators.replay import replay
from tests import golden

VALID = [("CC1", "3101", 1), ("CC2", "4101", 3), ("CC2", "4101", 4), ("CC3", "4301", 7)]
ACTIONS = "action_id bigint, session_id string, action string, acted_at timestamp"
INVALID = [("CC9", "3101", 1), ("Selecione", "3101", 1), ("CC1", "3101", None)]


def scenario(seed: int):
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1, 9, 0)
    base_ids = [r[0] for r in golden.LEDGER_ROWS if r[1] == "committed"]
    sessions = [f"s{i}" for i in range(rng.randint(2, 5))]
    requests, deletions, actions = [], [], []
    for i in range(rng.randint(5, 45)):
        at = start + dt.timedelta(minutes=rng.choice([0, 5, 30, 59, 61, 90, 150, 200]) + rng.randint(0, 3))
        if rng.random() < 0.4:
            actions.append((i, rng.choice(sessions), rng.choice(["open", "save", "discard"]), at))
        elif rng.random() < 0.3:
            deletions.append((100 + i, rng.choice(sessions), at, rng.choice(base_ids + [999])))
        else:
            cc, acc, key = rng.choice(VALID if rng.random() < 0.8 else INVALID)
            form = "statement" if rng.random() < 0.35 else "editor"
            requests.append((i, rng.choice(sessions), form, at, at, dt.date(2025, 1, 1), cc, acc, key, 1.0))
    return base_ids, requests, deletions, actions


def simulate(base_ids, requests, deletions, actions):
    valid = {(cc, acc, key) for cc, acc, key in VALID}
    events = [((a[3], 0, a[0]), a[1], a[2], a[0]) for a in actions]
    for r in requests:
        accepted = (r[6], r[7], r[8]) in valid
        kind = "refused" if not accepted else "post" if r[2] == "statement" else "stage"
        events.append(((r[3], 1, r[0]), r[1], kind, r[0]))
    for d in deletions:
        events.append(((d[2], 2, d[0]), d[1], "delete", d[3]))
    saved = {("e", e) for e in base_ids}
    copies, pending = {}, {}
    ever_saved_requests, discarded = set(), set()
    deleted_somewhere = set()
    for _, session, kind, ref in sorted(events):
        if session not in copies or kind == "open":
            copies[session], pending[session] = set(saved), []
        if kind in ("open", "refused"):  # a refused request shows that the page had loaded the ledger
            continue
        if kind == "discard":
            discarded |= {x[1] for x in pending[session]}
            pending[session] = []
            continue
        if kind == "delete":
            deleted_somewhere.add(ref)
            copies[session].discard(("e", ref))
            saved = set(copies[session])
            continue
        if kind != "save":
            pending[session].append(("r", ref))
        if kind in ("post", "save"):
            copies[session] |= set(pending[session])
            ever_saved_requests |= {x[1] for x in pending[session]}
            pending[session] = []
            saved = set(copies[session])
    fates = {}
    for e in base_ids:
        if ("e", e) not in saved:
            fates[("e", e)] = "deleted"
        else:
            fates[("e", e)] = "restored_deletion" if e in deleted_somewhere else "kept"
    for _, session, kind, ref in events:
        if kind not in ("stage", "post"):
            continue
        if ("r", ref) in saved:
            fates[("r", ref)] = "kept"
        else:
            fates[("r", ref)] = (
                "lost_update" if ref in ever_saved_requests else "discarded" if ref in discarded else "never_saved"
            )
    return fates


@pytest.mark.parametrize("seed", range(12))
def test_replay_matches_step_by_step_simulation(spark, seed):
    base_ids, requests, deletions, actions = scenario(seed)
    req_df = spark.createDataFrame(requests, golden.REQUEST_SCHEMA)
    del_df = spark.createDataFrame(
        deletions, "deletion_id bigint, session_id string, requested_at timestamp, entry_id bigint"
    )
    act_df = spark.createDataFrame(actions, ACTIONS)
    got = replay(req_df, del_df, act_df, golden.ledger(spark), golden.hierarchy(spark)).collect()
    fates = {("e", r.entry_id) if r.entry_id is not None else ("r", r.request_id): r.outcome for r in got}
    assert fates == simulate(base_ids, requests, deletions, actions)
    assert all(r.in_final_ledger == (r.outcome in ("kept", "restored_deletion")) for r in got)


def test_session_that_opens_with_a_refused_request_loses_later_saves(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 9, minute)
    row = lambda i, s, t, triple: (i, s, "statement", at(t), at(t), dt.date(2025, 1, 1), *triple, 1.0)
    # "late" loads the ledger at 9:00 with a refused request, so its save at 9:10 overwrites the one of 9:05.
    requests = [row(1, "late", 0, INVALID[0]), row(2, "other", 5, VALID[0]), row(3, "late", 10, VALID[1])]
    none = spark.createDataFrame([], "deletion_id bigint, session_id string, requested_at timestamp, entry_id bigint")
    quiet = spark.createDataFrame([], ACTIONS)
    got = replay(spark.createDataFrame(requests, golden.REQUEST_SCHEMA), none, quiet, golden.ledger(spark), golden.hierarchy(spark))
    fates = {r.request_id: r.outcome for r in got.collect() if r.request_id}
    assert fates == {2: "lost_update", 3: "kept"}


def test_a_page_load_forgets_staged_entries_and_reads_what_others_saved(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 9, minute)
    row = lambda i, s, t: (i, s, "editor", at(t), at(t), dt.date(2025, 1, 1), *VALID[0], 1.0)
    requests = [row(1, "a", 1), row(2, "b", 2), row(3, "a", 5), row(4, "a", 7), row(5, "a", 9)]
    actions = [(1, "b", "save", at(3)), (2, "a", "open", at(4)), (3, "a", "save", at(6)), (4, "a", "discard", at(8))]
    none = spark.createDataFrame([], "deletion_id bigint, session_id string, requested_at timestamp, entry_id bigint")
    got = replay(
        spark.createDataFrame(requests, golden.REQUEST_SCHEMA), none, spark.createDataFrame(actions, ACTIONS), golden.ledger(spark), golden.hierarchy(spark)
    )
    fates = {r.request_id: r.outcome for r in got.collect() if r.request_id}
    assert fates == {1: "never_saved", 2: "kept", 3: "kept", 4: "discarded", 5: "never_saved"}
