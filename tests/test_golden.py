"""Hand-derived results on the golden hierarchy and ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from balancete.operators import balances as bal
from balancete.operators import hierarchy as hier
from balancete.operators import ledger as led
from balancete.operators import requests as req
from balancete.plans import statement as stmt
from balancete.sources.ledger import conform_columns
from tests import golden


@pytest.fixture()
def h(spark):
    return golden.hierarchy(spark)


@pytest.fixture()
def ledger(spark):
    return golden.ledger(spark)


def lines(df):
    return [(r.line_label, r.line_order, r.level, r.total) for r in df.collect()]


def test_account_balances(ledger):
    got = {(r.account_code, r.hierarchy_key): r.balance for r in bal.account_balances(ledger).collect()}
    assert got == golden.EXPECTED_BALANCES


def test_statement_depth_4_in_order(h, ledger):
    expected = [row[:4] for row in golden.EXPECTED_STATEMENT]
    assert lines(stmt.income_statement(h, ledger, 4)) == expected


@pytest.mark.parametrize("depth,count", [(1, 2), (2, 5), (3, 6), (4, 7)])
def test_shallower_depths_keep_rows_and_totals(h, ledger, depth, count):
    got = lines(stmt.income_statement(h, ledger, depth))
    expected = [row[:4] for row in golden.EXPECTED_STATEMENT if row[2] <= depth]
    assert len(got) == count
    assert got == expected


def test_formatted_report(h, ledger):
    shown = stmt.present_statement(stmt.income_statement(h, ledger, 4)).collect()
    assert [(r.grupo_dre, r.valor_total) for r in shown] == [(row[0], row[4]) for row in golden.EXPECTED_STATEMENT]


def test_depth_outside_range_is_rejected(h, ledger):
    for depth in (0, 5, "2"):
        with pytest.raises(ValueError):
            stmt.income_statement(h, ledger, depth)


def test_each_depth_matches_separate_runs(h, ledger):
    fanned = stmt.income_statement_each_depth(h, ledger).collect()
    for depth in range(1, 5):
        got = [(r.line_label, r.line_order, r.level, r.total) for r in fanned if r.depth == depth]
        assert got == lines(stmt.income_statement(h, ledger, depth))


def test_cost_centers_and_accounts(h):
    assert [r.cost_center for r in hier.cost_centers(h).collect()] == ["CC1", "CC2", "CC3"]
    assert [r.account_code for r in hier.accounts(h).collect()] == ["1101", "3101", "3201", "4101", "4201", "4301"]


def test_pending_count(ledger):
    assert led.pending_count(ledger).first().pending == 2


def test_candidate_keys(spark, h):
    pairs = spark.createDataFrame(
        [(1, "CC2", "4101"), (2, "CC3", "4101"), (3, "CC1", "4101")], "request_id bigint, cost_center string, account_code string"
    )
    got = sorted((r.cost_center, r.hierarchy_key) for r in req.candidate_keys(pairs, h).collect())
    assert got == [("CC2", 3), ("CC2", 4), ("CC3", 3)]


def test_validation_rejects_unknown_and_incomplete(spark, h):
    reasons_by_id = {r.request_id: r.reject_reason for r in req.validate_entries(golden.ledger_as_requests(spark), h).collect()}
    assert {i for i, reason in reasons_by_id.items() if reason} == {1, 7, 8}
    assert reasons_by_id[8] == "incomplete"
    assert reasons_by_id[1] == reasons_by_id[7] == "not_in_hierarchy"


def test_descriptions_follow_file_order(spark, h):
    asked = spark.createDataFrame(
        [(1, "3201", 2), (2, "4201", 6), (3, "9999", 99)], "request_id bigint, account_code string, hierarchy_key bigint"
    )
    got = {r.request_id: r.account_desc for r in req.describe_entries(asked, h).collect()}
    assert got == {1: "Receita Líquida", 2: None, 3: ""}


def test_commit_then_statement(h, ledger):
    committed = led.commit_pending(ledger)
    statuses = [r.status for r in committed.collect()]
    assert statuses.count("committed") == 11 and statuses.count("pending") == 0
    totals = {r.line_order: r.total for r in stmt.income_statement(h, committed, 4).collect()}
    assert totals[10] == D("1233433.39") and totals[11] == D("1234667.89") and totals[22] == D("-200.00")


def test_post_one_request_commits_everything(spark, h, ledger):
    posted = led.post_entries(ledger, golden.request(spark, 100, "CC1", "3101", 1, 10.0), h).collect()
    assert len(posted) == 12 and all(r.status == "committed" for r in posted)
    new = [r for r in posted if r.entry_id == 11]
    assert new and new[0].account_desc == "Receita Líquida" and new[0].amount == D("10.00")


def test_discard_leaves_statement_unchanged(h, ledger):
    kept = led.discard_pending(ledger)
    assert kept.count() == 9 and kept.where(F.col("status") == "pending").count() == 0
    assert lines(stmt.income_statement(h, kept, 4)) == lines(stmt.income_statement(h, ledger, 4))


def test_delete_keeps_statuses(spark, h, ledger):
    ids = spark.createDataFrame([(2,), (2,), (77,)], "entry_id bigint")
    remaining = led.delete_entries(ledger, ids)
    statuses = [r.status for r in remaining.collect()]
    assert statuses.count("committed") == 8 and statuses.count("pending") == 2
    totals = {r.line_order: r.total for r in stmt.income_statement(h, remaining, 4).collect()}
    assert totals[10] == D("1234567.89")


def test_stage_numbers_new_entries_after_the_largest_id(spark, h, ledger):
    requests = golden.request(spark, 5, "CC2", "4101", 4, 1.005, minute=2).unionByName(
        golden.request(spark, 4, "CC1", "3201", 2, -3.0, minute=1)
    ).unionByName(golden.request(spark, 6, "CC9", "3201", 2, 1.0, minute=0))
    staged = led.stage_entries(ledger, requests, h)
    new = sorted((r.entry_id, r.account_code, r.status, r.amount) for r in staged.collect() if r.entry_id > 10)
    assert new == [(11, "3201", "pending", D("-3.00")), (12, "4101", "pending", D("1.01"))]
    assert lines(stmt.income_statement(h, staged, 4)) == lines(stmt.income_statement(h, ledger, 4))


def test_stage_on_empty_ledger_starts_at_zero(spark, h, ledger):
    staged = led.stage_entries(ledger.limit(0), golden.request(spark, 1, "CC1", "3101", 1, 5.0), h)
    assert [r.entry_id for r in staged.collect()] == [0]


def test_number_entries_committed_first(ledger):
    ids = {r.entry_id: r.row_id for r in led.number_entries(ledger).collect()}
    assert sorted(ids.values()) == list(range(11))
    assert ids[9] == 9 and ids[10] == 10 and ids[0] == 0


def test_statement_status(spark, h, ledger):
    assert stmt.statement_status(h, ledger, 1).first().status == "ok"
    assert stmt.statement_status(h.limit(0), ledger, 1).first().status == "no_input"
    assert stmt.statement_status(h, ledger.where("status = 'pending'"), 1).first().status == "no_input"
    deep_only = h.where("level = 4")
    assert stmt.statement_status(deep_only, ledger, 1).first().status == "no_lines"


def test_empty_ledger_gives_every_line_at_zero(h, ledger):
    got = lines(stmt.income_statement(h, ledger.limit(0), 4))
    assert [row[:3] for row in got] == [row[:3] for row in golden.EXPECTED_STATEMENT]
    assert all(row[3] == D("0.00") for row in got)


def test_source_columns_get_working_names_and_others_stay(spark):
    stored = "sk_hierarquia_dre bigint, saldo double, cod_conta_contabil_pn string, note string, data string, cod_centro_custo string"
    got = conform_columns(spark.createDataFrame([(1, 5.0, "3101", "x", "2025-01-10", "CC1")], stored))
    assert got.columns == ["hierarchy_key", "amount", "account_code", "note", "entry_date", "cost_center"]
    assert tuple(got.first()) == (1, 5.0, "3101", "x", "2025-01-10", "CC1")
    assert conform_columns(got, {"note": "memo"}).columns[3] == "memo"


def test_levels_are_chosen_one_by_one(h):
    rows = lambda df: sorted(r.source_pos for r in df.collect())
    assert rows(hier.filter_levels(h)) == [1, 3, 5, 6, 9, 10]
    assert rows(hier.filter_levels(h, [1, 3])) == [1, 3, 5, 6, 7, 9, 10]
    assert rows(hier.filter_levels(h, [])) == []


def test_accepted_requests_become_described_entries(spark, h):
    at, day = dt.datetime(2025, 1, 1, 9), dt.date(2025, 3, 4)
    row = lambda i, *asked: (i, "s1", "editor", at, at, day, *asked)
    requests = [
        row(1, "CC1", "3101", 1, 10.0),
        row(2, "CC2", "4101", 4, 0.125),  # half a cent is rounded up
        row(3, "CC3", "4101", 3, -7.5),
        row(4, "CC1", "4101", 3, 1.0),  # the hierarchy has this account and key under other cost centres
        row(5, None, "3101", 1, 1.0),
    ]
    got = req.build_entries(spark.createDataFrame(requests, golden.REQUEST_SCHEMA), h)
    fields = ("request_id", "entry_date", "hierarchy_key", "account_code", "account_desc", "cost_center", "amount")
    assert sorted(tuple(r) for r in got.select(*fields).collect()) == [
        (1, day, 1, "3101", "Receita Líquida", "CC1", D("10.00")),
        (2, day, 4, "4101", "Bônus", "CC2", D("0.13")),
        (3, day, 3, "4101", "Despesas", "CC3", D("-7.50")),
    ]
