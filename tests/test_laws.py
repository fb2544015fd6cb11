"""Laws the jobs obey on the real tables, and the shape of their physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from balancete.operators import balances as bal
from balancete.operators import imports as imp
from balancete.operators import ledger as led
from balancete.plans import reports
from balancete.plans import statement as stmt
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables


def load(spark, root):
    h = hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))
    return h, tables.read_ledger(spark, root)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_deeper_statement_keeps_shallower_lines(spark, sf_dir):
    h, ledger = load(spark, sf_dir)
    deep = stmt.income_statement(h, ledger, 4)
    for depth in (1, 2, 3):
        assert as_set(stmt.income_statement(h, ledger, depth)) == as_set(deep.where(F.col("level") <= depth))


def test_staging_leaves_the_saved_statement_unchanged(spark, sf_dir):
    h, ledger = load(spark, sf_dir)
    staged = led.stage_entries(ledger, tables.read_requests(spark, sf_dir), h)
    assert staged.count() > ledger.count()
    assert as_set(stmt.income_statement(h, staged, 4)) == as_set(stmt.income_statement(h, ledger, 4))


def test_commit_is_idempotent_and_keeps_rows(spark, sf_dir):
    _, ledger = load(spark, sf_dir)
    once = led.commit_pending(ledger)
    assert as_set(led.commit_pending(once)) == as_set(once)
    assert once.count() == ledger.count()


def test_discard_is_idempotent(spark, sf_dir):
    _, ledger = load(spark, sf_dir)
    once = led.discard_pending(ledger)
    assert as_set(led.discard_pending(once)) == as_set(once)


def test_delete_never_changes_a_status(spark, sf_dir):
    _, ledger = load(spark, sf_dir)
    remaining = led.delete_entries(ledger, tables.read_deletions(spark, sf_dir))
    before = {r.entry_id: r.status for r in ledger.select("entry_id", "status").collect()}
    assert all(before[r.entry_id] == r.status for r in remaining.select("entry_id", "status").collect())


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    h, ledger = load(spark, sf_dir)
    baseline = as_set(stmt.income_statement(h, ledger, 4))
    assert as_set(stmt.income_statement(h.repartition(5), ledger.repartition(13, "entry_id"), 4)) == baseline
    numbered = as_set(led.number_entries(ledger.repartition(7)).select("entry_id", "row_id"))
    assert numbered == as_set(led.number_entries(ledger).select("entry_id", "row_id"))


def test_row_ids_are_dense(spark, sf_dir):
    _, ledger = load(spark, sf_dir)
    ids = [r.row_id for r in led.number_entries(ledger).select("row_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_merge_is_idempotent_and_order_free(spark, sf_dir):
    rows = tables.read_csv_rows(spark, sf_dir)
    merged = imp.merge_redeliveries(rows.limit(0), rows)
    assert as_set(imp.merge_redeliveries(merged, rows)) == as_set(merged)
    late, early = rows.where(F.col("loaded_at") > "2024-06-01"), rows.where(F.col("loaded_at") <= "2024-06-01")
    assert as_set(imp.merge_redeliveries(imp.merge_redeliveries(late.limit(0), late), early)) == as_set(merged)


def test_quarantine_and_ledger_cover_every_line(spark, sf_dir):
    typed = imp.parsed_latest(tables.read_csv_rows(spark, sf_dir))
    loaded = {(r.file_name, r.line_no) for r in imp.ledger_rows(typed).collect()}
    held = {(r.file_name, r.line_no) for r in imp.quarantine(typed).collect()}
    every = {(r.file_name, r.line_no) for r in imp.latest_deliveries(tables.read_csv_rows(spark, sf_dir)).collect()}
    assert not loaded & held and loaded | held == every


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_plan_pushes_filters_and_prunes_columns(spark, sf_dir):
    df = reports.income_statement(spark, sf_dir)
    df.collect()
    plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,committed)" in plan
    assert "EqualTo(sg_grupo_principal_dre,DRG)" in plan
    ledger_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "saldo" in line][0]
    assert "desc_conta_contabil_pn" not in ledger_schema and "created_at" not in ledger_schema


def test_no_python_udf_in_any_plan(spark, sf_dir):
    for job in (reports.income_statement, reports.line_totals, reports.statement_change_on_commit):
        assert "Python" not in plan_text(job(spark, sf_dir))
    typed = imp.parsed_latest(tables.read_csv_rows(spark, sf_dir))
    assert "Python" not in plan_text(typed) and "BatchEvalPython" not in plan_text(typed)


def test_balances_aggregate_before_the_join(spark, sf_dir):
    h, ledger = load(spark, sf_dir)
    plan = plan_text(stmt.statement_from_balances(h, bal.account_balances(ledger), 4))
    assert "partial_sum" in plan


def test_numbering_window_is_partitioned(spark, sf_dir):
    _, ledger = load(spark, sf_dir)
    plan = plan_text(led.number_entries(ledger))
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("_bucket" in line for line in windows)
