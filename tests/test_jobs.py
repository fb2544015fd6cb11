"""Sources and jobs: fallback rules, write safety and parameter checks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from balancete.operators import audit
from balancete.plans import maintenance, reports
from balancete.sources.hierarchy import read_hierarchy, read_hierarchy_with_fallback
from balancete.sources.store import save_version
from balancete.sources.tables import HIERARCHY, table_path

from tests import golden


def test_fallback_used_only_when_main_is_missing(spark, sf_dir, tmp_path):
    fallback = table_path(sf_dir, HIERARCHY)
    got = read_hierarchy_with_fallback(spark, str(tmp_path / "missing"), fallback)
    assert got.count() == spark.read.parquet(fallback).count()
    main = str(tmp_path / "main")
    spark.read.parquet(fallback).limit(3).write.parquet(main)
    assert read_hierarchy_with_fallback(spark, main, fallback).count() == 3


def test_fallback_not_used_for_other_errors(spark, sf_dir, tmp_path):
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"this is not parquet")
    with pytest.raises(Exception):
        read_hierarchy_with_fallback(spark, str(broken), table_path(sf_dir, HIERARCHY)).collect()


def test_hierarchy_without_positions_gets_file_order(spark, sf_dir, tmp_path):
    plain = str(tmp_path / "h")
    spark.read.parquet(table_path(sf_dir, HIERARCHY)).drop("source_pos").write.parquet(plain)
    h = read_hierarchy(spark, plain)
    assert "source_pos" in h.columns and h.select("source_pos").distinct().count() == h.count()


def test_report_rejects_bad_depth_and_existing_folder(spark, sf_dir, tmp_path):
    with pytest.raises(ValueError):
        reports.statement_report_job(spark, sf_dir, depth=5)
    target = str(tmp_path / "report")
    first = reports.statement_report_job(spark, sf_dir, depth=1, output=target)
    assert first.count() > 0 and first.where(F.col("valor_total").startswith("R$ ")).count() == first.count()
    with pytest.raises(FileExistsError):
        reports.statement_report_job(spark, sf_dir, depth=1, output=target)


def test_versions_never_overwrite(spark, tmp_path):
    target = str(tmp_path / "v1")
    df = spark.range(3)
    assert save_version(df, "t", target).count() == 3
    with pytest.raises(Exception):
        save_version(df, "t", target)
    assert spark.read.parquet(target).count() == 3


def test_reports_can_read_stored_balances(spark, sf_dir, tmp_path):
    path = str(tmp_path / "balances")
    reports.refresh_balances(spark, sf_dir, path)
    for depth in (1, 4):
        from_store = {tuple(r) for r in reports.statement_from_stored_balances(spark, sf_dir, path, depth).collect()}
        assert from_store == {tuple(r) for r in reports.income_statement(spark, sf_dir, depth).collect()}


def _small_folder(spark, source, target, status_of_one=None):
    """A copy of the tables that the ledger jobs read; one entry may get a status made up for the test."""
    for name in ("dre_hierarchy", "entry_requests", "entry_deletions"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    ledger = spark.read.parquet(f"{source}/ledger_book.parquet")
    if status_of_one is not None:
        one = F.col("entry_id") == ledger.agg(F.min("entry_id")).first()[0]
        ledger = ledger.withColumn("status", F.when(one, status_of_one).otherwise(F.col("status")))
    ledger.write.parquet(f"{target}/ledger_book.parquet")
    return str(target)


def test_ledger_versions_keep_every_status(spark, small_dir, tmp_path):
    root = _small_folder(spark, small_dir, tmp_path, "")
    assert maintenance.commit_pending(spark, root).where("status = ''").count() == 1
    posted = maintenance.post_entries(spark, root)
    assert posted.where("status <> 'committed' or status is null").count() == 0
    assert posted.columns[:3] == ["entry_id", "status", "data"]


def test_requests_are_staged_once_and_show_in_the_statement_after_saving(spark, small_dir):
    first = maintenance.stage_entries(spark, small_dir)
    staged = first.count()
    assert staged > spark.read.parquet(f"{small_dir}/ledger_book.parquet").count()
    assert maintenance.stage_entries(spark, small_dir, ledger_path="latest").count() == staged
    assert maintenance.post_entries(spark, small_dir, ledger_path="latest").count() == staged
    after = {tuple(r) for r in reports.income_statement(spark, small_dir, ledger_path="latest").collect()}
    assert after != {tuple(r) for r in reports.income_statement(spark, small_dir).collect()}


def test_discarding_is_seen_by_the_next_job(spark, small_dir):
    maintenance.stage_entries(spark, small_dir)
    kept = maintenance.discard_pending(spark, small_dir, ledger_path="latest").count()
    assert maintenance.read_ledger(spark, small_dir, "latest").count() == kept
    assert maintenance.stage_entries(spark, small_dir, ledger_path="latest").count() == kept


def test_folders_have_their_own_ledger_versions(spark, small_dir, tmp_path):
    other = _small_folder(spark, small_dir, tmp_path)
    maintenance.stage_entries(spark, small_dir)
    with pytest.raises(FileNotFoundError):
        maintenance.read_ledger(spark, other, "latest")


def test_pair_named_only_under_unknown_groups_is_outside_the_statement(spark):
    h = golden.hierarchy(spark).withColumn("statement_group", F.lit(None).cast("string"))
    reasons = {r.reason for r in audit.unreached_amounts(golden.ledger(spark), h).collect()}
    assert "outside_statement" in reasons


def test_command_line_report(spark, small_dir, tmp_path, capsys):
    import json

    from balancete.__main__ import main

    target = str(tmp_path / "cli_report")
    main(["statement", "--root", small_dir, "--depth", "2", "--output", target, "--format", "csv"])
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert printed["job"] == "statement" and printed["rows"] > 0
    assert Path(target).exists()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_balances_equal_a_rebuild(spark, data_root, tmp_path, folder):
    from balancete.operators import balances as bal
    from balancete.operators import ledger as led
    from balancete.plans import maintenance
    from balancete.sources import tables

    root = str(data_root / folder)
    ledger = tables.read_ledger(spark, root)
    start = str(tmp_path / "start")
    maintenance.rebuild_balances(ledger, start)
    staged = ledger.where(F.col("status") == "pending")
    after_commit = maintenance.update_balances(spark, start, staged, staged.limit(0), str(tmp_path / "c"))
    expected = bal.account_balances(led.commit_pending(ledger))
    assert {tuple(r) for r in after_commit.collect()} == {tuple(r) for r in expected.collect()}
    deletions = tables.read_deletions(spark, root)
    removed = ledger.where(F.col("status") == "committed").join(deletions.select("entry_id").distinct(), "entry_id", "left_semi")
    after_delete = maintenance.update_balances(spark, start, removed.limit(0), removed, str(tmp_path / "d"))
    expected = bal.account_balances(led.delete_entries(ledger, deletions))
    assert {tuple(r) for r in after_delete.collect()} == {tuple(r) for r in expected.collect()}


def test_commit_and_delete_jobs_accept_stored_balances(spark, sf_dir, tmp_path):
    from balancete.plans import maintenance

    start = str(tmp_path / "start")
    reports.refresh_balances(spark, sf_dir, start)
    assert maintenance.commit_pending(spark, sf_dir, balances_path=start).count() > 0
    assert maintenance.delete_entries(spark, sf_dir, balances_path=start).count() > 0


@pytest.mark.parametrize("job", ["commit_pending", "post_entries", "delete_entries"])
def test_jobs_update_stored_balances_like_a_rebuild(spark, sf_dir, tmp_path, job):
    from balancete.operators import balances as bal
    from balancete.plans import maintenance
    from balancete.sources import ledger as lsrc

    start, incremental, rebuilt = (str(tmp_path / n) for n in ("start", "incremental", "rebuilt"))
    reports.refresh_balances(spark, sf_dir, start)
    run = getattr(maintenance, job)
    new_ledger = run(spark, sf_dir, balances_path=start, balances_out=incremental)
    run(spark, sf_dir, balances_out=rebuilt)
    expected = {tuple(r) for r in bal.account_balances(lsrc.conform_columns(new_ledger)).collect()}
    assert expected
    for path in (incremental, rebuilt):
        assert {tuple(r) for r in spark.read.parquet(path).select(*bal.PAIR, "balance").collect()} == expected


def test_jobs_chain_through_stored_versions(spark, sf_dir, tmp_path):
    from balancete.plans import maintenance

    staged_path, saved_path = str(tmp_path / "staged"), str(tmp_path / "saved")
    staged = maintenance.stage_entries(spark, sf_dir, ledger_out=staged_path)
    saved = maintenance.commit_pending(spark, sf_dir, ledger_path=staged_path, ledger_out=saved_path)
    assert saved.count() == staged.count()
    assert saved.where(F.col("status") != "committed").count() == 0
    latest = maintenance.stage_entries(spark, sf_dir)
    assert maintenance.read_ledger(spark, sf_dir, "latest").count() == latest.count()
