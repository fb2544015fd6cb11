"""Ledger versions share their unchanged folders, and chained jobs can be repeated."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from balancete.plans import maintenance, reports, review
from balancete.sources.versions import ENTRIES, read_parts


def files(folder: Path) -> dict[str, int]:
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_a_change_writes_only_what_is_new(spark, small_dir, tmp_path):
    paths = [str(tmp_path / name) for name in ("staged", "saved", "deleted", "discarded")]
    staged = maintenance.stage_entries(spark, small_dir, ledger_out=paths[0])
    before = files(tmp_path)
    book = spark.read.parquet(f"{small_dir}/ledger_book.parquet")
    assert spark.read.parquet(f"{paths[0]}/{ENTRIES}").count() == staged.count() - book.count()
    pending = staged.where("status = 'pending'").count()
    maintenance.commit_pending(spark, small_dir, ledger_path=paths[0], ledger_out=paths[1])
    assert spark.read.parquet(f"{paths[1]}/{ENTRIES}").count() == pending
    maintenance.delete_entries(spark, small_dir, ledger_path=paths[1], ledger_out=paths[2])
    maintenance.discard_pending(spark, small_dir, ledger_path=paths[2], ledger_out=paths[3])
    assert not Path(paths[2], ENTRIES).exists() and not Path(paths[3], ENTRIES).exists()
    after = files(tmp_path)
    assert all(after[path] == changed for path, changed in before.items())
    assert maintenance.read_ledger(spark, small_dir, paths[0]).count() == staged.count()


def test_a_stopped_job_leaves_no_version(spark, small_dir, monkeypatch):
    maintenance.stage_entries(spark, small_dir)
    known = maintenance.ledger_parts(spark, small_dir, "latest")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "write_parts", stop)
        with pytest.raises(RuntimeError):
            maintenance.commit_pending(spark, small_dir, ledger_path="latest")
    assert maintenance.ledger_parts(spark, small_dir, "latest") == known
    count = maintenance.read_ledger(spark, small_dir, "latest").count()
    assert maintenance.stage_entries(spark, small_dir, ledger_path="latest").count() == count


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closing_again_changes_nothing(spark, data_root, tmp_path, folder):
    root = str(data_root / folder)
    first = rows(maintenance.close_ledger(spark, root, export_path=str(tmp_path / "csv")))
    closed = maintenance.read_ledger(spark, root, "latest")
    assert closed.where("status <> 'committed'").count() == 0 and (tmp_path / "csv").exists()
    assert rows(maintenance.close_ledger(spark, root, "latest")) == first
    assert rows(maintenance.read_ledger(spark, root, "latest")) == rows(closed)
    assert rows(reports.income_statement(spark, root, ledger_path="latest")) == first


def test_restored_version_equals_the_first(spark, small_dir, tmp_path):
    path = str(tmp_path / "staged")
    staged = rows(maintenance.stage_entries(spark, small_dir, ledger_out=path))
    maintenance.commit_pending(spark, small_dir, ledger_path=path)
    assert rows(maintenance.restore_version(spark, small_dir, path)) == staged
    assert read_parts(spark, path) == maintenance.ledger_parts(spark, small_dir, "latest")


def test_repaired_entries_are_no_longer_stray(spark, sf_dir, tmp_path):
    repaired = str(tmp_path / "repaired")
    found = review.repair_hierarchy_keys(spark, sf_dir, ledger_out=repaired)
    left = review.repair_hierarchy_keys(spark, sf_dir, repaired)
    assert found.where("new_key is not null").count() > 0 and left.where("new_key is not null").count() == 0
    assert rows(left) == rows(found.where("new_key is null"))
    ledger = maintenance.read_ledger(spark, sf_dir, repaired)
    assert rows(ledger.drop("hierarchy_key")) == rows(maintenance.read_ledger(spark, sf_dir).drop("hierarchy_key"))


def test_drilldown_adds_up_to_the_statement(spark, sf_dir):
    lines = ["line_label", "line_order", "level"]
    found = review.statement_drilldown(spark, sf_dir).groupBy(*lines).agg(F.sum("amount").alias("found"))
    both = reports.income_statement(spark, sf_dir).join(found, lines, "left")
    assert both.where("total <> coalesce(found, 0)").count() == 0 and both.where("found <> 0").count() > 0


def test_a_late_posting_restates_its_month(spark):
    # A small hierarchy and ledger made up for the test.
    from balancete.operators.review import restated_months

    h = spark.createDataFrame(
        [(1, 7, "3.1", "001", "DRG", 1, 10, "Receita")],
        "source_pos long, hierarchy_key long, account_code string, cost_center string, statement_group string, level int, line_order long, line_label string",
    )
    ledger = spark.sql("""
        select 'committed' as status, date'2024-01-31' as entry_date, 7L as hierarchy_key, '3.1' as account_code,
               amount, cast(at as timestamp) as created_at
        from values (cast(100 as decimal(18, 2)), '2024-02-06 00:00:00+00:00'), (5, '2024-02-06 00:00:01+00:00') as t(amount, at)
    """)
    got = [(str(r.month), r.line_label, r.reported, r.current, r.change) for r in restated_months(h, ledger).collect()]
    assert got == [("2024-01-01", "Receita", 100, 105, 5)]


def test_day_first_deliveries_keep_their_days(spark):
    # Delivered lines made up for the test.
    from balancete.operators.imports import parsed_latest

    lines = [("a.csv", 1, "03/04/2025"), ("a.csv", 2, "25/04/2025"), ("b.csv", 1, "03/04/2025"), ("b.csv", 2, "04/25/2025")]
    rows = spark.createDataFrame([(*line, "1", "3.1", "x", "001", "1.00") for line in lines],
                                 "file_name string, line_no long, data_txt string, sk_txt string, conta_txt string, desc_txt string, centro_txt string, saldo_txt string")
    got = {(r.file_name, r.line_no): str(r.entry_date) for r in parsed_latest(rows.withColumn("loaded_at", F.current_timestamp())).collect()}
    assert got == {("a.csv", 1): "2025-04-03", ("a.csv", 2): "2025-04-25", ("b.csv", 1): "2025-03-04", ("b.csv", 2): "2025-04-25"}
