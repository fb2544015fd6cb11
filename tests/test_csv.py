"""CSV exports read by header name and written so they read back unchanged.

The export files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from balancete.operators import imports
from balancete.schema import CSV_HEADERS
from balancete.sources.csv_files import EXPORT_ROWS, read_ledger_csv, write_ledger_csv

HEADER = ";".join(CSV_HEADERS)


def write(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def rows_by_file(df):
    out = {}
    for r in df.collect():
        out.setdefault(Path(r.file_name).name, []).append(tuple(r)[1:])
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_columns_bound_by_header_name(spark, tmp_path):
    folder = tmp_path / "in"
    write(folder, "a.csv", HEADER + '\n2025-01-02;1;0310;"a;""b""";000001;1.234,56\n')
    reordered = "Saldo;Cod. Centro Custo;Extra;Data;sk_hierarquia_dre;Desc. Conta Contábil PN;Cod. Conta Contábil PN"
    write(folder, "b.csv", reordered + '\n10,00;000002;zz;03/04/2025;2.0;"a;""b""";0310\n')
    write(folder, "c.csv", HEADER + "\n")
    write(folder, "d.csv", HEADER + "\n2025-01-03;7;  3.1  ;  spaced  ;000003;\n")
    got = rows_by_file(read_ledger_csv(spark, str(folder)))
    assert got["a.csv"] == [("2025-01-02", "1", "0310", 'a;"b"', "000001", "1.234,56")]
    assert got["b.csv"] == [("03/04/2025", "2.0", "0310", 'a;"b"', "000002", "10,00")]
    assert "c.csv" not in got
    assert got["d.csv"] == [("2025-01-03", "7", "  3.1  ", "  spaced  ", "000003", None)]


def test_export_refuses_an_existing_folder(spark, tmp_path):
    ledger = spark.createDataFrame(
        [(dt.date(2025, 1, 2), 1, "1", "d", "c", D("1.00"))],
        "entry_date date, hierarchy_key bigint, account_code string, account_desc string, cost_center string, amount decimal(18,2)",
    )
    target = str(tmp_path / "export")
    write_ledger_csv(ledger, target)
    try:
        write_ledger_csv(ledger, target)
    except Exception as error:
        assert "already exists" in str(error) or "PATH_ALREADY_EXISTS" in str(error)
    else:
        raise AssertionError("second export should fail")


def test_a_file_missing_one_column_still_binds_by_name(spark, tmp_path):
    folder = tmp_path / "in"
    header = "Saldo;Cod. Centro Custo;Data;sk_hierarquia_dre;Cod. Conta Contábil PN"
    write(folder, "short.csv", header + "\n5,00;000001;2025-01-02;9;3.1\n")
    got = rows_by_file(read_ledger_csv(spark, str(folder)))
    assert got["short.csv"] == [("2025-01-02", "9", "3.1", None, "000001", "5,00")]


def test_byte_order_mark_before_the_header(spark, tmp_path):
    folder = tmp_path / "in"
    write(folder, "bom.csv", "\ufeff" + HEADER + "\n2025-01-02;1;3.1;d;c;1,00\n")
    got = rows_by_file(read_ledger_csv(spark, str(folder)))
    assert got["bom.csv"] == [("2025-01-02", "1", "3.1", "d", "c", "1,00")]


def test_quoted_header_names(spark, tmp_path):
    folder = tmp_path / "in"
    quoted = ";".join(f'"{name}"' for name in CSV_HEADERS)
    write(folder, "q.csv", quoted + "\r\n2025-01-02;1;3.1;d;c;1,00\r\n")
    got = rows_by_file(read_ledger_csv(spark, str(folder)))
    assert got["q.csv"] == [("2025-01-02", "1", "3.1", "d", "c", "1,00")]


def _read(spark, folder, text):
    (folder / "export.csv").write_text(text, encoding="utf-8")
    return read_ledger_csv(spark, str(folder / "export.csv")).drop("file_name").collect()


def test_wide_files_and_files_with_few_known_headers(spark, tmp_path):
    wide = ";".join([f"extra {i}" for i in range(100)] + ["Saldo"])
    values = ";".join([str(i) for i in range(100)] + ["1,50"])
    assert [r.saldo_txt for r in _read(spark, tmp_path, f"{wide}\n{values}\n")] == ["1,50"]
    few = _read(spark, tmp_path, "Data;Saldo;other\n2025-01-01;3,00;x\n")
    assert [(r.data_txt, r.saldo_txt, r.sk_txt) for r in few] == [("2025-01-01", "3,00", None)]


def test_a_data_line_may_repeat_the_header(spark, tmp_path):
    rows = _read(spark, tmp_path, "Data;Saldo\n2025-01-01;1\nData;Saldo\n")
    assert sorted(r.data_txt for r in rows) == ["2025-01-01", "Data"]


def test_no_task_gets_all_lines_of_a_large_file(spark, tmp_path):
    write(tmp_path, "a.csv", HEADER + "\n2025-01-02;1;3.1;d;c;1,00\n")
    lines = read_ledger_csv(spark, str(tmp_path), multi_line=False, with_loaded_at=True).withColumn("line_no", F.lit(1))
    typed = imports.typed_lines(lines, imports.delivery_formats(lines))
    latest = imports.latest_deliveries(lines)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (lines, typed, latest)]
    finally:
        spark.conf.set(threshold, before)
    assert not any("SortMergeJoin" in plan for plan in plans)
    # Copies are looked for after the lines of a file have been spread over tasks.
    spread = plans[2].index("Exchange hashpartitioning(file_name")
    assert "saldo_txt" in plans[2][:spread] and "Aggregate(keys=[file_name" not in plans[2][spread:].split("BroadcastExchange")[0]


def test_exported_files_are_of_bounded_size(spark, tmp_path):
    entry = ["date'2025-01-02' as entry_date", "id as hierarchy_key", "'3.1' as account_code", r"'two\nlines' as account_desc", "'c' as cost_center", "1.00 as amount"]
    ledger = spark.range(0, EXPORT_ROWS + 1, 1, 1).selectExpr(*entry)
    lines = read_ledger_csv(spark, write_ledger_csv(ledger, str(tmp_path / "export")))
    assert sorted(r["count"] for r in lines.groupBy("file_name", "desc_txt").count().collect()) == [1, EXPORT_ROWS]
    assert lines.select("sk_txt").distinct().count() == EXPORT_ROWS + 1
