"""Streaming jobs: restarts from a checkpoint neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from balancete.operators import balances as bal
from balancete.operators import imports as imp
from balancete.plans.maintenance import ledger_parts
from balancete.plans.statement import statement_from_balances
from balancete.schema import REQUEST_COLUMNS, rename
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables
from balancete.sources.versions import REJECTED, read_entries, read_rows
from balancete.streaming import imports as simp
from balancete.streaming import ledger as sled
from balancete.streaming import live_ledger as live
from balancete.streaming.publish import committed_versions, latest_version, publisher


def as_set(df):
    return {tuple(r) for r in df.collect()}


def land(df, folder, part):
    df.coalesce(1).write.parquet(f"{folder}/part={part}")


def stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def run(query):
    query.awaitTermination(300)
    assert not query.isActive and query.exception() is None


def test_csv_import_survives_a_restart(spark, small_dir, tmp_path):
    rows = tables.read_csv_rows(spark, small_dir)
    deliveries = [tuple(r) for r in rows.select("file_name", "loaded_at").distinct().orderBy("loaded_at").collect()]
    half = len(deliveries) // 2
    landing, log, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    cut = deliveries[half][1]
    land(rows.where(F.col("loaded_at") < cut), landing, 0)
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    first = spark.read.parquet(log).count()
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    assert spark.read.parquet(log).count() == first
    land(rows.where(F.col("loaded_at") >= cut), landing, 1)
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    assert spark.read.parquet(log).count() == rows.count()
    expected = imp.ledger_rows(imp.parsed_latest(rows))
    assert as_set(simp.current_ledger(spark, log)) == as_set(expected)
    assert as_set(simp.current_quarantine(spark, log)) == as_set(imp.quarantine(imp.parsed_latest(rows)))


def test_late_delivery_of_an_older_version_changes_nothing(spark, small_dir, tmp_path):
    rows = tables.read_csv_rows(spark, small_dir)
    latest = rows.groupBy("file_name").agg(F.max("loaded_at").alias("m"))
    newest = rows.join(latest, "file_name").where(F.col("loaded_at") == F.col("m")).drop("m")
    older = rows.join(latest, "file_name").where(F.col("loaded_at") < F.col("m")).drop("m")
    landing, log, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    land(newest, landing, 0)
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    before = as_set(simp.current_ledger(spark, log))
    land(older, landing, 1)
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    assert as_set(simp.current_ledger(spark, log)) == before


def test_balances_stream_restarts_without_double_counting(spark, small_dir, tmp_path):
    stored = tables.read_table(spark, small_dir, tables.LEDGER)
    cut = stored.approxQuantile("entry_id", [0.5], 0.0)[0]
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(stored.where(F.col("entry_id") < cut), landing, 0)
    def source():
        return tables.conform_stream(stream(spark, stored.schema, landing))

    run(sled.start_balance_stream(source(), out, ckpt))
    land(stored.where(F.col("entry_id") >= cut), landing, 1)
    run(sled.start_balance_stream(source(), out, ckpt))
    assert as_set(latest_version(spark, out)) == as_set(bal.account_balances(tables.read_ledger(spark, small_dir)))


def test_statement_stream_matches_the_batch_statement(spark, small_dir, tmp_path):
    stored = tables.read_table(spark, small_dir, tables.LEDGER)
    h = hsrc.read_hierarchy(spark, tables.table_path(small_dir, tables.HIERARCHY))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(stored, landing, 0)
    run(sled.start_statement_stream(tables.conform_stream(stream(spark, stored.schema, landing)), h, out, ckpt))
    expected = statement_from_balances(h, bal.account_balances(tables.read_ledger(spark, small_dir)), 4)
    assert as_set(latest_version(spark, out)) == as_set(expected)


def test_streamed_requests_join_the_ledger_once(spark, small_dir, tmp_path):
    stored = tables.read_table(spark, small_dir, tables.REQUESTS)
    h = hsrc.read_hierarchy(spark, tables.table_path(small_dir, tables.HIERARCHY))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "ledger")
    start = ledger_parts(spark, small_dir)

    def stage(checkpoint):
        requests = rename(stream(spark, stored.schema, landing), REQUEST_COLUMNS)
        run(live.start_request_staging(requests, h, start, root, str(tmp_path / checkpoint)))
        parts = live.current_parts(spark, root)
        return read_entries(spark, parts), read_rows(spark, parts, REJECTED)

    land(stored.where("request_id % 2 = 0"), landing, 0)
    stage("ckpt")
    land(stored.where("request_id % 2 = 1"), landing, 1)
    ledger, refused = stage("ckpt")
    book = tables.read_ledger(spark, small_dir)
    assert ledger.count() - book.count() + refused.count() == stored.count() and refused.count() > 0
    assert ledger.select("entry_id").distinct().count() == ledger.count()
    assert ledger.where("status = 'pending'").count() > book.where("status = 'pending'").count()
    again, _ = stage("another checkpoint")
    assert as_set(again) == as_set(ledger)


def test_sessions_decide_about_their_requests_in_any_order(spark, small_dir, tmp_path):
    """Events made up for the test arrive in random order and twice; a plain replay in time order gives the same ledger."""
    draw = random.Random(5)
    h = hsrc.read_hierarchy(spark, tables.table_path(small_dir, tables.HIERARCHY))
    valid = h.where("cost_center <> 'Selecione'").select("cost_center", "account_code", "hierarchy_key").first()
    start = ledger_parts(spark, small_dir)
    ids = [row.entry_id for row in tables.read_ledger(spark, small_dir).select("entry_id").limit(5).collect()]
    day, events = dt.datetime(2025, 3, 1, 9), []
    for number in range(400):
        kind = draw.choice(["request"] * 5 + ["save", "discard", "open", "delete"])
        at = day + dt.timedelta(minutes=draw.randint(0, 400))
        keys = tuple(valid) if draw.random() < 0.8 else ("none", None, 1)
        fields = (draw.choice(["editor", "editor", "statement"]), day.date(), *keys, 1.005) if kind == "request" else (None,) * 6
        source = {"request": 1, "delete": 2}.get(kind, 0)
        events.append((f"s{draw.randint(0, 9)}", at, source, number, kind, *fields, draw.choice(ids) if kind == "delete" else None))
    staged, decided = {f"s{k}": [] for k in range(10)}, {}
    for session, _, _, number, kind, form, _, center, *_ in sorted(events, key=lambda e: e[1:4]):
        if kind == "request" and center != "none":
            staged[session].append(number)
            decided[number] = "pending"
        if kind == "save" or kind == "request" and center != "none" and form == "statement":
            decided |= dict.fromkeys(staged[session], "committed")
            staged[session] = []
        elif kind in ("discard", "open"):
            for request in staged[session]:
                del decided[request]
            staged[session] = []

    schema = ("session_id string, at timestamp, source int, id long, kind string, form string, entry_date date, cost_center string, "
              "account_code string, hierarchy_key long, amount double, entry_id long")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "ledger")
    draw.shuffle(events)
    deleted = {event[-1] for event in events} - {None}
    for number, (part, checkpoint) in enumerate(((events[:150], "a"), (events[100:300], "a"), (events[300:], "b"))):
        rows = spark.createDataFrame(part, schema)
        land(rows, landing, number)
        run(live.start_live_ledger(stream(spark, rows.schema, landing), h, start, root, str(tmp_path / checkpoint)))
    entries = read_entries(spark, live.current_parts(spark, root), with_requests=True)
    got = {row.request_id: row.status for row in entries.where("request_id is not null").collect()}
    assert got == decided and set(got.values()) == {"committed", "pending"}
    book = tables.read_ledger(spark, small_dir)
    assert as_set(entries.where("request_id is null").drop("request_id")) == as_set(book.where(~F.col("entry_id").isin(deleted)))
    assert entries.select("entry_id").distinct().count() == entries.count()


def test_a_new_checkpoint_goes_on_publishing(spark, tmp_path):
    root = str(tmp_path / "pub")
    first, second = publisher(root, checkpoint="a"), publisher(root, checkpoint="b")
    for number in range(5):
        first(spark.range(number), number)
    second(spark.range(9), 0)
    assert latest_version(spark, root).count() == 9 and len(committed_versions(spark, root)) == 4


def test_a_replayed_batch_is_published_once(spark, tmp_path):
    root = str(tmp_path / "pub")
    publish = publisher(root)
    df = spark.range(5)
    publish(df, 0)
    publish(df, 0)
    publish(df.limit(2), 1)
    assert [b for b, _ in committed_versions(spark, root)] == [0, 1]
    assert latest_version(spark, root).count() == 2


def test_streamed_import_reads_each_delivery_in_its_date_order(spark, small_dir, tmp_path):
    rows = tables.read_csv_rows(spark, small_dir)
    at = dt.datetime(2025, 5, 1, 8, 0)
    # A day-first delivery made up for the test: 25/04 only reads day first.
    made_up = spark.createDataFrame(
        [
            ("entrada/test/dmy.csv", 1, at, "25/04/2025", "1", "3.1", "d", "000001", "1,00"),
            ("entrada/test/dmy.csv", 2, at, "03/04/2025", "1", "3.1", "d", "000001", "2,00"),
        ],
        rows.schema,
    )
    rows = rows.unionByName(made_up)
    landing, log, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    land(rows, landing, 0)
    run(simp.start_csv_import(stream(spark, rows.schema, landing), log, ckpt))
    for order in (False, "auto"):
        expected = imp.ledger_rows(imp.parsed_latest(rows, dayfirst=order))
        assert as_set(simp.current_ledger(spark, log, order)) == as_set(expected)
    auto = {r.line_no: r.entry_date for r in simp.current_ledger(spark, log, "auto").where("file_name = 'entrada/test/dmy.csv'").collect()}
    assert auto == {1: dt.date(2025, 4, 25), 2: dt.date(2025, 4, 3)}
