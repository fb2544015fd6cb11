"""Continuous import of ledger CSV deliveries.

Each arriving line is typed once, as it lands, by a stateless projection and
appended to the import log through Spark's Parquet file sink, whose commit log
makes every micro-batch land exactly once across restarts.  Both readings of
the amount (Brazilian and plain) are kept, with the per-line evidence of the
delivery's format, because a delivery's format is a property of all its lines.

The ledger is the log read through :func:`current_ledger`: the latest
delivery of each file wins, so a re-delivered file replaces its earlier lines
and a delivery older than one already loaded changes nothing, whatever order
the deliveries arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.functions import (
    date_problem,
    parse_br_amount,
    parse_entry_date,
    parse_key_text,
    parse_plain_amount,
    slash_date_reading,
)
from balancete.operators import imports as imp
from balancete.schema import COMMITTED
from balancete.sources.store import save_version

CURRENT_LEDGER = [
    "file_name", "line_no", "status", "entry_date", "hierarchy_key",
    "account_code", "account_desc", "cost_center", "amount",
]


def typed_arrivals(lines: DataFrame) -> DataFrame:
    """Per arriving line: its delivery, typed fields, both amount and both date readings.

    Keeping both readings (and the per-line evidence of the delivery's
    formats) lets the ledger view decide per delivery without re-parsing.
    """
    return lines.select(
        "file_name",
        "line_no",
        "loaded_at",
        "data_txt",
        parse_entry_date(F.col("data_txt"), False).alias("entry_date"),
        date_problem(F.col("data_txt"), False).alias("date_problem"),
        parse_entry_date(F.col("data_txt"), True).alias("entry_date_dayfirst"),
        date_problem(F.col("data_txt"), True).alias("date_problem_dayfirst"),
        slash_date_reading(F.col("data_txt")).alias("date_reading"),
        parse_key_text(F.col("sk_txt")).alias("hierarchy_key"),
        F.col("conta_txt").alias("account_code"),
        F.col("desc_txt").alias("account_desc"),
        F.col("centro_txt").alias("cost_center"),
        parse_br_amount(F.col("saldo_txt")).alias("amount_br"),
        parse_plain_amount(F.col("saldo_txt")).alias("amount_plain"),
        imp.not_br_amount(F.col("saldo_txt")).alias("marks_br"),
    )


def start_csv_import(
    lines: DataFrame,
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending typed arriving lines to the import log at ``log_path``."""
    writer = (
        typed_arrivals(lines)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(log: DataFrame, dayfirst: bool | str) -> DataFrame:
    """Latest deliveries with the chosen date reading in ``entry_date`` / ``date_problem``."""
    formats = log.groupBy(*imp.DELIVERY).agg(
        F.bool_or("marks_br").alias("_is_br"),
        (
            (F.count_if(F.col("date_reading") == "dayfirst") > 0)
            & (F.count_if(F.col("date_reading") == "monthfirst") == 0)
        ).alias("_auto_dayfirst"),
    )
    latest = imp.latest_deliveries(log).join(F.broadcast(formats), on=imp.DELIVERY, how="left")
    use_dayfirst = F.col("_auto_dayfirst") if dayfirst == "auto" else F.lit(bool(dayfirst))
    return latest.withColumns(
        {
            "entry_date": F.when(use_dayfirst, F.col("entry_date_dayfirst")).otherwise(F.col("entry_date")),
            "date_problem": F.when(use_dayfirst, F.col("date_problem_dayfirst")).otherwise(F.col("date_problem")),
        }
    )


def current_ledger(spark: SparkSession, log_path: str, dayfirst: bool | str = "auto") -> DataFrame:
    """The saved ledger the import log holds: latest deliveries, valid dates only.

    ``dayfirst`` is the slash-date order, or ``'auto'`` for each delivery's own.
    """
    latest = _latest(spark.read.parquet(log_path), dayfirst)
    return latest.where(F.col("date_problem").isNull()).select(
        "file_name",
        "line_no",
        F.lit(COMMITTED).alias("status"),
        "entry_date",
        "hierarchy_key",
        "account_code",
        "account_desc",
        "cost_center",
        F.when(F.col("_is_br"), F.col("amount_br")).otherwise(F.col("amount_plain")).alias("amount"),
    )


def current_quarantine(spark: SparkSession, log_path: str, dayfirst: bool | str = "auto") -> DataFrame:
    """Lines of the latest deliveries set aside for a missing or invalid date."""
    latest = _latest(spark.read.parquet(log_path), dayfirst)
    return latest.where(F.col("date_problem").isNotNull()).select(
        "file_name", "line_no", "loaded_at", "data_txt", F.col("date_problem").alias("reason")
    )


def store_current_ledger(
    spark: SparkSession,
    log_path: str,
    ledger_path: str | None = None,
    quarantine_path: str | None = None,
    dayfirst: bool | str = "auto",
) -> DataFrame:
    """Store the ledger and quarantine the import log holds now as new table versions.

    Run after a batch (or on a schedule) to publish the ledger table that
    reports read; returns the stored ledger.
    """
    save_version(current_quarantine(spark, log_path, dayfirst), "import_quarantine", quarantine_path)
    return save_version(current_ledger(spark, log_path, dayfirst), "import_ledger", ledger_path)
