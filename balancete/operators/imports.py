"""Imported ledger CSV lines: deliveries, format detection, parsing and quarantine.

Input frames hold one row per data line as read: ``file_name``, ``line_no``,
``loaded_at`` (when that delivery of the file landed) and the six text fields
``data_txt``, ``sk_txt``, ``conta_txt``, ``desc_txt``, ``centro_txt``,
``saldo_txt``.  A file may be delivered again later; its latest delivery
replaces the earlier ones, and a line read twice within a delivery counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import (
    date_problem,
    date_problem_by,
    parse_entry_date_by,
    slash_date_reading,
    is_missing_amount,
    is_plain_number,
    parse_br_amount,
    parse_entry_date,
    parse_key_text,
    parse_plain_amount,
)
from balancete.operators.numbering import id_range, dense_number
from balancete.schema import COMMITTED

DELIVERY = ["file_name", "loaded_at"]
LINE_KEY = ["file_name", "line_no"]
BR = "br"
PLAIN = "plain"


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery, each (file_name, line_no) once.

    The latest ``loaded_at`` per file is a partial aggregate, broadcast since it
    has one row per file.  Lines read twice within one delivery are exact copies,
    so a hash ``distinct`` collapses them.  The lines are spread by their key
    before: a task that reads a well compressed file would otherwise have to hold
    all of its lines to look for copies among them.
    """
    latest = rows.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    found = rows.join(F.broadcast(latest), on=DELIVERY, how="left_semi").select(*rows.columns)
    return found.repartition(*LINE_KEY).distinct()


def merge_redeliveries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` lines into the import table ``current``, keyed by (file_name, line_no).

    A later delivery of a file replaces all of its earlier lines; merging the
    same rows again, or in another order, gives the same table.
    """
    return latest_deliveries(current.unionByName(incoming))


def not_br_amount(c) -> F.Column:
    """True when the text is present and not a plain number: it marks a Brazilian file."""
    return ~is_missing_amount(c) & ~is_plain_number(c)


def detect_amount_format(rows: DataFrame) -> DataFrame:
    """file_name, loaded_at, amount_format ('br' or 'plain') per delivery.

    A delivery is Brazilian as soon as one present amount is not a plain
    number; the test is a map-side ``bool_or``, one pass over the lines.
    """
    return rows.groupBy(*DELIVERY).agg(
        F.when(F.bool_or(not_br_amount(F.col("saldo_txt"))), F.lit(BR)).otherwise(F.lit(PLAIN)).alias("amount_format")
    )


def date_order_profile(rows: DataFrame) -> DataFrame:
    """Per delivery: slash dates readable only day first or only month first, and the order to use.

    Columns: file_name, loaded_at, dayfirst_only, monthfirst_only, date_order
    ('dayfirst' when some dates read only day first and none only month first,
    else 'monthfirst').  One map-side aggregation over the delivery's lines.
    """
    reading = slash_date_reading(F.col("data_txt"))
    return rows.groupBy(*DELIVERY).agg(
        F.count_if(reading == "dayfirst").cast("bigint").alias("dayfirst_only"),
        F.count_if(reading == "monthfirst").cast("bigint").alias("monthfirst_only"),
    ).withColumn(
        "date_order",
        F.when((F.col("dayfirst_only") > 0) & (F.col("monthfirst_only") == 0), F.lit("dayfirst")).otherwise(F.lit("monthfirst")),
    )


def parse_amount(text, amount_format) -> F.Column:
    return F.when(amount_format == F.lit(BR), parse_br_amount(text)).otherwise(parse_plain_amount(text))


def typed_lines(lines: DataFrame, formats: DataFrame, dayfirst: bool | str = "auto") -> DataFrame:
    """Lines with typed fields, their delivery's amount format and any date problem.

    ``dayfirst`` is a fixed slash-date order, or ``'auto'`` to take each
    delivery's order from :func:`date_order_profile`.  What is known per delivery
    is broadcast, so that no task gets all lines of a large file.
    """
    with_format = lines.join(F.broadcast(formats), on=DELIVERY, how="left")
    if dayfirst == "auto":
        orders = date_order_profile(lines).select(*DELIVERY, (F.col("date_order") == "dayfirst").alias("_dayfirst"))
        with_format = with_format.join(F.broadcast(orders), on=DELIVERY, how="left")
        entry_date = parse_entry_date_by(F.col("data_txt"), F.col("_dayfirst"))
        problem = date_problem_by(F.col("data_txt"), F.col("_dayfirst"))
    else:
        entry_date = parse_entry_date(F.col("data_txt"), bool(dayfirst))
        problem = date_problem(F.col("data_txt"), bool(dayfirst))
    return with_format.select(
        "file_name",
        "line_no",
        "loaded_at",
        "data_txt",
        "amount_format",
        entry_date.alias("entry_date"),
        problem.alias("date_problem"),
        parse_key_text(F.col("sk_txt")).alias("hierarchy_key"),
        F.col("conta_txt").alias("account_code"),
        F.col("desc_txt").alias("account_desc"),
        F.col("centro_txt").alias("cost_center"),
        parse_amount(F.col("saldo_txt"), F.col("amount_format")).alias("amount"),
    )


def delivery_formats(rows: DataFrame, amount_format: str = "auto") -> DataFrame:
    """Amount format per delivery: detected (``'auto'``) or the same given format for all."""
    if amount_format == "auto":
        return detect_amount_format(rows)
    if amount_format not in (BR, PLAIN):
        raise ValueError(f"amount_format must be 'auto', 'br' or 'plain', got {amount_format!r}")
    return rows.select(*DELIVERY).distinct().withColumn("amount_format", F.lit(amount_format))


def parsed_latest(rows: DataFrame, dayfirst: bool | str = "auto", amount_format: str = "auto") -> DataFrame:
    """Typed lines of the latest deliveries; the format is decided over each whole delivery.

    A given ``amount_format`` ('br' or 'plain') skips the profiling pass;
    ``dayfirst='auto'`` decides the slash-date order per delivery too.
    """
    return typed_lines(latest_deliveries(rows), delivery_formats(rows, amount_format), dayfirst)


def loadable(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("date_problem").isNull())


def quarantine(typed: DataFrame) -> DataFrame:
    """Lines set aside for a missing or invalid date: file_name, line_no, loaded_at, data_txt, reason."""
    return typed.where(F.col("date_problem").isNotNull()).select(
        "file_name", "line_no", "loaded_at", "data_txt", F.col("date_problem").alias("reason")
    )


def ledger_rows(typed: DataFrame) -> DataFrame:
    """Loadable lines as saved ledger rows, without ids."""
    return loadable(typed).select(
        "file_name",
        "line_no",
        F.lit(COMMITTED).alias("status"),
        "entry_date",
        "hierarchy_key",
        "account_code",
        "account_desc",
        "cost_center",
        "amount",
    )


def number_lines(ledger: DataFrame) -> DataFrame:
    """Add entry_id = 0-based position by (file_name, line_no).

    Buckets are (file, line-number range), so even a file holding a large share
    of all lines is numbered by many tasks.
    """
    return dense_number(
        ledger,
        order_by=[F.col("file_name"), F.col("line_no")],
        bucket=F.struct(F.col("file_name").alias("f"), id_range(F.col("line_no")).alias("b")),
        name="entry_id",
    )


def file_profile(rows: DataFrame, dayfirst: bool = False) -> DataFrame:
    """Per delivery: lines, distinct lines, bad dates, missing and bad amounts, amount format.

    Two aggregations, both map-side combined: repeated reads collapse per line
    first, then every count and the format decision come from one pass over
    the distinct lines (both parses are counted, and the format picks one).
    """
    per_line = rows.groupBy(*DELIVERY, "line_no", "data_txt", "saldo_txt").agg(F.count(F.lit(1)).alias("_copies"))
    saldo = F.col("saldo_txt")
    present = ~is_missing_amount(saldo)
    data_present = F.trim(F.col("data_txt")).isNotNull() & (F.trim(F.col("data_txt")) != "")
    return per_line.groupBy(*DELIVERY).agg(
        F.sum("_copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.count_if(data_present & parse_entry_date(F.col("data_txt"), dayfirst).isNull()).cast("bigint").alias("bad_dates"),
        F.count_if(~present).cast("bigint").alias("missing_amounts"),
        F.count_if(present & parse_br_amount(saldo).isNull()).alias("_bad_br"),
        F.count_if(present & parse_plain_amount(saldo).isNull()).alias("_bad_plain"),
        F.bool_or(not_br_amount(saldo)).alias("_is_br"),
    ).select(
        *DELIVERY,
        "lines",
        "distinct_lines",
        "bad_dates",
        "missing_amounts",
        F.when(F.col("_is_br"), F.col("_bad_br")).otherwise(F.col("_bad_plain")).cast("bigint").alias("bad_amounts"),
        F.when(F.col("_is_br"), F.lit(BR)).otherwise(F.lit(PLAIN)).alias("amount_format"),
    )


def csv_statement_ledger(rows: DataFrame) -> DataFrame:
    """The statement page's own reading of the export: latest deliveries, every line saved.

    Amounts are read as dot-decimal only (Brazilian text becomes NULL) and keys
    as integers; dates play no part.
    """
    return latest_deliveries(rows).select(
        F.lit(COMMITTED).alias("status"),
        parse_key_text(F.col("sk_txt")).alias("hierarchy_key"),
        F.col("conta_txt").alias("account_code"),
        parse_plain_amount(F.col("saldo_txt")).alias("amount"),
    )


def redelivery_corrections(rows: DataFrame) -> DataFrame:
    """What each file's latest delivery changed against the delivery before it.

    For files delivered at least twice: one row per line_no whose six fields
    differ (NULL equal to NULL) between the previous and the latest delivery,
    or that only one of them has.  Columns: file_name, line_no,
    previous_loaded_at, latest_loaded_at, previous_saldo_txt,
    latest_saldo_txt, change ('changed', 'added' or 'removed').
    """
    deliveries = rows.select(*DELIVERY).distinct()
    latest = deliveries.groupBy("file_name").agg(F.max("loaded_at").alias("latest_loaded_at"))
    previous = (
        deliveries.join(latest, on="file_name")
        .where(F.col("loaded_at") < F.col("latest_loaded_at"))
        .groupBy("file_name", "latest_loaded_at")
        .agg(F.max("loaded_at").alias("previous_loaded_at"))
    )
    fields = ["data_txt", "sk_txt", "conta_txt", "desc_txt", "centro_txt", "saldo_txt"]
    lines = rows.select(*DELIVERY, "line_no", *fields).distinct()
    old = lines.join(
        previous.withColumnRenamed("previous_loaded_at", "loaded_at"), on=DELIVERY, how="left_semi"
    ).select("file_name", "line_no", *[F.col(c).alias(f"old_{c}") for c in fields], F.lit(True).alias("_old"))
    new = lines.join(
        previous.withColumnRenamed("latest_loaded_at", "loaded_at").select("file_name", "loaded_at"), on=DELIVERY, how="left_semi"
    ).select("file_name", "line_no", *[F.col(c).alias(f"new_{c}") for c in fields], F.lit(True).alias("_new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in fields])
    compared = old.join(new, on=["file_name", "line_no"], how="full_outer").join(previous, on="file_name", how="left")
    return compared.where(F.col("_old").isNull() | F.col("_new").isNull() | ~same).select(
        "file_name",
        "line_no",
        "previous_loaded_at",
        "latest_loaded_at",
        F.col("old_saldo_txt").alias("previous_saldo_txt"),
        F.col("new_saldo_txt").alias("latest_saldo_txt"),
        F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
    )
