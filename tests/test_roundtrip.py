"""Exact round trips: currency text and export text read back to the same amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import format_brl, parse_br_amount, parse_plain_amount

cents = st.integers(min_value=-(10**17) + 1, max_value=10**17 - 1).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=5, deadline=None)
@given(st.lists(cents, min_size=1, max_size=200))
def test_currency_and_plain_text_read_back_exactly(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v decimal(18,2)")
    shown = df.select("i", "v", format_brl(F.col("v")).alias("brl"), F.col("v").cast("string").alias("plain"))
    back = shown.select(
        "i",
        "v",
        parse_br_amount(F.regexp_replace("brl", "^R\\$ ", "")).alias("from_brl"),
        parse_plain_amount(F.col("plain")).alias("from_plain"),
    ).collect()
    assert all(r.from_brl == r.v and r.from_plain == r.v for r in back)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=200))
def test_date_text_reads_back_exactly(spark, days):
    from balancete.functions import parse_entry_date

    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    texts = df.select(
        "d",
        F.date_format("d", "yyyy-MM-dd").alias("iso"),
        F.date_format("d", "M/d/yyyy").alias("mdy"),
        F.concat(F.date_format("d", "dd/MM/yyyy"), F.lit(" 13:05:09")).alias("dmy_time"),
    )
    back = texts.select(
        "d",
        parse_entry_date(F.col("iso")).alias("a"),
        parse_entry_date(F.col("mdy")).alias("b"),
        parse_entry_date(F.col("dmy_time"), dayfirst=True).alias("c"),
    ).collect()
    assert all(r.a == r.d and r.b == r.d and r.c == r.d for r in back)
