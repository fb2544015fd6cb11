"""Bucketed ordering helpers against plain Python, with buckets far smaller than the data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from balancete.operators.numbering import dense_number, first_value_after, id_range, last_value_before


@pytest.fixture()
def rows():
    rng = random.Random(7)
    ids = rng.sample(range(-50, 500), 120)
    return [(i, rng.choice(["a", "b", "c"]), rng.choice([None, rng.randint(0, 9)])) for i in ids]


def test_dense_number_across_many_buckets(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    for width in (1, 3, 17, 1000):
        got = {r.id: r.n for r in dense_number(df, [F.col("id")], id_range(F.col("id"), width), "n", 5).collect()}
        expected = {i: 5 + pos for pos, i in enumerate(sorted(r[0] for r in rows))}
        assert got == expected


def test_last_value_before_and_first_value_after(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, g string, v int").withColumn(
        "val", F.when(F.col("v").isNotNull(), F.col("id"))
    )
    bucket = F.floor(F.col("id") / F.lit(7))
    before = {r.id: r.prev for r in last_value_before(df, ["g"], ["id"], "val", "prev", bucket).collect()}
    after = {r.id: r.nxt for r in first_value_after(df, ["g"], ["id"], "val", "nxt", bucket).collect()}
    for i, g, v in rows:
        same = sorted(r for r in rows if r[1] == g)
        earlier = [r[0] for r in same if r[0] < i and r[2] is not None]
        later = [r[0] for r in same if r[0] >= i and r[2] is not None]
        assert before[i] == (earlier[-1] if earlier else None)
        assert after[i] == (later[0] if later else None)
