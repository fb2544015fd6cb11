"""Ordered computations over whole tables without a single-partition sort.

A global ``row_number()`` (or a window over one huge group) moves every row
into one task.  Instead rows are cut into buckets by a prefix of the sort key
whose buckets hold a bounded number of rows (an id range, since ids are
unique, or a time slice).  The work runs inside each bucket in parallel, and
what crosses bucket boundaries (a row offset, a carried value) is a running
aggregate over the small table of one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Widest id range in one bucket; a bucket of unique ids never holds more rows than this.
BUCKET_WIDTH = 1 << 20


def id_range(c: Column, width: int = BUCKET_WIDTH) -> Column:
    """Bucket of a unique integer id: its range of ``width`` consecutive values."""
    return F.floor(c / F.lit(width))


def bucket_width(df: DataFrame, column: str) -> int:
    """An id-range width giving every task work: about four buckets per shuffle partition.

    Reads only the minimum and maximum of ``column`` (one small aggregate) and
    never exceeds ``BUCKET_WIDTH``, so buckets stay bounded on any table size
    while small tables still spread over all cores.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return BUCKET_WIDTH
    targets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = int(bounds["hi"]) - int(bounds["lo"]) + 1
    return max(1, min(BUCKET_WIDTH, -(-span // targets)))


def dense_number(
    df: DataFrame,
    order_by: list[Column],
    bucket: Column,
    name: str = "row_id",
    start: Column | int = 0,
) -> DataFrame:
    """Add ``name`` = ``start`` + the 0-based position of the row in ``order_by`` order.

    ``bucket`` must be a prefix of the order: every row of a smaller bucket
    sorts before every row of a larger one.  Ties in ``order_by`` are numbered
    in an arbitrary but consistent order.
    """
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    return (
        tagged.join(offsets, "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def last_value_before(
    df: DataFrame, group: list[str], order: list[str], value: str, name: str, bucket: Column
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of an earlier row of the same ``group`` in ``order``.

    Rows are bucketed by ``bucket`` (a prefix of the order).  Inside a bucket a
    running ``last`` does the work; the carry into each bucket is the last value
    of the group's earlier buckets, from a running ``max`` over the small table
    of one row per (group, bucket).  Values must rise with ``order`` (a struct
    led by the order columns does).
    """
    tagged = df.withColumn("_b", bucket)
    inside = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = tagged.groupBy(*group, "_b").agg(F.max(value).alias("_last"))
    carried = per_bucket.select(
        *group,
        "_b",
        F.max("_last").over(Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return (
        tagged.withColumn("_in", F.last(value, ignorenulls=True).over(inside))
        .join(carried, on=[*group, "_b"], how="left")
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_b", "_in", "_carry")
    )


def first_value_after(
    df: DataFrame, group: list[str], order: list[str], value: str, name: str, bucket: Column
) -> DataFrame:
    """Add ``name``: the first non-NULL ``value`` of this or a later row of the same ``group``.

    The mirror of :func:`last_value_before` (the current row included), with a
    running ``min`` carried back from later buckets.  Values must rise with ``order``.
    """
    tagged = df.withColumn("_b", bucket)
    inside = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_bucket = tagged.groupBy(*group, "_b").agg(F.min(value).alias("_first"))
    carried = per_bucket.select(
        *group,
        "_b",
        F.min("_first").over(Window.partitionBy(*group).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)).alias("_carry"),
    )
    return (
        tagged.withColumn("_in", F.first(value, ignorenulls=True).over(inside))
        .join(carried, on=[*group, "_b"], how="left")
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_b", "_in", "_carry")
    )
