"""Writing tables without ever overwriting one.

A ledger change is saved as a new table version: a new folder written through
Spark's commit protocol, never an in-place rewrite.  Overwriting a path while
reading from it would destroy the data before the job finishes, and a failed
job leaves no partial version behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.session import work_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; fails if the path already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_version(
    df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` and return the stored rows.

    Without ``path`` the version goes to a fresh folder under the shared
    checkpoint folder.  Reading the stored rows back cuts the lineage, so later
    steps restart from the saved table instead of recomputing the whole plan.
    Partition columns come back last; callers reorder by name.
    """
    spark = df.sparkSession
    target = path or work_path(spark, name)
    write_new_table(df, target, partition_by)
    return spark.read.parquet(target)


def latest_version_path(spark: SparkSession, name: str, marker: str = "_SUCCESS") -> str | None:
    """The newest committed version folder of table ``name`` under the shared folder, if any.

    Version folders are named by UTC time stamp, so the greatest committed
    name is the newest.  ``marker`` is the file that a complete version has.
    """
    base = work_path(spark, name).rsplit("/", 1)[0]
    jvm = spark.sparkContext._jvm
    hbase = jvm.org.apache.hadoop.fs.Path(base)
    fs = hbase.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hbase):
        return None
    committed = [
        st.getPath().toString()
        for st in fs.listStatus(hbase)
        if st.isDirectory() and fs.exists(st.getPath().suffix(f"/{marker}"))
    ]
    return max(committed, key=lambda p: p.rsplit("/", 1)[-1]) if committed else None
