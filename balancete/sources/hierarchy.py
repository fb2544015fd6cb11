"""Reading the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from balancete.schema import HIERARCHY_COLUMNS, rename, reverse


def read_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """Scan the Parquet hierarchy by column name, with working names.

    Only the hierarchy columns are selected, so extra columns in the files are
    never read.  ``source_pos`` (the row's position in the source file) is kept
    when the files carry it; otherwise it is rebuilt from the file path and the
    row index inside the file, which orders rows as the files hold them.
    """
    raw = spark.read.parquet(path)
    if "source_pos" not in raw.columns:
        raw = raw.withColumn(
            "source_pos", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        )
    wanted = [c for c in HIERARCHY_COLUMNS if c in raw.columns]
    return rename(raw.select(*wanted), HIERARCHY_COLUMNS)


def _is_missing_path(error: AnalysisException) -> bool:
    return getattr(error, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)


def read_hierarchy_with_fallback(spark: SparkSession, path: str, fallback_path: str) -> DataFrame:
    """Read the hierarchy at ``path``, or at ``fallback_path`` when ``path`` does not exist.

    Only a missing main path triggers the fallback; any other read error
    (a corrupt file, a bad schema) propagates.
    """
    try:
        return read_hierarchy(spark, path)
    except AnalysisException as error:
        if not _is_missing_path(error):
            raise
    return read_hierarchy(spark, fallback_path)


def to_stored_names(h: DataFrame) -> DataFrame:
    """Give a working-name hierarchy frame its stored column names back."""
    return rename(h, reverse(HIERARCHY_COLUMNS))
