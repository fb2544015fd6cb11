"""Ledger CSV exports: ``;``-separated UTF-8 text with a header line.

Reading binds columns by header *name* in every file, so files whose columns
are reordered or carry extra columns read correctly in one scan.  The first
line of each file is its header, whatever it holds.  Spark's own header handling
takes the column order of one file for all, so the headers are read first, as
text, into a small table of column positions per file; it is broadcast to the
data pass, so that no task gets a whole large file, and that pass reads as many
columns as the longest header names.  A column missing from
a file's header reads as NULL.

Every field is read as text, exactly as written: outer spaces, accents and
leading zeros survive, and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from balancete.schema import CSV_HEADERS, CSV_TEXT_COLUMNS
from balancete.session import reuse

CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_ROWS = 500_000  # in one exported file at most, about 40 MB


def read_ledger_csv(
    spark: SparkSession,
    path: str | list[str],
    headers: list[str] | None = None,
    text_columns: list[str] | None = None,
    multi_line: bool = True,
    with_loaded_at: bool = False,
) -> DataFrame:
    """Read ledger CSV files; one row per data line: file_name and the fields as text.

    ``headers`` are the expected header names (the export's six by default)
    and ``text_columns`` the output names given to them, in the same order.
    ``multi_line`` allows quoted line breaks inside fields; it makes each file
    one read task, so turn it off for very large files without such fields.
    ``with_loaded_at`` adds ``loaded_at``, the file's modification time.
    """
    headers = headers or list(CSV_HEADERS)
    text_columns = text_columns or CSV_TEXT_COLUMNS
    found = reuse(_headers(spark, path))
    width = found.agg(F.max(F.size("_header"))).first()[0] or 1
    names = [f"_c{i}" for i in range(width)]
    raw = (
        spark.read.schema(StructType([StructField(name, StringType()) for name in names]))
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("maxColumns", str(max(20480, 2 * width)))
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.array(*names).alias("_cells"),
        )
    )
    positions = found.select(
        "file_name", *[F.array_position("_header", name).cast("int").alias(f"_p{i}") for i, name in enumerate(headers)]
    )
    return raw.join(F.broadcast(positions), on="file_name", how="left").select(
        "file_name",
        *(["loaded_at"] if with_loaded_at else []),
        *[
            F.when(F.col(f"_p{i}") > 0, F.get("_cells", F.col(f"_p{i}") - 1)).alias(out)
            for i, out in enumerate(text_columns)
        ],
    )


def _unquote(c):
    """A CSV cell without its surrounding quotes, doubled quotes undone."""
    return F.regexp_replace(F.regexp_replace(c, '^"(.*)"$', "$1"), '""', '"')


def _headers(spark: SparkSession, path) -> DataFrame:
    """``file_name, _header``: the cells of each file's first line.

    Rows are numbered in reading order within a task, and a file's first block
    is read by one task, so its least number is the first line.  Cells are split
    on the separator and unquoted (a header name holding the separator or a line
    break is not supported); a leading byte-order mark is dropped.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    first = lines.where(F.col("_start") == 0).groupBy("file_name").agg(F.min_by("value", "_row").alias("line"))
    line = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), r"\r$", "")
    return first.select("file_name", F.transform(F.split(line, CSV_OPTIONS["sep"]), _unquote).alias("_header"))


def write_ledger_csv(ledger: DataFrame, path: str) -> str:
    """Export a working-name ledger as ``;`` CSV with the source headers; no ids, no status.

    Writes a folder of part files at ``path`` and fails if it exists.  Dates are
    ``yyyy-MM-dd`` and amounts plain dot-decimal text, so the export reads back
    unchanged; fields holding ``;``, quotes or line breaks are quoted.  One task has
    to read a whole file if fields may hold line breaks, so files are of bounded size.
    """
    out = ledger.select(
        F.date_format("entry_date", "yyyy-MM-dd").alias("Data"),
        F.col("hierarchy_key").cast("string").alias("sk_hierarquia_dre"),
        F.col("account_code").alias("Cod. Conta Contábil PN"),
        F.col("account_desc").alias("Desc. Conta Contábil PN"),
        F.col("cost_center").alias("Cod. Centro Custo"),
        F.col("amount").cast("string").alias("Saldo"),
    )
    writer = out.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", "true").option("emptyValue", "")
    writer.option("maxRecordsPerFile", EXPORT_ROWS).csv(path)
    return path
