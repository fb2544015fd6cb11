"""Turn a table of documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; the
next one works on all rows that it kept.  ``run`` stores every stage's result as
Parquet and reads it again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import byte_bpe, decontamination, language_id, line_dedup, shingle_join
from balancete.session import work_path

MIN_LANGUAGE_SCORE = 0.2  # below this share of known n-grams a text is in no known language
BATCH = "4m"  # of rows that a Python function gets at once


def _bound_batches(spark: SparkSession) -> None:
    """Send rows to Python functions in batches of bounded size, so that memory doesn't follow the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus names."""
    _bound_batches(spark)
    learned = language_id.learn_languages(docs)
    keep = [F.struct(*(F.col(c) for c in docs.columns)).alias("row")]
    judged = language_id.predict_languages(docs, learned, *keep)
    known = (F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def remove_repeated_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents have; documents with nothing left go."""
    _bound_batches(spark)
    cut = line_dedup.remove_repeated_runs(docs)
    left = cut.where(~F.col("cut") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("cut"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    _bound_batches(spark)
    return shingle_join.one_per_class(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    The ids are stored in between, so that no task needs the memory of an encoder and a decoder at once.
    """
    _bound_batches(spark)
    path = work_path(spark, "corpus/token_ids")
    byte_bpe.encode_documents(docs).write.parquet(path)
    decoded = byte_bpe.decode_documents(spark.read.parquet(path))
    return decoded.withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_runs),
    ("near duplicates", keep_one_per_class),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
