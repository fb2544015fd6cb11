"""The corpus pipeline over the smallest tables and a few documents made up for the test."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_drops_copies_and_texts_without_letters_and_keeps_the_rest(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    new = lambda rows, text, at: rows.withColumn("text", text).withColumn("doc_id", F.lit(at).cast("long") + F.col("doc_id"))
    one = docs.where("text <> ''").orderBy("doc_id").limit(1)
    odd = new(docs, F.col("text"), 10**6).union(new(one, F.lit("12 34 56"), 2 * 10**6)).union(new(one, F.lit(None).cast("string"), 3 * 10**6))
    docs.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [row.doc_id for row in kept]
    assert len(set(ids)) == len(ids) and max(ids) < 10**6
    texts = {row.doc_id: row.text for row in docs.collect()}
    changed = [row for row in kept if row.decoded != texts[row.doc_id]]
    assert all(len(row.decoded) < len(texts[row.doc_id]) for row in changed)  # only cuts
    assert len(changed) < len(kept) / 2 and all(len(row.ids) == 4 * row.n_tokens for row in kept)
    assert len(ids) > docs.count() / 2


def test_python_functions_get_batches_of_bounded_size(spark, small_dir):
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"), F.lit("en").alias("lang"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    corpus_pipeline.identify_language(spark, docs, small_dir)
    found = [row["size"] for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 2 * 10**7 - 1 and max(found) < 5 * 10**6


def test_tokenize_runs_one_python_function_per_task(spark, small_dir):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, ""), (None, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, small_dir)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted((row.doc_id or 0, row.decoded) for row in tokens.collect()) == [(0, ""), (1, "one text"), (1, "one text"), (2, "")]
