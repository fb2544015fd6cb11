"""The operators of this package applied to a folder of tables, each over all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import (
    byte_bpe,
    collocations,
    credentials,
    decontamination,
    language_id,
    lattice,
    license_index,
    line_dedup,
    line_frequency,
    quality_ranking,
    shingle_join,
    substring_dedup,
)
from balancete.llm.columns import remainder, text_key


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures per document, whether they fail it, and whether it is kept after line removal."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    judged = line_frequency.remove_frequent_lines(line_frequency.text_measures(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("rejected")).alias("kept"), "removed_words",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of each."""
    found = decontamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "share")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts by kind, digest of the known forms, and all spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    found = credentials.find_credentials(docs)
    rank = F.array_position(F.array(*map(F.lit, credentials.KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    known = F.col("kind") != "bare"
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in credentials.BASE]
    spans = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        *counts, F.collect_list(F.when(known, span)).alias("base"), F.collect_list(span).alias("all"),
        F.count_if("live").alias("n_live"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key"))
    spans = spans.select("_id", "_key", *(f"n_{k}" for k in (*credentials.BASE, "live")),
                         credentials.span_text(F.col("base")).alias("base"), credentials.span_text(F.col("all")).alias("all"))
    return docs.join(spans, same, "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in credentials.BASE),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("all", F.lit("")).alias("spans"), F.coalesce("n_live", F.lit(0).cast("long")).alias("n_live"),
    )


def similar_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate class of every document."""
    return shingle_join.similar_documents(_table(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, with digests of the ids and of the bytes decoded from them."""
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, root, "documents")))
    return rows.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    learned = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, learned, held_out.alias("held_out")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score per document, learned from the labels of three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    ranking = quality_ranking.fit_ranking(docs.where(~held_out), _table(spark, root, "labels").where(~held_out))
    return quality_ranking.rank_documents(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.CUT).cast("int").alias("predicted"),
    )


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, with one part in seven held out of training."""
    return lattice.document_likelihood(_table(spark, root, "documents"), remainder(F.col("doc_id"), 7) == 2)


def repeated_runs_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the runs of words that earlier documents have."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs).select("doc_id", "text", "cut")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices per document."""
    docs = _table(spark, root, "documents")
    found = license_index.scan_licenses(docs, license_index.build_index(docs))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.find_collocations(_table(spark, root, "documents"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many words stand in repeated passages, and a digest of the others."""
    cut = substring_dedup.remove_repeated_windows(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
