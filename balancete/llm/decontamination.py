"""Find short test items inside long documents, by containment of word shingles.

An item whose shingles a document holds to at least ``containment`` misses at
most ``(1 - containment) * n`` of its ``n`` shingles.  So one more than that of
its smallest shingle hashes (its MinHash signature) always meets the document.
Items are partitioned by size: each size class keeps signatures just as long
as its largest items need, and its own shingle width where items are shorter
than a shingle.  Documents that meet a signature are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.columns import text_key

WIDTH = 5
BROADCAST_ROWS = 200_000  # signature rows sent to every executor at most (about 10 MB)


def _words(text: Column) -> Column:
    """Letters and digits in lower case; anything else only separates words."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.array_remove(F.split(plain, " "), "")


def _grams(rows: DataFrame, width: int, *keep: str) -> DataFrame:
    """One row per place of ``rows(words)`` where ``width`` words start, as the text ``gram``."""
    places = F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at")
    gram = F.concat_ws(" ", *(F.get(F.col("words"), F.col("at") + k) for k in range(width)))
    return rows.where(F.size("words") >= width).select(*keep, "words", places).select(*keep, gram.alias("gram"))


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has few rows; larger ones are joined by shuffling."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id, text_key, item_id, share`` for each item found in a document.

    ``share`` is the part of the item's distinct shingles that the document
    holds, at least ``containment``.  Items of fewer than five words are looked
    up as one run of words; NULL or wordless items and texts match nothing.
    Items that repeat an id count as one item with the shingles of all.
    """
    sized = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = sized.withColumn("width", F.least(F.size("words"), F.lit(WIDTH)))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("words"))
    found = None
    for (width,) in sorted(sized.select("width").distinct().collect()):
        grams = _grams(sized.where(F.col("width") == width), width, "item_id").distinct()
        sizes = grams.groupBy("item_id").agg(F.count("*").alias("size"), F.sort_array(F.collect_list(F.xxhash64("gram"))).alias("hashes"))
        # Size classes are powers of two; the largest size of a class sets its signature length.
        largest = F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("int")
        length = F.floor(largest * F.lit(round(1 - containment, 9)) + 1e-6).cast("int") + 1
        signatures = sizes.select(F.explode(F.slice("hashes", F.lit(1), length)).alias("hash")).distinct().checkpoint()
        hits = _grams(texts, width, "doc_id", "text_key").select("doc_id", "text_key", F.xxhash64("gram").alias("hash"))
        near = hits.join(_small(signatures), "hash", "left_semi").select("doc_id", "text_key").distinct().checkpoint()

        near = _small(near.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        whole = _grams(texts.join(near, same, "left_semi"), width, "doc_id", "text_key")
        shared = whole.join(_small(grams.checkpoint()), "gram").groupBy("doc_id", "text_key", "item_id").agg(
            F.count_distinct("gram").alias("shared")
        )
        share = shared.join(sizes.select("item_id", "size"), "item_id").select(
            "doc_id", "text_key", "item_id", (F.col("shared") / F.col("size")).alias("share")
        )
        found = share if found is None else found.union(share)
    if found is None:
        return texts.select("doc_id", "text_key", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                            F.lit(0.0).alias("share")).where("false")
    return found.where(F.col("share") >= containment - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that hold none of the items; all columns and repeated rows stay."""
    found = contained_items(docs, items, containment).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key"))
    return docs.join(found, same, "left_anti")
