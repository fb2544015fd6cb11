"""Quality rules: measures of a text, and lines that many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.columns import SPACES, let, text_key, words

WINDOW = 8  # words of a window that counts as repeated when it occurs twice


def _covered(starts: Column) -> Column:
    """How many places windows at the given ascending starts cover together."""
    steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), p - F.coalesce(F.get(starts, k - 1), p - WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_starts(hashes: Column) -> Column:
    """Where windows start whose hash occurs more than once: neighbours once sorted by hash."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(rows: Column) -> Column:
        same = lambda row, k: F.coalesce(F.get(rows, k)["h"] == row["h"], F.lit(False))
        return F.filter(rows, lambda row, k: same(row, k - 1) | same(row, k + 1))

    return F.sort_array(F.transform(let(placed, twins), lambda row: row["i"]))


def repeated_words(w: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice among the words ``w``."""
    places = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    found = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(_repeated_starts(h), _covered))
    return F.when(F.size(w) <= WINDOW, 0).otherwise(let(hashes, found))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("repeated")))
    return docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.col("_counts.repeated").cast("long"),
    }).drop("_counts")


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line with a word: its place, hash and words; digits count as equal, case and spacing don't matter."""
    text = F.regexp_replace(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, r" ?\n ?", "\n"), r"\p{Nd}", "0")
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col(host).alias("host"), text.alias("text"))
    lines = keyed.select("doc_id", "text_key", "host", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    trimmed = F.trim("line")
    return lines.where(trimmed != "").select(
        "doc_id", "text_key", "host", "place", F.xxhash64(trimmed).alias("line"),
        F.size(F.split(trimmed, " ")).cast("long").alias("line_words"),
    )


def frequent_lines(docs: DataFrame, host: str = "source", share: float = 0.01, least: int = 10) -> DataFrame:
    """``host, line`` hashes of lines in at least ``share`` of a host's documents, and in ``least`` or more.

    Exact copies of a text count as one document, so a copied document doesn't
    turn its own lines into boilerplate.  A NULL host is a host of its own.
    """
    once = _lines(docs, host).select("host", "line", "text_key").distinct()
    counts = once.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= least)
    totals = docs.select(F.col(host).alias("host"), text_key(F.col("text")).alias("text_key")).distinct()
    totals = totals.groupBy("host").agg(F.count("*").alias("total")).withColumnRenamed("host", "of_host")
    return counts.join(totals, F.col("host").eqNullSafe(F.col("of_host"))).where(
        F.col("documents") >= share * F.col("total")
    ).select("host", "line")


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", share: float = 0.01, least: int = 10, depleted: float = 0.3
) -> DataFrame:
    """``docs`` without the lines that its hosts repeat across documents.

    ``text`` loses the lines of ``frequent_lines``; ``removed_words`` counts
    their words and ``rejected`` is true when fewer than ``depleted`` of the
    text's words are left.  Texts without such lines are returned unchanged, a
    NULL text stays NULL.  Every row is judged alone, repeated ids included.
    """
    lines = _lines(docs, host)
    common = frequent_lines(docs, host, share, least).select(F.col("host").alias("of_host"), F.col("line").alias("common"))
    hits = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of_host")))
    # Repeated rows give every place several times: count each once.
    hits = hits.select("doc_id", "text_key", "host", "place", "line_words").distinct()
    hits = hits.groupBy("doc_id", "text_key", "host").agg(
        F.sum("line_words").alias("removed_words"), F.sort_array(F.collect_list("place")).alias("removed")
    ).select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "text_key", "host", "removed_words", "removed")))

    def without(lines: Column) -> Column:
        """The runs of lines between removed places, joined."""
        bounds = F.concat(F.array(F.lit(-1)), F.col("_removed"), F.array(F.size(lines)))
        runs = lambda at: F.transform(
            F.slice(at, 2, F.size(at)), lambda end, k: F.slice(lines, F.get(at, k) + 2, end - F.get(at, k) - 1)
        )
        return F.array_join(F.flatten(let(bounds, runs)), "\n")

    # Counted before the join, which then needn't move the texts if only the verdict is asked for.
    sized = docs.withColumns({"_key": text_key(F.col("text")), "_size": F.size(words(F.col("text")))})
    joined = sized.join(
        hits,
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key"))
        & F.col(host).eqNullSafe(F.col("_host")),
        "left",
    )
    left = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), without))
    removed = F.coalesce("_removed_words", F.lit(0))
    return joined.select(
        *(left.alias(c) if c == "text" else F.col(c) for c in docs.columns),
        removed.alias("removed_words"),
        F.when(removed == 0, False)
        .otherwise(F.col("_size") - removed < depleted * F.col("_size")).alias("rejected"),
    )
