"""Find credentials in texts and tell live ones from examples by who uses them.

Every candidate's hash is counted over the whole corpus by distinct
repositories and owners, where all copies of a text count as its first document.  A value that several owners publish is an example
copied from documentation; one that a single owner has looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from balancete.llm.columns import text_key

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, group with the value, least length of the value.  The last kind
# is any long run of letters and digits mixed, wherever it stands.
KINDS = {
    "assign": (ASSIGN, 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", 0, 16),
}
BASE = ("assign", "access", "hex")
_HINTS = {"assign": r"(?i)passw|secret|token|api_?key", "access": "AKIA", "hex": r"[0-9a-f]{24}", "bare": r"[0-9]"}


def _matches(texts: DataFrame, kind: str) -> DataFrame:
    """Every match of a kind with its place in code points.

    Splitting by the pattern gives the text between the matches, so a match
    starts after all pieces and matches before it.
    """
    pattern, group, least = KINDS[kind]
    some = texts.where(F.col("text").rlike(_HINTS[kind]))
    pieces = F.transform(F.split("text", pattern, -1), lambda piece: F.length(piece))
    wholes = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    rows = some.select("doc_id", "text_key", "repository", "owner", F.posexplode(F.arrays_zip(
        pieces.alias("piece"), F.transform(wholes, lambda m: F.length(m)).alias("length"), values.alias("value")
    )).alias("nth", "m")).where(F.col("m.length").isNotNull())
    rows = rows.select("doc_id", "text_key", "repository", "owner", "nth", "m.piece", "m.length", "m.value")
    before = W.partitionBy("doc_id", "text_key", "repository", "owner").orderBy("nth")
    end = F.sum(F.col("piece") + F.col("length")).over(before)
    return rows.dropDuplicates(["doc_id", "text_key", "repository", "owner", "nth"]).select(
        "doc_id", "text_key", "repository", "owner", F.lit(kind).alias("kind"),
        (end - F.col("length")).alias("start"), end.alias("end"), "value",
    ).where(F.length("value") >= least)


def find_credentials(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1, max_repositories: int = 3
) -> DataFrame:
    """One row per credential found, with its use across the whole corpus.

    Columns: ``doc_id, text_key, kind, start, end`` (code points, end
    exclusive), ``value_hash, repositories, owners, live``.  ``live`` is true
    for values of at most ``max_owners`` owners and ``max_repositories``
    repositories.  The kind ``bare`` holds values in no known form; it is kept
    only where it is live and touches no other match.  NULL texts hold
    nothing, a NULL owner is one owner, and rows repeated in full count once.
    A copied text counts for the repository and owner of its least ``doc_id``.
    """
    texts = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.col("text"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
    ).where("text is not null")
    found = None
    for kind in KINDS:
        rows = _matches(texts, kind)
        found = rows if found is None else found.union(rows)
    found = found.withColumn("value_hash", F.xxhash64("value")).drop("value").checkpoint()
    name = F.coalesce(F.col("owner"), F.lit("\0"))
    # Copies of a text are no further use of what it holds: only its first document counts.
    first = F.min(F.struct("doc_id", name.alias("owner"), F.coalesce("repository", F.lit("\0")).alias("repository"))).alias("first")
    uses = found.groupBy("value_hash", "text_key").agg(first).select("value_hash", "first.owner", "first.repository").distinct()
    uses = uses.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    uses = uses.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    rows = found.join(uses, "value_hash").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    )
    # The furthest end of a known form that starts before a bare value, and the first start after it.
    known = F.col("kind") != "bare"
    doc = W.partitionBy("doc_id", "text_key", "repository", "owner").orderBy("start", F.when(known, 0).otherwise(1))
    rows = rows.withColumns({
        "last_end": F.max(F.when(known, F.col("end"))).over(doc.rowsBetween(W.unboundedPreceding, -1)),
        "next_start": F.min(F.when(known, F.col("start"))).over(doc.rowsBetween(1, W.unboundedFollowing)),
    })
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end"))
    return rows.where(known | (F.col("live") & free)).select(
        "doc_id", "text_key", "kind", "start", "end", "value_hash", "repositories", "owners", "live"
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of ``spans(start, rank, kind, end)`` in order, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), one), ",")
