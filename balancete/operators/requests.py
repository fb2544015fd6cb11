"""Entry-form requests classified against the hierarchy, as table-wide jobs.

The form offers only cost centres, accounts and keys that occur together in
the hierarchy and refuses to post until all three are chosen.  Here each rule
is a join against small, distinct projections of the hierarchy, so any number
of requests is classified in one pass and every request comes out exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import round_to_cents
from balancete.operators.hierarchy import first_labels
from balancete.schema import NOT_CHOSEN

TRIPLE = ["cost_center", "account_code", "hierarchy_key"]
INCOMPLETE = "incomplete"
NOT_IN_HIERARCHY = "not_in_hierarchy"
ACCEPTED = "accepted"


def is_missing(c: Column) -> Column:
    """A form choice is missing when NULL or still the placeholder (exact match)."""
    return c.isNull() | (c.cast("string") == F.lit(NOT_CHOSEN))


def incomplete(requests: DataFrame) -> Column:
    return is_missing(F.col("cost_center")) | is_missing(F.col("account_code")) | F.col("hierarchy_key").isNull()


def flag_incomplete(requests: DataFrame) -> DataFrame:
    """request_id and ``incomplete``: a cost centre, account or key is missing."""
    return requests.select("request_id", incomplete(requests).alias("incomplete"))


def hierarchy_triples(h: DataFrame) -> DataFrame:
    """Distinct (cost centre, account, key) of the hierarchy, any group or level."""
    return h.select(*TRIPLE).where(
        F.col("cost_center").isNotNull() & F.col("account_code").isNotNull() & F.col("hierarchy_key").isNotNull()
    ).distinct()


def classify(requests: DataFrame, h: DataFrame) -> DataFrame:
    """Every request with ``outcome``: accepted, incomplete or not_in_hierarchy.

    The hierarchy side is distinct, so the left join never duplicates a request.
    """
    found = hierarchy_triples(h).withColumn("_in_hierarchy", F.lit(True))
    return (
        requests.join(found, on=TRIPLE, how="left")
        .withColumn(
            "outcome",
            F.when(incomplete(requests), F.lit(INCOMPLETE))
            .when(F.col("_in_hierarchy").isNull(), F.lit(NOT_IN_HIERARCHY))
            .otherwise(F.lit(ACCEPTED)),
        )
        .drop("_in_hierarchy")
    )


def validate_entries(requests: DataFrame, h: DataFrame) -> DataFrame:
    """request_id, accepted, reject_reason (NULL when accepted)."""
    classified = classify(requests, h)
    return classified.select(
        "request_id",
        (F.col("outcome") == ACCEPTED).alias("accepted"),
        F.when(F.col("outcome") != ACCEPTED, F.col("outcome")).alias("reject_reason"),
    )


def valid_requests(requests: DataFrame, h: DataFrame) -> DataFrame:
    """The accepted requests, all columns, repeats kept.

    A semi join never repeats a left row, so the hierarchy side needs no
    ``distinct`` (and no shuffle) before it is broadcast.
    """
    complete = requests.where(~incomplete(requests))
    return complete.join(h.select(*TRIPLE), on=TRIPLE, how="left_semi")


def describe_entries(requests: DataFrame, h: DataFrame) -> DataFrame:
    """request_id and account_desc for requests whose account and key are chosen.

    The description is the label of the first hierarchy row (smallest
    ``source_pos``) with that account and key, whatever its cost centre; NULL if
    that label is NULL; ``''`` if no row matches.
    """
    chosen = requests.where(~is_missing(F.col("account_code")) & F.col("hierarchy_key").isNotNull())
    labels = first_labels(h).withColumn("_matched", F.lit(True))
    return chosen.join(labels, on=["account_code", "hierarchy_key"], how="left").select(
        "request_id",
        F.when(F.col("_matched").isNull(), F.lit("")).otherwise(F.col("account_desc")).alias("account_desc"),
    )


def build_entries(requests: DataFrame, h: DataFrame) -> DataFrame:
    """Accepted requests as ledger rows with their looked-up description.

    Columns: request_id, entry_date, hierarchy_key, account_code, account_desc,
    cost_center, amount, plus the request's timing columns when present.
    """
    valid = valid_requests(requests, h)
    described = valid.join(first_labels(h), on=["account_code", "hierarchy_key"], how="left")
    extra = [c for c in ("submitted_at", "received_at", "session_id", "form") if c in requests.columns]
    return described.select(
        "request_id",
        "entry_date",
        "hierarchy_key",
        "account_code",
        "account_desc",
        "cost_center",
        round_to_cents(F.col("amount")).alias("amount"),
        *extra,
    )


def candidate_keys(requests: DataFrame, h: DataFrame) -> DataFrame:
    """For each chosen (cost centre, account) pair: the distinct keys the form offers.

    Pairs come from requests with both chosen; a pair with no hierarchy row
    gives no rows.  Columns: cost_center, account_code, hierarchy_key.
    """
    pairs = (
        requests.where(~is_missing(F.col("cost_center")) & ~is_missing(F.col("account_code")))
        .select("cost_center", "account_code")
        .distinct()
    )
    return pairs.join(hierarchy_triples(h), on=["cost_center", "account_code"], how="inner").select(*TRIPLE)


def rejection_summary(requests: DataFrame, h: DataFrame) -> DataFrame:
    """Requests and their amount per (form, outcome).  Columns: form, outcome, requests, amount."""
    return (
        classify(requests, h)
        .groupBy("form", "outcome")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum(round_to_cents(F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        )
    )
