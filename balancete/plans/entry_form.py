"""Entry-form jobs: the choices the form offers and the checking of submitted requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import requests as req
from balancete.sources import hierarchy as hsrc
from balancete.sources import tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    h = hsrc.read_hierarchy(spark, tables.table_path(root, tables.HIERARCHY))
    return tables.read_requests(spark, root), h


def flag_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """request_id, incomplete."""
    return req.flag_incomplete(tables.read_requests(spark, root))


def validate_entries(spark: SparkSession, root: str) -> DataFrame:
    """request_id, accepted, reject_reason for every request."""
    return req.validate_entries(*_inputs(spark, root))


def build_entries(spark: SparkSession, root: str) -> DataFrame:
    """The accepted requests as ledger rows with their description."""
    return req.build_entries(*_inputs(spark, root)).select(
        "request_id", "entry_date", "hierarchy_key", "account_code", "account_desc", "cost_center", "amount"
    )


def describe_entries(spark: SparkSession, root: str) -> DataFrame:
    """request_id, account_desc for requests with an account and key chosen."""
    return req.describe_entries(*_inputs(spark, root))


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """cost_center, account_code, hierarchy_key the form offers per chosen pair."""
    return req.candidate_keys(*_inputs(spark, root))


def request_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """form, outcome, requests, amount."""
    return req.rejection_summary(*_inputs(spark, root))


def statement_form_requests(requests: DataFrame) -> DataFrame:
    """Requests posted from the statement page (which stages and saves at once)."""
    return requests.where(F.col("form") == F.lit("statement"))


