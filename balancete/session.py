"""Spark session settings and the shared work folder.

Jobs that store intermediate or versioned tables write them below the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and turns a join into
# a broadcast only when the runtime size of a side is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "balancete", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; fails if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder that every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path for ``name`` below the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{checkpoint_root(spark)}/balancete/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def reuse(df: DataFrame) -> DataFrame:
    """Store a small intermediate once so several branches of a plan read it.

    A reliable ``checkpoint`` writes the rows to the shared checkpoint folder
    and cuts the lineage: the input is read once, and a lost executor costs
    nothing because the stored rows survive it.  Use it for aggregates whose
    size is bounded (one row per pair or per month), never for raw tables.
    """
    return df.checkpoint(eager=True)
