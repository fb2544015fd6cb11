"""Publishing a complete result after each micro-batch as a new table version.

Versions lie in folders ``<root>/<number>-<stream>-<batch>-<attempt>``; a folder
counts once it holds a commit marker.  ``stream`` stands for the checkpoint that
a stream keeps its progress in: a batch replayed after a restart is skipped, while
a stream with a new checkpoint goes on with the next numbers.  Readers take the
highest number.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_WIDTH = 12
KEPT = 3  # versions that a running stream leaves of its own
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str, marker: str = SUCCESS) -> list[tuple[int, str]]:
    """(number, folder) of every committed version under ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        path = status.getPath()
        number, _, _ = path.getName().partition("-")
        if status.isDirectory() and number.isdigit() and fs.exists(path.suffix(f"/{marker}")):
            found.append((int(number), path.toString()))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the most recent committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(versions[-1][1])


def next_folder(versions: list[tuple[int, str]], root: str, checkpoint: str, batch_id: int) -> str | None:
    """Where a batch of the stream with this checkpoint goes; None if it is already among ``versions``."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    if any(path.rsplit("/", 1)[-1].split("-")[1:3] == [stream, str(batch_id)] for _, path in versions):
        return None
    number = versions[-1][0] + 1 if versions else 0
    return f"{root.rstrip('/')}/{number:0{_WIDTH}d}-{stream}-{batch_id}-{uuid.uuid4().hex[:8]}"


def publisher(
    root: str, build: Callable[[DataFrame], DataFrame] | None = None, checkpoint: str = ""
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores ``build(batch)`` as the next version.

    Every version is complete, so it removes those that it wrote itself and that newer ones have replaced.
    """
    written = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = next_folder(committed_versions(spark, root), root, checkpoint, batch_id)
        if target is None:
            return
        result = build(batch) if build else batch
        result.write.mode("errorifexists").parquet(target)
        written.append(target)
        while len(written) > KEPT:
            fs, old = _fs(spark, written.pop(0))
            fs.delete(old, True)

    return publish
