"""Arrow batches in slices of bounded size, for functions that run on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``rows``; empty batches give none."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch) -> list[bytes]:
    """The column ``text`` (UTF-8 bytes) as a list, ASCII letters in lower case."""
    return [text.as_py().lower() for text in batch.column("text")]
