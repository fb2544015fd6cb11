"""Delete every passage that stands more than once in a corpus, all copies included.

A word goes if it lies in a window of ``width`` words that also starts somewhere
else.  A first pass counts in a sketch; a second one groups exactly, by their
hashes, only the windows that the sketch takes for repeated.

To keep the sketch small, it doesn't count each window but its mark, the least
hash of all shorter runs inside.  Neighbouring windows share a mark, so there
are about 15 times fewer of them.  Equal windows have equal marks, and a cell of
the sketch never counts too little, so no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from balancete.llm.batches import slices
from balancete.llm.hashing import least_places, mix, placed_words, run_hashes

WIDTH = 35
BYTES_PER_WORD = 6  # about; with the windows' width this tells how many marks a corpus has
CELLS_PER_MARK = 7
MAX_CELLS = 1 << 31  # 256 MB once only repeated or not is left of each count
PART = 1 << 20  # cells merged together
HELD = 1 << 21  # windows or marks that a task holds before it passes them on
_PLACE = 32  # bits for the number of windows in a place; the first word is above them


@dataclass
class Windows:
    """All windows of some texts: number of the text, first word, hash and mark."""

    text: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    mark: np.ndarray
    new: np.ndarray  # whether the mark is another place than that of the window before


def windows(texts: list[bytes], width: int) -> Iterator[Windows]:
    """The windows of ``texts``, group after group."""
    short, done = max(1, width // 4), 0
    for hashes, _, first in placed_words(texts):
        runs, marks = run_hashes(hashes, width), run_hashes(hashes, short)
        least = least_places(marks, width - short + 1)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(runs)]
        inside = np.flatnonzero(np.arange(width, width + len(runs)) <= first[text + 1])
        text, least = text[inside], least[inside]
        yield Windows(text + done, inside - first[text], runs[inside], marks[least], np.diff(least, prepend=-1) != 0)
        done += len(first) - 1


def _cells(marks: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each mark in both rows of the sketch, which has ``cells`` in all."""
    low, half = np.uint64(0xFFFFFFFF), np.uint64(cells // 2)
    return ((marks & low) * half) >> np.uint64(32), half + (((marks >> np.uint64(32)) * half) >> np.uint64(32))


def _count_marks(width: int, cells: int):
    """The sketch of a task, as the cells to count up, packed by part; more than two equal ones tell no more than two."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        at = np.sort(np.concatenate([row for marks in held for row in _cells(marks, cells)]))
        at = at[np.concatenate(([True, True], at[2:] != at[:-2]))[: len(at)]]
        part = (at // np.uint64(PART)).astype(np.int32)
        begin = np.flatnonzero(np.diff(part, prepend=-1))
        at = (at % np.uint64(PART)).astype(np.uint32)
        packed = [at[a:b].tobytes() for a, b in zip(begin, [*begin[1:], len(at)])]
        return pa.record_batch([pa.array(part[begin]), pa.array(packed, pa.binary())], names=["part", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            for found in windows([text.as_py() for text in batch.column("text")], width):
                held.append(found.mark[found.new])
                size += len(held[-1])
                if size >= HELD:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return run


def _merge(rows: pa.Table) -> pa.Table:
    """One part of the merged sketch: a bit for every cell, set if it counts two or more."""
    counts = np.zeros(PART, np.int32)
    for packed in rows.column("cells"):
        counts += np.bincount(np.frombuffer(packed.as_py(), np.uint32), minlength=PART).astype(np.int32)
    bits = np.packbits(counts > 1, bitorder="little").tobytes()
    return pa.table([rows.column("part").slice(0, 1), pa.array([bits], pa.binary())], names=["part", "bits"])


def sketch(texts: DataFrame, width: int, max_cells: int) -> np.ndarray | None:
    """Which cells count two or more marks; None if the texts would fill every cell several times."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = 2 * size // (BYTES_PER_WORD * (width - width // 4 + 2))
    wanted = max(CELLS_PER_MARK * marks, PART)
    if wanted > 8 * max_cells:
        return None
    parts = -(-min(wanted, max_cells) // PART)
    merged = texts.select("text").mapInArrow(_count_marks(width, parts * PART), "part int, cells binary")
    merged = merged.groupBy("part").applyInArrow(_merge, "part int, bits binary")
    bits = np.zeros((parts, PART // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def repeated(bits: np.ndarray | None, marks: np.ndarray) -> np.ndarray:
    """Whether the sketch counts a mark more than once."""
    if bits is None:
        return np.ones(len(marks), bool)
    one, other = ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 for at in _cells(marks, 8 * len(bits)))
    return (one & other) == 1


def _candidates(width: int, shared):
    """Rows ``hash, uses, place`` with the document, for the windows that may be repeated.

    Windows that a task meets twice are known to be repeated.  Their places leave as whole runs under a key of
    their own, and a row without a place tells other tasks about them; so no hash has more than a few rows a task.
    """

    def pack(docs: list[pa.Array], held: list[Windows], key: np.uint64) -> pa.RecordBatch:
        text, start, hashes = (np.concatenate([getattr(x, name) for x in held]) for name in ("text", "start", "hash"))
        _, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        known = np.flatnonzero(count[inverse] > 1)
        run = np.flatnonzero((np.diff(text[known], prepend=-1) != 0) | (np.diff(start[known], prepend=-1) != 1))
        size = np.diff(np.append(run, len(known)))
        run = known[run]
        at = np.concatenate((np.sort(first), run))
        uses = np.concatenate((np.minimum(count[inverse[at[: len(first)]]], 2), np.full(len(run), 2)))
        place = (start[at] << _PLACE) + np.concatenate((np.ones(len(first), np.int64), size))
        hidden = np.arange(len(at)) < np.where(uses == 2, len(first), 0)
        keys = np.concatenate((hashes[at[: len(first)]], mix(key + np.arange(len(run), dtype=np.uint64)))).view(np.int64)
        doc = pa.concat_arrays(docs).take(pa.array(text[at], mask=hidden))
        return pa.record_batch(
            [pa.array(keys), pa.array(uses.astype(np.int8)), pa.array(place, mask=hidden), doc], names=["hash", "uses", "place", "doc"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, key = shared.value, np.uint64(TaskContext.get().partitionId() << 40)
        docs, held, rows, size = [], [], 0, 0
        for batch in slices(batches):
            docs.append(batch.column("doc"))
            for found in windows([text.as_py() for text in batch.column("text")], width):
                some = repeated(bits, found.mark)
                held.append(Windows(found.text[some] + rows, found.start[some], found.hash[some], found.mark[:0], found.new[:0]))
                size += len(held[-1].text)
            rows += batch.num_rows
            if size >= HELD:
                yield pack(docs, held, key)
                key += np.uint64(size)
                docs, held, rows, size = [], [], 0, 0
        if size:
            yield pack(docs, held, key)

    return run


def _cut(width: int):
    """The words outside all repeated windows, with their number and that of the words before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts, removed = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if places.is_valid:
                    places = places.values.to_numpy()
                    depth = np.zeros(len(words) + 1, np.int64)
                    start = places >> _PLACE
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + (places & ((1 << _PLACE) - 1)) + width - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode() if text.is_valid else None)
            yield pa.record_batch(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "kept", "n_words", "n_removed"],
            )

    return run


def remove_repeated_windows(docs: DataFrame, width: int = WIDTH, max_cells: int = MAX_CELLS) -> DataFrame:
    """``docs`` without the words in any window of ``width`` words that also starts elsewhere in the corpus.

    ``text`` becomes the words left, joined by one space; ``n_words`` and ``n_removed`` count the words before
    and those removed, in place of columns of these names.  Windows are judged on the texts as they come, so no
    copy stays; rows that repeat in full are copies too.  NULL texts stay NULL and have no words.

    The sketch grows with the texts up to ``max_cells`` bits.  Beyond that it lets more windows through to the
    exact grouping; the result is the same.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("key"))
    kind = f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},key:bigint>"
    texts = docs.where("text <> ''").select(doc.alias("doc"), F.col("text").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(sketch(texts, width, max_cells))
    found = texts.mapInArrow(_candidates(width, shared), f"hash long, uses byte, place long, doc {kind}")
    found = found.withColumn("uses", F.sum("uses").over(W.partitionBy("hash"))).where("uses > 1 and place is not null")
    places = found.groupBy("doc").agg(F.collect_list("place").alias("places"))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
                       F.col("text").cast("binary").alias("text"), doc.alias("doc"))
    row = rows.schema["row"].dataType.simpleString()
    new = ["n_words", "n_removed"]
    cut = rows.join(places, "doc", "left").select("row", "text", "places").mapInArrow(
        _cut(width), f"row {row}, kept string, n_words long, n_removed long"
    )
    old = [F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in new]
    return cut.select(*old, *new)
