"""Delete runs of words that an earlier document, or an earlier part, already has.

A word goes if it lies in a run of ``min_words`` words that stands earlier too.
To find all such runs without moving a row per word, neighbouring runs are put
together in spans: of the shorter runs inside each run the one with the least
hash is its mark, and a span is what shares one mark.  Equal runs have equal
marks, so a run can only be repeated if its mark is.  A first pass over the
texts notes in two bitmaps which marks are repeated, and which of those belong
to different spans.  A second pass compares whole spans where all with their mark
are equal, and single runs elsewhere.  Marks that fall on one bit by chance only
add comparisons.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.batches import slices
from balancete.llm.hashing import least_places, mix, placed_words, run_hashes

MIN_WORDS = 20
BITS = 28  # of a mark's 32 bits, those that choose its place in the bitmaps
PART_BITS = 8  # the first of them choose the part of the bitmaps
HELD = 1 << 21  # marks that a task holds before it passes them on


@dataclass
class Spans:
    """The spans of some texts, and the runs in them."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # first word in the text
    size: np.ndarray  # runs in the span
    mark: np.ndarray  # 32 bits
    hash: np.ndarray
    runs: np.ndarray  # hashes of all runs, span after span


def spans(texts: list[bytes], width: int) -> Iterator[Spans]:
    """All runs of ``width`` words, group after group of texts."""
    short = max(1, 1 << (width.bit_length() - 2)) if width > 1 else 1
    done = 0
    for hashes, _, first in placed_words(texts):
        runs = run_hashes(hashes, width)
        marks = run_hashes(hashes, short)
        least = least_places(marks, width - short + 1)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(runs)]
        inside = np.flatnonzero(np.arange(width, width + len(runs)) <= first[text + 1])
        if len(inside):
            runs, least = runs[inside], least[inside]
            begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            size = np.diff(np.append(begin, len(runs)))
            whole = mix(runs[begin] + mix(runs[begin + size - 1] + size.astype(np.uint64)))
            of = text[inside[begin]]
            yield Spans(of + done, inside[begin] - first[of], size, marks[least[begin]] >> np.uint64(32), whole, runs)
        done += len(first) - 1


def _mark_rows(width: int):
    """Marks with half of their span's hash, packed by part of the bitmaps; more than two equal ones tell no more than two."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        keys = keys[np.concatenate(([True, True], keys[2:] != keys[:-2]))[: len(keys)]]
        part = (keys >> np.uint64(64 - PART_BITS)).astype(np.int32)
        begin = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        packed = [keys[a:b].tobytes() for a, b in zip(begin, [*begin[1:], len(keys)])]
        return pa.record_batch([pa.array(part[begin]), pa.array(packed, pa.binary())], names=["part", "marks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            for found in spans([text.as_py() for text in batch.column("text")], width):
                held.append((found.mark << np.uint64(32)) | (found.hash >> np.uint64(32)))
                size += len(found.mark)
                if size >= HELD:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return run


def _bitmaps(rows: pa.Table) -> pa.Table:
    """One part of both bitmaps, compressed: marks that are repeated, and those of different spans."""
    keys = np.sort(np.concatenate([np.frombuffer(marks.as_py(), np.uint64) for marks in rows.column("marks")]))
    marks = keys >> np.uint64(32)
    again = marks[1:] == marks[:-1]
    bits = []
    for chosen in (again, again & (keys[1:] != keys[:-1])):
        part = np.zeros(1 << (BITS - PART_BITS), bool)
        part[(marks[1:][chosen] >> np.uint64(32 - BITS)) & np.uint64(len(part) - 1)] = True
        bits.append(pa.array([zlib.compress(np.packbits(part, bitorder="little").tobytes(), 1)], pa.binary()))
    return pa.table([rows.column("part").slice(0, 1), *bits], names=["part", "repeated", "varied"])


def _whole_bitmap(parts: dict[int, bytes]) -> np.ndarray:
    bitmap = np.zeros((1 << PART_BITS, 1 << (BITS - PART_BITS - 3)), np.uint8)
    for part, bits in parts.items():
        bitmap[part] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return bitmap.ravel()


def _holds(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = marks >> np.uint64(32 - BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _known_later(found: pa.RecordBatch) -> np.ndarray:
    """Which rows repeat another one of ``found`` that stands before them."""
    doc, (hashes, place) = found.column("doc"), (found.column(name).to_numpy() for name in ("hash", "place"))
    number = pc.rank(doc.field("doc_id"), sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    stand = (number, doc.field("key").to_numpy(), place)
    order = np.lexsort((*stand[::-1], hashes))
    begin = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    first = np.repeat(order[begin], np.diff(np.append(begin, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = np.logical_or.reduce([part[order] != part[first] for part in stand])  # rows of one document are alike
    return later


def _candidate_rows(width: int, shared):
    """What may be repeated: hashes of spans or runs, with their documents and places.

    A place is the first word times ``width``, plus the runs that follow the first one.
    Rows that repeat one of the same task are ``later`` already.  They get a hash
    of their own, so that frequent runs don't gather in one place.
    """

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        later = _known_later(found)
        place = found.column("place").to_numpy().astype(np.uint64)
        own = mix(place + mix(found.column("doc").field("key").to_numpy().astype(np.uint64))).view(np.int64)
        hashes = np.where(later, own, found.column("hash").to_numpy())
        return pa.record_batch([found.column("doc"), pa.array(hashes), found.column("place"), pa.array(later)], names=["doc", "hash", "place", "later"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, varied = (_whole_bitmap(parts) for parts in shared.value)
        held, size = [], 0
        for batch in slices(batches):
            for found in spans([text.as_py() for text in batch.column("text")], width):
                single = _holds(varied, found.mark)
                whole = _holds(repeated, found.mark) & ~single
                runs = np.repeat(single, found.size)
                within = np.arange(len(runs)) - np.repeat(np.cumsum(found.size) - found.size, found.size)
                starts = (np.repeat(found.start, found.size) + within)[runs]
                text = np.concatenate((found.text[whole], np.repeat(found.text, found.size)[runs]))
                if len(text):
                    hashes = np.concatenate((found.hash[whole], found.runs[runs])).view(np.int64)
                    place = np.concatenate(((found.start * width + found.size - 1)[whole], starts * width))
                    held.append(pa.record_batch([batch.column("doc").take(pa.array(text)), pa.array(hashes), pa.array(place)], names=["doc", "hash", "place"]))
                    size += len(text)
                if size >= HELD // 4:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return run


def _without(text: bytes, places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The text without the words from each start to its end; ``places`` are the bytes where words begin."""
    depth = np.zeros(len(places) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    bounds = [0, *np.append(places, len(text))[edges].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _cut(width: int):
    """The texts without their later runs, and whether they had some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            runs = batch.column("runs")
            rows = np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist()
            cut = np.zeros(batch.num_rows, bool)
            cut[rows] = True
            some = [texts[row] for row in rows]
            places = (at[a:b] for _, at, first in placed_words(some) for a, b in zip(first[:-1], first[1:]))
            for row, text, at in zip(rows, some, places):
                starts, more = np.divmod(runs[row].values.to_numpy(), width)
                texts[row] = _without(text, at, starts, starts + more + width)
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch([batch.column("row"), texts, pa.array(cut)], names=["row", "text", "cut"])

    return run


def _marked(rows: DataFrame, later: DataFrame) -> DataFrame:
    """``rows`` with ``marked``: true for every ``doc`` of ``later`` and, by chance, for some others.

    The marks are bits, at most 32 MB for any number of documents, so texts without a cut needn't be shuffled.
    There are 512 or more for each document of ``later`` as long as that isn't reached, so few are marked by chance.
    """
    bit = F.shiftrightunsigned("doc.key", 32 - min(BITS, later.count().bit_length() + 9))
    bits = later.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_part"), "left").withColumn("marked", marked).drop("_part", "_bits")


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and ``cut`` telling where that happened.

    A run is repeated if it has at least ``min_words`` words and stands in a
    document of smaller ``doc_id``, or earlier in the same text.  The first copy
    stays.  Spacing between words doesn't matter.  Rows that share an id and
    text are one document and are all treated alike; a NULL id comes before
    others, NULL and empty texts are unchanged.  A column ``cut`` of ``docs`` is replaced.
    """
    docs = docs.drop("cut")
    # The key tells apart texts that share an id, so it can be short.
    doc = F.struct("doc_id", F.hash("text").alias("key")).alias("doc")
    kind = f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},key:int>"
    rows = docs.where("text <> ''").select(doc, F.col("text").cast("binary").alias("text"))

    marks = rows.select("text").mapInArrow(_mark_rows(min_words), "part int, marks binary")
    bits = marks.groupBy("part").applyInArrow(_bitmaps, "part int, repeated binary, varied binary")
    bits = bits.collect()
    shared = docs.sparkSession.sparkContext.broadcast([{row.part: bytes(row[name]) for row in bits} for name in ("repeated", "varied")])

    found = rows.mapInArrow(_candidate_rows(min_words, shared), f"doc {kind}, hash long, place long, later boolean")
    found = found.select("doc.doc_id", "doc.key", "hash", "place", "later")
    place = F.struct("doc_id", "key", "place")
    found = found.withColumn("first", F.min(place).over(Window.partitionBy("hash", "later")))
    later = found.where(F.col("later") | (place > F.col("first")))
    later = later.groupBy("doc_id", "key").agg(F.collect_list("place").alias("runs"))
    # Stored, since it tells which texts to move and then where to cut them.
    later = later.select(F.struct("doc_id", "key").alias("doc"), "runs").checkpoint()

    # As parts of a struct, NULL ids are equal.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
                       F.col("text").cast("binary").alias("text"), doc)
    row = rows.schema["row"].dataType.simpleString()
    rows = _marked(rows, later)
    cut = rows.where("marked").join(later, "doc", "left").select("row", "text", "runs").mapInArrow(_cut(min_words), f"row {row}, text string, cut boolean")
    rest = rows.where("not marked").select("row", F.col("text").cast("string").alias("text"), F.lit(False).alias("cut"))
    return cut.union(rest).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "cut")
