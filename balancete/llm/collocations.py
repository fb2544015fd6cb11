"""Phrases whose words stand together more often than chance explains.

All phrase counts come from one kind of row: for every word of a text, the
longest window that starts there, filled up with NULL where the piece of text
ends.  A rollup over the window's columns then counts each shorter phrase as a
beginning of longer ones, so no phrase length needs rows of its own.

Only frequent phrases matter, and they hold only frequent pairs.  A first pass
therefore counts pairs exactly and notes the frequent ones in a Bloom filter;
windows end before a pair that isn't in it.  The filter can only let too much
through, which the final counts drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from balancete.llm.batches import slices
from balancete.llm.hashing import mix, placed_words, run_hashes

LONGEST = 5
LEAST = 100
TOP = 2000
FILTER_BITS = 24  # for each frequent pair
HELD = 1 << 19  # words whose windows are counted together
ROWS = 20_000  # rows that leave a task at once
# Signs that end a piece become line feeds, a tab a space, and letters A-Z small ones.
_PLAIN = bytes.maketrans(
    b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n\n\n\n\n\n\n\n\n abcdefghijklmnopqrstuvwxyz"
)


class Pieces:
    """The words of some texts of one language, and how many words of their piece follow each."""

    def __init__(self, texts: list[bytes]):
        self.text = b"\n".join(texts).translate(_PLAIN)
        found = list(placed_words([self.text]))
        self.hashes, self.starts = found[0][:2] if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
        ends = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 10)
        piece = np.searchsorted(ends, self.starts)
        last = np.flatnonzero(np.diff(piece, append=-1))
        self.following = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece))

    def word(self, at: int) -> str:
        end = self.starts[at + 1] if at + 1 < len(self.starts) else len(self.text)
        return self.text[self.starts[at] : end].rstrip().decode()

    def pairs(self, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The words that have a next one in their piece, and the hashes of these pairs."""
        at = np.flatnonzero(self.following > 0)
        return at, mix(run_hashes(self.hashes, 2)[at] ^ salt)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, Pieces]]:
    """Texts of one language together, as many as a task holds at a time, and a number that tells its pairs from others'."""
    held, size = {}, {}

    def pieces(lang: str) -> tuple[str, np.uint64, Pieces]:
        size[lang] = 0
        salt = hashlib.blake2b(lang.encode(), digest_size=8).digest()
        return lang, np.frombuffer(salt, np.uint64)[0], Pieces(held.pop(lang))

    for batch in slices(batches, 100):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
            if size[lang] >= 6 * HELD:
                yield pieces(lang)
        if len(held) > 50:  # many languages: don't keep them all
            yield from [pieces(lang) for lang in list(held)]
    yield from [pieces(lang) for lang in list(held)]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, salt, pieces in _by_language(batches):
        pairs, n = np.unique(pieces.pairs(salt)[1], return_counts=True)
        yield from slices([pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], names=["pair", "n"])], ROWS)


def _filter_places(pairs: np.ndarray, bits: int) -> list[np.ndarray]:
    return [pairs % np.uint64(bits), mix(pairs) % np.uint64(bits)]


def _pair_filter(texts: DataFrame, least: int) -> np.ndarray:
    """A Bloom filter of the pairs that occur ``least`` times; there are at most words / ``least`` of them."""
    counts = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least).select("pair").checkpoint()
    size = max(1, frequent.count()) * FILTER_BITS // 64 + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _filter_places(batch.column("pair").to_numpy().view(np.uint64), 64 * size):
                yield pa.record_batch([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((at & np.uint64(63)).astype(np.int32))],
                                      names=["word", "bit"])

    words = frequent.mapInArrow(place, "word long, bit int").groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    words = words.toArrow()
    bits = np.zeros(size, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def _windows(longest: int, shared):
    """Each distinct longest window of a task with its count, in columns ``w1`` to ``w<longest>``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        names = ["lang", *(f"w{k + 1}" for k in range(longest)), "n"]
        for lang, salt, pieces in _by_language(batches):
            if not len(pieces.hashes):
                continue
            at, pairs = pieces.pairs(salt)
            goes_on = np.zeros(len(pieces.hashes), bool)
            goes_on[at] = np.logical_and.reduce([
                (bits[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) == 1 for p in _filter_places(pairs, 64 * len(bits))
            ])
            _, first, word = np.unique(pieces.hashes, return_index=True, return_inverse=True)
            # Word numbers from 1; a column leads the one before by a word, and 0 fills up.
            columns = [word + 1]
            for _ in range(longest - 1):
                lead = np.append(columns[-1][1:], 0)
                columns.append(np.where(goes_on, lead, 0))
            key = np.zeros(len(word), np.uint64)
            for column in columns:
                key = mix(key + column.astype(np.uint64))
            _, window, n = np.unique(key, return_index=True, return_counts=True)
            words = pa.array([None, *map(pieces.word, first.tolist())], pa.string())
            for begin in range(0, len(n), ROWS):
                some = window[begin : begin + ROWS]
                yield pa.record_batch(
                    [pa.array([lang] * len(some)), *(words.take(pa.array(column[some])) for column in columns), pa.array(n[begin : begin + ROWS])],
                    names=names,
                )

    return run


def _rolled_up(windows: DataFrame, names: list[str], least: int) -> DataFrame:
    """``lang, phrase, size, a``: how many windows begin with each phrase; size 0 counts all of a language."""
    # The grouping id has a bit for each column that is summed over, so it tells the length of the phrase.
    level = len(names) - F.length(F.replace(F.bin(F.grouping_id()), F.lit("0"), F.lit("")))
    sums = windows.rollup("lang", *names).agg(level.cast("int").alias("size"), F.sum("n").alias("a"))
    filled = sum(F.col(name).isNotNull().cast("int") for name in names)
    sums = sums.where((F.col("size") >= 0) & (filled == F.col("size")) & ((F.col("a") >= least) | (F.col("size") < 2)))
    return sums.select("lang", F.concat_ws(" ", *names).alias("phrase"), "size", "a")


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, a, n``: phrases of up to ``longest`` words that occur ``least`` times, and all words of the language."""
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_pair_filter(texts, least))
    names = [f"w{k + 1}" for k in range(longest)]
    windows = texts.mapInArrow(_windows(longest, shared), ", ".join(["lang string", *(f"{w} string" for w in names), "n long"]))
    # Windows of one word are most of all and begin nothing longer, so they skip the other levels.
    sums = _rolled_up(windows.where("w2 is not null"), names, least).union(_rolled_up(windows.where("w2 is null"), names[:1], least))
    sums = sums.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0)).checkpoint()
    totals = sums.where("size = 0").select("lang", F.col("a").alias("n"))
    return sums.where("size > 0").join(totals, "lang")


def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(text, lang)``: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a >= least`` times, overlaps included.
    Cut in two, its parts occur ``l`` and ``r`` times among the ``n`` words of the language, and it scores
    ``1000 * a * n / (l * r)``, rounded down: 1000 times what independent parts would give.  The cut with the
    lowest score counts, the first of equal ones.  Phrases inside a longer one that is as frequent are left out.

    Pieces end at ``. , ; : ! ?`` and line ends; A-Z count as small letters.  NULL languages are ``und``, NULL
    and empty texts have no words, repeated rows count each, and other columns don't matter.
    """
    phrases = count_phrases(docs, longest, least).checkpoint()
    found = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    longer = found.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    longer = longer.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = longer.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    found = found.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = found.select("lang", "phrase", "a", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "n", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    known = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"])
    # In decimals of 38 digits, so that no product overflows or is rounded.
    score = F.expr("(cast(a as decimal(19, 0)) * n * 1000) div (cast(l as decimal(19, 0)) * r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")
    ).select("lang", "phrase", "best.*")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
