"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit per language.  ANDing the slots of an
n-gram's hashes gives all languages that have it at once.  A text's n-grams are
looked up together, the hits of each language are counted, corrected for the
false positives that its share of set bits makes likely, and the language with
the most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.batches import slices, texts
from balancete.llm.columns import id_and_text
from balancete.llm.hashing import mix

N = 4  # bytes in an n-gram; letters only, with word edges as spaces
SLOTS = 1 << 21
HASHES = 3
MIN_SHARE = 1e-5  # of a language's n-grams; so a language adds at most 1 / MIN_SHARE of them
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _ngrams(data: bytes) -> np.ndarray:
    """All n-grams of a lower-case text as 32-bit numbers; what isn't a letter is a word edge."""
    codes = _LETTER[np.frombuffer(data, np.uint8)]
    codes = np.concatenate(([0], codes[(codes != 0) | (np.roll(codes, 1) != 0)], [0])).astype(np.uint32)
    grams = np.zeros(max(0, len(codes) - N + 1), np.uint32)
    for place in range(N):
        grams = (grams << np.uint32(8)) | codes[place : place + len(grams)]
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2000):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            by_lang.setdefault(lang, []).append(text)
        for lang, parts in by_lang.items():
            grams, counts = np.unique(np.concatenate([_ngrams(x) for x in parts]), return_counts=True)
            yield pa.record_batch(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
                names=["lang", "gram", "n"],
            )


@dataclass
class LanguageFilter:
    """The filter: ``slots`` has a row of language bits per slot, ``noise`` each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    noise: np.ndarray

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language has, after the expected false positives are taken off."""
        total = np.zeros(len(self.languages), np.int64)
        for start in range(0, len(grams), 1 << 16):
            part = grams[start : start + (1 << 16)]
            masks = np.bitwise_and.reduce([self.slots[place] for place in _places(part)])
            total += np.unpackbits(masks, axis=1, count=len(self.languages), bitorder="little").sum(axis=0, dtype=np.int64)
        return np.clip((total - self.noise * len(grams)) / (1 - self.noise), 0, None)


def _places(grams: np.ndarray) -> list[np.ndarray]:
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((spread >> np.uint64(21 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Build the filter from all of ``docs(text, lang)`` that name a language.

    N-grams are counted over every text.  Those of at least ``MIN_SHARE`` of
    their language's n-grams enter the filter, so the driver gets a bounded
    number of rows per language whatever the size of the corpus.
    """
    rows = id_and_text(docs.where("lang is not null"), F.col("lang").cast("string").alias("lang")).drop("doc_id")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).select("lang", "gram").toArrow()
    languages = sorted(set(common.column("lang").to_pylist()))
    slots = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    names, grams = np.array(common.column("lang").to_pylist()), common.column("gram").to_numpy()
    noise = np.zeros(len(languages))
    for bit, lang in enumerate(languages):
        for place in _places(grams[names == lang]):
            slots[place, bit // 8] |= np.uint8(1 << bit % 8)
        noise[bit] = ((slots[:, bit // 8] >> bit % 8) & 1).mean() ** HASHES
    return LanguageFilter(languages, slots, noise)


def predict_languages(docs: DataFrame, learned: LanguageFilter, *keep: Column) -> DataFrame:
    """``doc_id, lang_pred, score`` and the ``keep`` columns for every row of ``docs(doc_id, text)``.

    ``score`` is the share of the text's n-grams that the language has.  A text
    that is NULL or has no letter is ``und`` with score 0; ties go to the
    language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            names, scores = [], []
            for text, letters in zip(texts(batch), batch.column("letters").to_pylist()):
                if not letters or not model.languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                grams = _ngrams(text)
                hits = model.hits(grams)
                best = int(hits.argmax())
                names.append(model.languages[best])
                scores.append(min(1.0, float(hits[best]) / max(1, len(grams))))
            rest = batch.drop_columns(["text", "letters"])
            yield rest.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))

    letters = F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}").alias("letters")
    rows = id_and_text(docs, letters, *keep)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("text", "letters")]
    return rows.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))
