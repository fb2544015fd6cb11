"""Quality scores learned from preferences (Bradley-Terry).

A document labelled good is preferred to one labelled bad.  The chance that one
wins over the other is the logistic function of their difference in score, and
scores are linear in features of the text, so the weights come from a logistic
regression on feature differences, over all pairs of a good and a bad document.
The quantile of the scores that matches the share of bad documents becomes the
threshold.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.batches import slices
from balancete.llm.columns import id_and_text

SPAN, STEPS = 32, 16  # documents are summed up by raw score: from -SPAN to SPAN, in so many steps a unit
SHRINK = 1e-3  # keeps weights finite where the labels are told apart without a doubt
CUT = 0.7  # the score that stands for the threshold
_UPPER, _DIGIT = bytes(range(65, 91)), bytes(range(48, 58))
_SIGN = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def features(text: bytes) -> list[float]:
    """Shares that tell prose from junk; defined for empty texts too."""
    n = max(1, len(text))
    words = text.split()
    count = max(1, len(words))
    distinct = len(set(words))
    lines = text.split(b"\n")
    same = sum(a == b for a, b in zip(words, words[1:]))
    share = lambda signs: (len(text) - len(text.translate(None, signs))) / n
    return [
        float(not words), np.log1p(len(words)), n / count / 10, share(_UPPER), share(_DIGIT), share(_SIGN),
        share(b"#*$%&|<>"), share(b"!?"), share(b"|"), share(b".,"), distinct / count, distinct / count**0.8, same / count,
        1 - len(set(lines)) / len(lines), np.log1p(count / len(lines)),
    ]


@dataclass
class Ranking:
    """Weights on standardised features, and the raw score of the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def wide(self, rows: np.ndarray) -> np.ndarray:
        return _expand(np.clip((rows - self.mean) / self.scale, -8, 8))

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.wide(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold becomes ``CUT``."""
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.threshold, -30, 30)) * (1 - CUT) / CUT)


def _expand(rows: np.ndarray) -> np.ndarray:
    return np.hstack((rows, rows**2, np.maximum(rows, 0)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [features(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(measured: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(features, good)`` over all rows; every task sends one array of that size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch), batch.column("good").to_numpy(zero_copy_only=False))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], names=["total"])

    return sum(np.frombuffer(zlib.decompress(row.total)) for row in measured.mapInArrow(run, "total binary").collect())


def _by_class(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number, sums and sums of squares of the bad and of the good rows."""
    return np.array([np.concatenate(([len(r)], r.sum(axis=0), (r**2).sum(axis=0))) for r in (rows[~good], rows[good])])


def _newton_step(measured: DataFrame, ranking: Ranking, size: np.ndarray) -> np.ndarray:
    """The change of weights that makes all preferences likelier; ``size`` counts bad and good documents.

    Documents with nearly the same score have nearly the same chances against all others.
    So they are summed up by score, and then every sum of good ones is compared with every sum of bad ones.
    """
    width = len(ranking.weights)
    places = 2 * SPAN * STEPS + 1
    place = lambda raw: np.rint((np.clip(raw, -SPAN, SPAN) + SPAN) * STEPS).astype(int)

    def sums(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        wide = ranking.wide(rows)
        found = np.zeros((2 * places, 1 + width))
        np.add.at(found, good * places + place(wide @ ranking.weights), np.hstack((np.ones((len(wide), 1)), wide)))
        return found

    found = _total(measured, sums).reshape(2, places, 1 + width)
    count, summed = found[..., 0] / size[:, None], found[..., 1:] / size[:, None, None]
    raw = (found[..., 1:] @ ranking.weights) / np.maximum(found[..., 0], 1)
    wins = 1 / (1 + np.exp(-np.clip(raw[1][:, None] - raw[0], -30, 30)))  # good ones down, bad ones across
    doubt = wins * (1 - wins)
    slope = ((1 - wins) @ count[0]) @ summed[1] - (count[1] @ (1 - wins)) @ summed[0]
    weight = np.array([count[1] @ doubt, doubt @ count[0]]) / size[:, None]

    def spread(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        wide = ranking.wide(rows)
        return (wide * weight[good.astype(int), place(wide @ ranking.weights)][:, None]).T @ wide

    between = summed[1].T @ doubt @ summed[0]
    curve = _total(measured, spread).reshape(width, width) - between - between.T
    return np.linalg.solve(curve + SHRINK * np.eye(width), slope - SHRINK * ranking.weights)


def _threshold(measured: DataFrame, ranking: Ranking, size: np.ndarray) -> float:
    """The raw score with as many labelled documents below it as there are bad ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(ranking.raw(_rows(batch)))], names=["raw"])

    around = [float((size[0] + side) / size.sum()) for side in (-0.5, 0.5)]
    return float(np.mean(measured.mapInArrow(run, "raw double").agg(F.percentile_approx("raw", around, 1_000_000)).first()[0]))


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    Every labelled document counts, and every good one is compared with every
    bad one.  With only one kind of label every document gets the same score.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.max("quality").cast("int") == 1).alias("good"))
    # The features are far smaller than the texts, so they are what gets joined, and stored for the steps below.
    measured = id_and_text(docs.where("doc_id is not null"))
    measured = measured.mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")
    measured = measured.join(chosen, "doc_id").select("good", "features").checkpoint()
    n = len(features(b""))
    found = np.resize(_total(measured, _by_class), (2, 1 + 2 * n))  # all 0 without any row
    size = found[:, 0]
    if not size.all():
        return Ranking(np.zeros(n), np.ones(n), np.zeros(3 * n), 0.0 if size[1] else 1.0)
    mean, square = np.split(found[:, 1:].sum(axis=0) / size.sum(), 2)
    ranking = Ranking(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-9, np.zeros(3 * n), 0.0)
    for _ in range(12):
        step = _newton_step(measured, ranking, size)
        ranking = replace(ranking, weights=ranking.weights + step)
        if np.abs(step).max() < 0.01:
            break
    return replace(ranking, threshold=_threshold(measured, ranking, size))


def rank_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([features(text.as_py()) for text in batch.column("text")])
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.score(rows))], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
