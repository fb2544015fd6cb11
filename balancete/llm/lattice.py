"""Text likelihood over all segmentations into subword pieces.

The pieces and their first scores come from an existing vocabulary; the scores
are then fitted to the words of the training texts.  A word's probability sums over every way to cut it into pieces, by a forward recursion
in log space.  Words seen in training add their own counts (Witten-Bell): the
more new words the training text kept bringing, the more weight the pieces get.
"""

from __future__ import annotations

import copy
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.batches import slices, texts
from balancete.llm.columns import id_and_text

COMMON = 2e-6  # share of all tokens from which a word is common: at most 500,000 words are
START = "▁"  # marks the first piece of a word
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> dict[str, float]:
    """log10 probability of every piece of a vocabulary in ``folder`` (by default ``$TOKENIZER_DIR``).

    The file scores its pieces by negative rank; by Zipf's law the piece of
    rank r has a probability in proportion to 1 / (r + 10).  The key ``""``
    holds the score of a single byte, for characters without a piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    weights = {model.id_to_piece(i): 1 / (10 - model.get_score(i)) for i in pieces}
    byte = min(weights.values())
    total = sum(weights.values()) + 256 * byte
    return {piece: float(np.log10(weight / total)) for piece, weight in weights.items()} | {"": float(np.log10(byte / total))}


class Lattice:
    """Forward recursion over the pieces, for many words of equal length at once."""

    def __init__(self, pieces: dict[str, float]):
        self.byte = pieces[""]
        names = [piece for piece in pieces if piece]
        self.longest = max(map(len, names))
        self.powers = np.array([pow(int(_BASE), k, 2**64) for k in range(self.longest + 1)], np.uint64)
        keys = np.array([self._prefixes(_codes([name]))[0, -1] for name in names])
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array([pieces[name] for name in names])[order] * np.log(10)

    def _prefixes(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            out[:, k + 1] = out[:, k] * _BASE + codes[:, k] + np.uint64(1)
        return out

    def _log_probability(self, words: list[str], uses: np.ndarray | None = None) -> np.ndarray:
        """log10 of each word's probability; adds to ``uses`` how often each piece is expected in the words."""
        codes = _codes(words)
        n, length = codes.shape
        sums = self._prefixes(codes)
        edges = np.full((min(self.longest, length), n, length), -np.inf)  # [size - 1, word, start]
        which = np.zeros(edges.shape, np.int32)
        for size in range(1, len(edges) + 1):
            part = sums[:, size:] - sums[:, : length - size + 1] * self.powers[size]
            at = np.minimum(np.searchsorted(self.keys, part), len(self.keys) - 1)
            which[size - 1, :, : length - size + 1] = at
            edges[size - 1, :, : length - size + 1] = np.where(self.keys[at] == part, self.scores[at], -np.inf)
        width = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        unknown = np.isinf(edges[0])
        edges[0] = np.where(unknown, width * self.byte * np.log(10), edges[0])
        which[0][unknown] = len(self.keys)
        forward = np.full((n, length + 1), -np.inf)
        forward[:, 0] = 0
        for end in range(1, length + 1):
            sizes = np.arange(1, min(len(edges), end) + 1)
            ways = forward[:, end - sizes] + edges[sizes - 1, :, end - sizes].T
            most = ways.max(axis=1)
            forward[:, end] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
        if uses is not None:
            backward = np.full((n, length + 1), -np.inf)
            backward[:, length] = 0
            for start in range(length - 1, -1, -1):
                sizes = np.arange(1, min(len(edges), length - start) + 1)
                ways = edges[sizes - 1, :, start].T + backward[:, start + sizes]
                most = ways.max(axis=1)
                backward[:, start] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
            for size in range(1, len(edges) + 1):
                ends = slice(0, length - size + 1)
                share = np.exp(forward[:, ends] + edges[size - 1, :, ends] + backward[:, size:] - forward[:, -1:])
                uses += np.bincount(which[size - 1, :, ends].ravel(), share.ravel(), len(uses))
        return forward[:, -1] / np.log(10)

    def adapted(self, uses: np.ndarray) -> Lattice:
        """The same pieces with probabilities in proportion to their uses, smoothed by the scores of old."""
        other = copy.copy(self)
        weights = uses[:-1] + 10 * np.exp(self.scores)
        byte = (uses[-1] + 1) / 256
        total = weights.sum() + 256 * byte
        other.scores, other.byte = np.log(weights / total), float(np.log10(byte / total))
        return other

    def log10(self, words: list[str], uses: np.ndarray | None = None) -> np.ndarray:
        """log10 of the summed probability of all segmentations of each word."""
        sizes = np.array([len(word) for word in words])
        out = np.zeros(len(words))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            step = max(1, (1 << 15) // int(size + 1))
            for start in range(0, len(rows), step):
                some = rows[start : start + step]
                out[some] = self._log_probability([START + words[i] for i in some], uses)
        return out


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their count in training rows; the empty word is the end of a text."""
    train, other = Counter(), set()

    def rows() -> pa.RecordBatch:
        new = list(other.difference(train))
        counts = pa.array([*train.values(), *[0] * len(new)], pa.int64())
        return pa.record_batch([pa.array([*train, *new], pa.binary()), counts], names=["word", "n"])

    for batch in slices(batches):
        for text, held_out in zip(texts(batch), batch.column("held_out").to_pylist()):
            words = text.split()
            if held_out:
                other.update(words)
            else:
                train.update(words)
                train[b""] += 1
        if len(train) + len(other) > 300_000:
            yield rows()
            train, other = Counter(), set()
    yield rows()


def adapt_pieces(words: DataFrame, lattice: Lattice, rounds: int = 2) -> Lattice:
    """Fit the piece scores to all distinct training words of ``words(word, n)`` by expectation maximisation.

    Each distinct word counts once, since the pieces are needed for new words.
    The driver receives one number per piece of the vocabulary.
    """
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(shared.value.keys) + 1)
            for batch in slices(batches, 20_000):
                shared.value.log10([word.as_py().decode() for word in batch.column("word")], uses)
            at = np.flatnonzero(uses)
            yield pa.record_batch([pa.array(at), pa.array(uses[at])], names=["piece", "uses"])

        seen = words.where((F.col("n") > 0) & (F.col("word") != F.lit(b""))).select("word")
        found = seen.mapInArrow(count, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.zeros(len(lattice.keys) + 1)
        uses[found.column("piece").to_numpy()] = found.column("uses").to_numpy()
        lattice = lattice.adapted(uses)
    return lattice


def document_likelihood(docs: DataFrame, held_out: Column, pieces: dict[str, float] | None = None) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``; rows where ``held_out`` isn't true train the model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the words of the text (ASCII letters in lower case) and
    one end; ``n_known`` of them occur in training.  ``base_score`` is the log10
    probability by add-one word counts, ``score`` the model's.  NULL texts count
    as empty: they have the end token alone.  Repeated rows count each.

    Common words are scored where the text is read, by a table of bounded size;
    the rest is joined with the table of all words.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def add_lattice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            scores = shared.value.log10([word.as_py().decode() for word in batch.column("word")])
            yield batch.append_column("pieces", pa.array(scores))

    words = rows.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    shared = spark.sparkContext.broadcast(adapt_pieces(words, Lattice(pieces or read_pieces())))
    words = words.mapInArrow(add_lattice, "word binary, n long, pieces double").checkpoint()
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total = float(tokens + kinds + 1)
    seen = (F.col("n") + kinds * F.pow(F.lit(10.0), "pieces")) / total
    unseen = F.col("pieces") + F.log10(F.lit(max(kinds, 1) / total))
    scored = words.select(
        "word", (F.col("n") > 0).cast("long").alias("known"), F.log10((F.col("n") + 1) / F.lit(total)).alias("base"),
        F.when(F.col("word") == F.lit(b""), F.log10((F.col("n") + 1) / F.lit(total)))
        .when(F.col("n") > 0, F.log10(seen)).otherwise(unseen).alias("score"), "n",
    )
    table = scored.where((F.col("n") >= COMMON * tokens) & (F.col("n") > 0) | (F.col("word") == F.lit(b""))).toArrow()
    common = {w: x for w, *x in zip(*(table.column(c).to_pylist() for c in ("word", "known", "base", "score")))}
    common.setdefault(b"", [0, -float(np.log10(total)), -float(np.log10(total))])
    common = spark.sparkContext.broadcast(common)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with the sums over its common words, and a row for each other word."""
        known_words, row = common.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            out = {name: [] for name in ("row", "word", "times", "doc_id", "held_out", "n_tokens", "n_known", "base", "score")}
            for text, doc, held in zip(texts(batch), batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()):
                split = text.split()
                sums, rest = [0, 0.0, 0.0], []
                for word, times in [*Counter(split).items(), (b"", 1)]:
                    if values := known_words.get(word):
                        for k in range(3):
                            sums[k] += times * values[k]
                    else:
                        rest.append((word, times))
                # A word has no white space, so the key of the text's own row meets no word.
                rest.append((b" %d" % row, 0))
                count = len(rest)
                out["row"] += [row] * count
                out["word"] += [word for word, _ in rest]
                out["times"] += [times for _, times in rest]
                for name, value in zip(list(out)[3:], (doc, held, len(split) + 1, *sums)):
                    out[name] += [None] * (count - 1) + [value]
                row += 1
            yield pa.record_batch([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = pa.schema([
        ("row", pa.int64()), ("word", pa.binary()), ("times", pa.int64()),
        ("doc_id", pa.string() if id_type == "string" else pa.int64()), ("held_out", pa.bool_()),
        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
    ])
    parts = rows.mapInArrow(add_up, f"row long, word binary, times long, doc_id {id_type}, held_out boolean, "
                                    "n_tokens long, n_known long, base double, score double")
    rare = scored.select("word", *(F.col(c).alias(f"w_{c}") for c in ("known", "base", "score")), "n")
    rare = rare.where((F.col("n") < COMMON * tokens) | (F.col("n") == 0)).drop("n")
    value = lambda own, word: F.coalesce(own, F.col("times") * F.col(word))
    joined = parts.join(rare, "word", "left").select(
        "row", "doc_id", "held_out", "n_tokens", value("n_known", "w_known").alias("n_known"),
        value("base", "w_base").alias("base"), value("score", "w_score").alias("score"),
    )
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
