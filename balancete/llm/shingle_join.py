"""Join of documents by the Jaccard similarity of their word shingles.

Steps, all but the last over distinct shingle sets (copies collapse first):

1. MinHash keys deal the sets into blocks; sets of similarity 0.8 share a
   block with a probability of at least 1 - 4e-8, and most sets share none.
2. Every set is compared with the first set of its blocks, which links most of
   a large group of copies by as many comparisons as it has members.
3. Blocks that still hold several classes are searched with signature trees:
   parts of at most ``PART`` sets become trees, and pairs of parts are descended
   together.  Nodes whose sets are in one class already, or can't overlap
   enough, are left.  Every link is confirmed on the whole sets.
4. Classes are the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.columns import id_and_text
from balancete.llm.components import connected_components
from balancete.llm.hashing import mix, shingle_sets
from balancete.llm.signature_tree import Tree, bitmap, similar_candidates

WIDTH, PERCENT = 5, 80
BANDS, ROWS = 24, 3
PART = 512
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def _shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return list(shingle_sets([text.as_py().lower() for text in batch.column("text")], WIDTH))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit name for each set, equal for equal sets; NULL for empty ones."""
    sizes = np.array([len(x) for x in sets])
    sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
    names = mix(sums + sizes.astype(np.uint64))
    return pa.array(names.view(np.int64), pa.int64(), mask=sizes == 0)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys per set, from minima over ``BANDS * ROWS`` orders of the tokens."""
    least = np.full((len(sets), BANDS * ROWS), np.iinfo(np.uint32).max, np.uint32)
    for row, tokens in zip(least, sets):
        high = (tokens >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(high), 512):
            np.minimum(row, (_FACTORS[:, None] * high[start : start + 512]).min(axis=1), out=row)
    rows = mix(least.astype(np.uint64)).reshape(len(sets), BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for place in range(ROWS):
        key = mix(key + rows[:, :, place])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sets = _shingle_sets(batch)
        keys = pa.array(_band_keys(sets).ravel())
        places = pa.array(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), _set_ids(sets),
             pa.ListArray.from_arrays(places, keys)],
            names=["doc_id", "n_shingles", "node", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sets = _shingle_sets(batch)
            tokens = pa.array([x.tobytes() for x in sets], pa.binary())
            yield pa.record_batch([_set_ids(sets), tokens], names=["node", "tokens"])


def _tokens(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    if min(len(one), len(two)) * 100 < max(len(one), len(two)) * percent:
        return False
    both = np.concatenate((one, two))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("tokens"), batch.column("tokens_b"))
            keep = [_similar(_tokens(a.as_py()), _tokens(b.as_py()), percent) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Classes:
    """Union-find over the labels that meet in one pair of parts."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x


def _search(percent: int):
    """Links between the sets of two parts, or within one, that join different classes."""

    def run(group: pa.Table) -> pa.Table:
        classes, links, sides = _Classes(), ([], []), []
        second, label, node = (group.column(c).to_numpy() for c in ("second", "label", "node"))
        order = np.lexsort((node, label))
        for side in (False, True):
            at = order[second[order] == side]
            if len(at):
                tokens = [_tokens(group.column("tokens")[i].as_py()) for i in at.tolist()]
                tree = Tree(np.stack([bitmap(x) for x in tokens]), np.array([len(x) for x in tokens]), label[at])
                sides.append((tree, tokens, label[at].tolist(), node[at].tolist()))
        one, two = sides[0], sides[-1]
        for i, j in similar_candidates(one[0], None if len(sides) == 1 else two[0], percent):
            for x, y in zip(i.tolist(), j.tolist()):
                left, right = classes.find(one[2][x]), classes.find(two[2][y])
                if left != right and _similar(one[1][x], two[1][y], percent):
                    classes.parent[max(left, right)] = min(left, right)
                    links[0].append(one[3][x])
                    links[1].append(two[3][y])
        return pa.table({"a": pa.array(links[0], pa.int64()), "b": pa.array(links[1], pa.int64())})

    return run


def _token_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, tokens`` of the wanted ``nodes(node, doc_id)``, read again from their documents."""
    texts = id_and_text(docs).join(nodes.select("doc_id"), "doc_id", "left_semi")
    found = texts.mapInArrow(_sets, "node long, tokens binary")
    return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _labelled(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``n_shingles`` counts the distinct shingles of five words (ASCII letters in
    lower case).  ``component_id`` is the smallest ``doc_id`` among all documents
    reached by links of at least ``percent`` per cent similarity.  A text of
    fewer than five words is one shingle; a NULL or blank text has none and its
    own id.  Rows with repeated or NULL ids are rows like others.  Other columns
    are ignored.
    """
    sketches = id_and_text(docs).mapInArrow(
        _sketch, "doc_id long, n_shingles long, node long, bands array<long>"
    ).checkpoint()

    # One row per distinct set; the id of a document that has it.
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    keys = sketches.where("node is not null").select("node", "n_shingles", F.explode("bands").alias("band")).distinct()
    blocks = keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = keys.join(blocks, "band").checkpoint()

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = _token_sets(docs, wanted).checkpoint()

    # Every set against the first of its blocks.
    pairs = members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    first_sets = sets.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b"))
    tried = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(first_sets, "b")
    links = tried.select("a", "b", "tokens", "tokens_b").mapInArrow(_confirm(percent), "a long, b long").checkpoint()
    labels = connected_components(links)

    # Larger blocks with several classes left: parts of bounded size, pairs of parts, trees.
    rest = _labelled(members.where("members > 2").select("node", "band", "members", "n_shingles"), labels)
    mixed = rest.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / PART))
    rest = rest.join(mixed.select("band"), "band", "left_semi").withColumn("part", part).checkpoint()
    parts = rest.groupBy("band", "part").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
    )
    other = parts.select("band", *(F.col(c).alias(f"{c}_b") for c in ("part", "low", "high", "least", "most")))
    meet = parts.join(other, "band").where(
        (F.col("part") <= F.col("part_b"))
        & (F.col("most") * 100 >= F.col("least_b") * percent)
        & (F.col("most_b") * 100 >= F.col("least") * percent)
        & ((F.least("low", "low_b") != F.greatest("high", "high_b")))
    )
    sides = F.array(
        F.struct(F.lit(False).alias("second"), F.col("part").alias("part")),
        F.struct(F.lit(True).alias("second"), F.col("part_b").alias("part")),
    )
    meet = meet.select(
        "band", F.xxhash64("band", "part", "part_b").alias("pair"),
        F.explode(F.when(F.col("part") == F.col("part_b"), F.slice(sides, 1, 1)).otherwise(sides)).alias("side"),
    ).select("band", "pair", "side.second", "side.part")
    trees = rest.join(meet, ["band", "part"]).select("pair", "second", "node", "label").join(sets, "node")
    more = trees.groupBy("pair").applyInArrow(_search(percent), "a long, b long")

    labels = connected_components(links.union(more))
    classes = _labelled(nodes, labels)
    smallest = classes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    classes = classes.select("node", "label").join(smallest, "label").select("node", "component_id")
    return sketches.select("doc_id", "n_shingles", "node").join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_class(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each class only the one with the smallest id stays.

    Rows with a NULL id stay; rows that repeat an id and text stay once.
    """
    kept = similar_documents(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
