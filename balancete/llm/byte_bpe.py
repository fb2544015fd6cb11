"""Byte-level BPE as recursive SQL, run by DuckDB inside each task.

A word is a set of rows (word, position, token), at first one per byte.  Each
step of the recursion joins neighbouring tokens with the merge table, finds the
pair of least rank in every word and contracts its leftmost occurrence, until
no pair of any word can merge.  Where a merge can't bring forth a pair of lower
rank, its further occurrences in the word are contracted in the same step; the
result is the same and long runs of one character end after few steps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from balancete.llm.batches import slices
from balancete.llm.columns import id_and_text

# Words of a text: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(
    r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
# A place where a word always ends: a space between a sign that isn't white space and a letter.
_BREAK = regex.compile(r"(?<=\P{White_Space})(?= \p{L})")
CHUNK = 1 << 19  # characters of text encoded together
LONG = 64  # bytes from which a word counts as long
KNOWN = 400_000  # words whose ids a task remembers before it starts afresh

# Every row knows the token and position that follow it, so a step needs no sorting.
_ENCODE = """
WITH RECURSIVE state(step, word, pos, token, next_pos, next_token) AS (
    SELECT 0::INTEGER, word, pos, token, next_pos, next_token FROM bytes
  UNION ALL
    (WITH best AS MATERIALIZED (
        -- Rank, position and following position in one number, so that the least one is the leftmost pair.
        SELECT s.word, min((m.merged << 32) + (s.pos << 16) + s.next_pos) AS pair
        FROM state s JOIN merges m ON m.pair = (s.token << 24) + s.next_token GROUP BY s.word
    ), cut AS MATERIALIZED (
        SELECT b.word, b.pair >> 32 AS merged, (b.pair >> 16) & 65535 AS pos, b.pair & 65535 AS gone, s.next_pos, s.next_token
        FROM state s JOIN best b ON s.word = b.word WHERE s.pos = b.pair & 65535
    )
    SELECT s.step + 1, s.word, s.pos,
        CASE WHEN s.pos = c.pos THEN c.merged ELSE s.token END,
        CASE WHEN s.pos = c.pos THEN c.next_pos ELSE s.next_pos END,
        CASE WHEN s.pos = c.pos THEN c.next_token WHEN s.next_pos = c.pos THEN c.merged ELSE s.next_token END
    FROM state s JOIN cut c ON s.word = c.word WHERE s.pos <> c.gone)
)
SELECT word, list(token ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""

# The same for long words: neighbours are found by sorting, and many contractions are made in a step.  Only the last
# state of each position is kept, without a token once it belongs to the one before, so memory doesn't grow with the steps.
_ENCODE_LONG = """
WITH RECURSIVE state(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes
  UNION ALL
    (WITH paired AS (
        SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following FROM state WHERE token IS NOT NULL
    ), ranked AS (
        SELECT p.*, m.merged, m.alone, min(m.merged) OVER (PARTITION BY p.word) AS least
        FROM paired p LEFT JOIN merges m ON m.pair = (p.token << 24) + p.following
    ), met AS (
        SELECT *, coalesce(merged = least, false) AS meets,
            row_number() OVER (PARTITION BY word ORDER BY pos) AS place
        FROM ranked WHERE least IS NOT NULL
    ), runs AS (
        SELECT *, max(CASE WHEN NOT meets THEN place ELSE 0 END) OVER earlier AS before,
            min(CASE WHEN meets THEN place END) OVER (PARTITION BY word) AS leftmost
        FROM met WINDOW earlier AS (PARTITION BY word ORDER BY pos)
    ), chosen AS (
        SELECT *, meets AND (place = leftmost OR NOT alone AND (place - before) % 2 = 1) AS contracts FROM runs
    ), moved AS (
        SELECT *, coalesce(lag(contracts) OVER (PARTITION BY word ORDER BY pos), false) AS gone FROM chosen
    )
    SELECT word, pos, CASE WHEN contracts THEN merged WHEN NOT gone THEN token END FROM moved)
)
SELECT word, list(token ORDER BY pos) AS ids FROM state WHERE token IS NOT NULL GROUP BY word
"""

_DECODE = """
SELECT text, string_agg(t.bytes, '' ORDER BY i.place) AS decoded
FROM ids i JOIN tokens t ON t.token = i.token GROUP BY text
"""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The rank of each token of a rank file in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that joins to a token.

    ``alone`` marks merges after which a pair of lower rank may appear, so that
    only the leftmost occurrence may be contracted at a time.
    """
    pairs, merged, early = [], [], set()
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left << 24) + right)
                merged.append(rank)
                early.update(part for part in (left, right) if part > rank)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int64()),
                     "alone": pa.array([rank in early for rank in merged])})


class Codec:
    """Encodes and decodes with one DuckDB connection in the memory of a task.

    ``merges`` is the ``merge_table`` of the ranks, made here if not given.
    """

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table | None = None):
        self.ranks, self.known = ranks, {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        codes = np.frombuffer(b"\0".join(ranks), np.uint8).astype(np.int64)
        self.joins = np.zeros(1 << 16, bool)  # pairs of bytes that stand together in a token
        self.joins[(codes[:-1] << 8) + codes[1:]] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self.db.register("merge_rows", merge_table(ranks) if merges is None else merges)
        self.db.execute("CREATE TABLE merges AS FROM merge_rows")
        # Latin-1 gives each byte one character, so strings can be joined in order.
        rows = pa.table({"token": pa.array(ranks.values(), pa.int64()), "bytes": [t.decode("latin-1") for t in ranks]})
        self.db.register("token_rows", rows)
        self.db.execute("CREATE TABLE tokens AS FROM token_rows")

    def _split(self, data: bytes) -> list[bytes]:
        """Cut a long word between bytes that stand together in no token, since no merge joins them."""
        if len(data) <= LONG:
            return [data]
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        cuts = [0, *(np.flatnonzero(~self.joins[(codes[:-1] << 8) + codes[1:]]) + 1).tolist(), len(data)]
        return [data[begin:end] for begin, end in zip(cuts[:-1], cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before; those that are tokens need no merge."""
        rest = {}
        for word in words:
            data = word.encode()
            rank = self.ranks.get(data)
            if rank is None:
                rest[word] = self._split(data)
            else:
                self.known[word] = np.array([rank], np.uint32).tobytes()
        distinct = sorted({piece for pieces in rest.values() for piece in pieces})
        ids = {}
        for query, some in ((_ENCODE, [x for x in distinct if len(x) <= LONG]), (_ENCODE_LONG, [x for x in distinct if len(x) > LONG])):
            for part in _parts(some):
                ids.update(self._run(query, part))
        for word, pieces in rest.items():
            self.known[word] = b"".join(map(ids.__getitem__, pieces))

    def _run(self, query: str, part: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        sizes = np.array([len(data) for data in part])
        ends = np.cumsum(sizes)
        tokens = self.bytes[np.frombuffer(b"".join(part), np.uint8)]
        pos = np.arange(len(tokens)) - np.repeat(ends - sizes, sizes)
        last = np.zeros(len(tokens), bool)
        last[ends - 1] = True
        self.db.register("bytes", pa.table({
            "word": np.repeat(np.arange(len(part)), sizes).astype(np.int32), "pos": pos, "token": tokens,
            "next_pos": pa.array(pos + 1, mask=last), "next_token": pa.array(np.roll(tokens, -1), mask=last),
        }))
        found = self.db.sql(query).to_arrow_table()
        ids = found.column("ids").combine_chunks()
        flat, places = ids.flatten().to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        for row, word in enumerate(found.column("word").to_pylist()):
            yield part[word], flat[places[row] : places[row + 1]]

    def _encode_piece(self, texts: list[str]) -> list[bytes]:
        split = [SPLIT.findall(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN:
            self.known, new = {}, set().union(*split)
        self._learn(sorted(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out, group, size = [], [], 0
        for text in texts:
            if len(text) > CHUNK:
                out += self._encode_piece(group)
                out.append(b"".join(self._encode_piece([piece])[0] for piece in _pieces(text)))
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > CHUNK:
                out += self._encode_piece(group)
                group, size = [], 0
        return out + self._encode_piece(group)

    def _decode_part(self, ids: list[bytes]) -> list[bytes]:
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        text = np.repeat(np.arange(len(ids)), sizes)
        self.db.register("ids", pa.table({"text": text, "place": np.arange(len(flat)), "token": flat}))
        out = [b""] * len(ids)
        for row, decoded in self.db.execute(_DECODE).fetchall():
            out[row] = decoded.encode("latin-1")
        return out

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for, in order."""
        out, group, size = [], [], 0
        for one in ids:
            if len(one) > 2 * CHUNK:
                out += self._decode_part(group)
                out.append(b"".join(self._decode_part([one[at : at + CHUNK]])[0] for at in range(0, len(one), CHUNK)))
                group, size = [], 0
                continue
            group.append(one)
            size += len(one)
            if size > CHUNK:
                out += self._decode_part(group)
                group, size = [], 0
        return out + self._decode_part(group)


def _pieces(text: str) -> Iterator[str]:
    """Cut a very long text where a word ends anyway."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, min(start + CHUNK, len(text)))
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _parts(words: list[bytes], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Cut a list of words so that each part has about ``most`` bytes."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    ``ranks`` maps tokens to ids, by default those of ``read_ranks()``.  NULL and
    empty texts have no tokens; repeated rows are encoded each; other columns
    are ignored.
    """
    ranks = ranks or read_ranks()
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for batch in slices(batches):
            ids = codec.encode([text.as_py().decode() for text in batch.column("text")])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"],
            )

    return id_and_text(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: the rows of ``encode_documents`` with the bytes that their ids stand for."""
    ranks = ranks or read_ranks()
    shared = encoded.sparkSession.sparkContext.broadcast((ranks, merge_table({})))  # decoding needs no merges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for batch in slices(batches):
            decoded = codec.decode([x.as_py() for x in batch.column("ids")])
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, decoded binary"
    )
