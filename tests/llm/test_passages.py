"""Removal of repeated passages against a plain count of every window, on small texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from balancete.llm import substring_dedup


def expected(texts: list[str | None], width: int) -> list[str]:
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(words[k : k + width]) for words in split for k in range(len(words) - width + 1))
    left = []
    for words in split:
        gone = {k + j for k in range(len(words) - width + 1) if seen[tuple(words[k : k + width])] > 1 for j in range(width)}
        left.append(b" ".join(word for k, word in enumerate(words) if k not in gone).decode())
    return left


@pytest.mark.parametrize("max_cells, held", [(1 << 31, 1 << 21), (1 << 20, 500), (1, 50)])
def test_exactly_the_repeated_windows_go(spark, monkeypatch, max_cells, held):
    monkeypatch.setattr(substring_dedup, "HELD", held)
    draw = random.Random(11)
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyzé") + str(draw.randint(0, 999))
    passages = [[word() for _ in range(draw.randint(5, 40))] for _ in range(30)]
    texts = [" \n".join(w for _ in range(4) for w in [*(word() for _ in range(draw.randint(0, 9))), *draw.choice(passages)]) for _ in range(150)]
    texts += [None, "", " \t", "word " * 400, "a b " * 100, texts[0], texts[0], "x" * 40000, " ".join(passages[0]) * 30]
    rows = [(None if k % 50 == 9 else k // 2, text, "own", k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, places int")
    got = substring_dedup.remove_repeated_windows(docs, width=12, max_cells=max_cells)
    assert got.columns == ["doc_id", "text", "places", "n_words", "n_removed"]
    left = expected(texts, 12)
    for row in got.collect():
        assert row.doc_id == rows[row.places][0] and (row.text or "") == left[row.places]
        assert row.n_words == len((texts[row.places] or "").split()) and row.n_removed == row.n_words - len((row.text or "").split())
    assert got.count() == len(texts) and substring_dedup.remove_repeated_windows(docs.limit(0)).count() == 0
