"""Phrase collocations against a plain count of every phrase, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from balancete.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, phrase int, n int, score int"


def expected(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inner = {
            phrase[k : k + size] for phrase, a in found.items() for size in range(2, len(phrase)) for k in range(len(phrase) - size + 1)
            if a >= found[phrase[k : k + size]]
        }
        scored = []
        for phrase, a in found.items():
            if phrase not in inner:
                score, k = min((1000 * a * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["São", "paulo", "é", "New", "york", "city", "hall", "of", "the", "a", "x y", "NULL"]
    rows = [
        (i, "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\r\n", ",,"]) for _ in range(draw.randint(0, 60))), draw.choice(["en", "pt", None, "und"]))
        for i in range(300)
    ]
    rows += [(None, None, "en"), (1, "", None), (1, " \n", "fr"), (7, "word " * 3000, "en"), (8, "one;two" * 50, "")]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], SCHEMA)
    for longest, least, top in ((5, 4, 2000), (3, 20, 7)):
        got = find_collocations(docs, longest, least, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == expected(rows, longest, least, top)
    assert find_collocations(docs.limit(0)).count() == 0
