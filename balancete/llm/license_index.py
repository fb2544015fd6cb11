"""Find licence notices by a positional index of their rare words.

Document frequencies of all licence words come from the whole corpus.  The index
holds the rarest words of each template, two more than may be missing from a
match, so every match has two of them in place.  Each posting votes for the place
where its template would start in the text.  Places with two votes are compared
word by word, and a licence counts only if its key phrases stand there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.batches import slices, texts
from balancete.llm.columns import id_and_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MATCH = 0.8  # share of a template's words that must stand in place
# Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
# Notices of common licences as (label, text, key phrases), in plain lower-case words.
TEMPLATES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", ["hereby granted free of charge", "without restriction"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", ["redistribution and use", "conditions are met"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", ["gnu general public license"]),
    ("gpl", "licensed under the gnu general public license", ["gnu general public license"]),
    ("gpl", "under the terms of the gnu general public license", ["gnu general public license"]),
    ("gpl", "licensed under the gnu gpl", ["gnu gpl"]),
    ("gpl", "licensed under the gpl", ["under the gpl"]),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
             "general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["gnu lesser general public license"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("lgpl", "licensed under the gnu lgpl", ["gnu lgpl"]),
    ("lgpl", "licensed under the lgpl", ["under the lgpl"]),
    ("agpl", "licensed under the gnu affero general public license", ["gnu affero general public license"]),
    ("agpl", "under the terms of the gnu affero general public license", ["gnu affero general public license"]),
    ("agpl", "licensed under the gnu agpl", ["gnu agpl"]),
    ("agpl", "licensed under the agpl", ["under the agpl"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", ["with or without fee is hereby granted"]),
]


def _phrase_places(words: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    at = -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return
        if words[at : at + len(phrase)] == phrase:
            yield at


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return next(_phrase_places(words, phrase), None) is not None


@dataclass
class LicenseIndex:
    """Templates, and the places of their rarest words."""

    templates: list[tuple[str, list[bytes], list[list[bytes]]]]
    postings: dict[bytes, list[tuple[int, int]]]

    def find(self, words: list[bytes]) -> dict[str, float]:
        """The best match of every licence in a text, as the share of its words in place."""
        votes: Counter = Counter()
        if not self.postings.keys().isdisjoint(words):
            for place, word in enumerate(words):
                if word in self.postings:
                    votes.update((template, place - at) for template, at in self.postings[word])
        found: dict[str, float] = {}
        for (template, start), count in votes.items():
            label, text, keys = self.templates[template]
            if count < min(2, len(text)):
                continue
            here = words[max(0, start) : start + len(text)]
            share = sum(a == b for a, b in zip(here, text[max(0, -start) :])) / len(text)
            if share >= MATCH and share > found.get(label, 0) and all(_holds(here, key) for key in keys):
                found[label] = share
        return found


def build_index(docs: DataFrame, templates: list[tuple[str, str, list[str]]] = TEMPLATES) -> LicenseIndex:
    """Index the templates, with the rarity of their words counted over all of ``docs(text)``."""
    split = [(label, text.encode().split(), [key.encode().split() for key in keys]) for label, text, keys in templates]
    vocabulary = frozenset(word for _, text, _ in split for word in text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in slices(batches):
            for text in texts(batch):
                seen.update(vocabulary.intersection(WORD.findall(text)))
        yield pa.record_batch([pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())], names=["word", "n"])

    rows = id_and_text(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(row.word): row.n for row in rows}
    postings = defaultdict(list)
    for number, (_, text, _) in enumerate(split):
        missing = sum(k / len(text) >= MATCH for k in range(len(text)))  # words that a match may lack
        for at in sorted(range(len(text)), key=lambda at: counts.get(text[at], 0))[: missing + 2]:
            postings[text[at]].append((number, at))
    return LicenseIndex(split, dict(postings))


def scan_licenses(docs: DataFrame, index: LicenseIndex, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licences named in every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_phrases, first_word, last_word, phrase_labels,
    labels, score``: how often the ``phrases`` stand in the text, the first and
    last word where one starts (NULL without any), their labels, all labels with
    those of the index, and the best match found (1 for a phrase).  Words are
    letters and digits in lower case.  NULL texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    split = {label: phrase.encode().split() for label, phrase in phrases.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text in texts(batch):
                words = WORD.findall(text)
                places = {label: list(_phrase_places(words, phrase)) for label, phrase in split.items()}
                starts = [place for found in places.values() for place in found]
                named = {label for label, found in places.items() if found}
                matches = shared.value.find(words)
                out.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(named),
                            sorted(named | matches.keys()), 1.0 if named else max(matches.values(), default=0.0)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", *names])

    names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    return id_and_text(docs).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_phrases long, first_word long, "
             "last_word long, phrase_labels array<string>, labels array<string>, score double",
    )
