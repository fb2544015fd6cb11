"""Vectorised 64-bit hashes of words, word shingles and sets (numpy, modulo 2**64).

A word's hash is a polynomial over a random value per byte, so the hashes of
all words of a text come from one cumulative sum instead of a loop.  Equal
words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 15  # bytes hashed at once
_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > PIECE + 64:  # one word longer than a piece; rare, so not kept
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _POWERS:
        _POWERS.update(up=_powers(_BASE, PIECE + 64), down=_powers(_INVERSE, PIECE + 64))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([True], _SPACE[codes], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _power_tables(len(codes))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[codes] * up[: len(codes)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _long_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    parts, places, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        hashes, starts = _hash_piece(text[start:end])
        parts.append(hashes)
        places.append(starts + start)
        start = end
    return np.concatenate(parts), np.concatenate(places)


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) >= PIECE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def placed_words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of all texts, group after group of texts.

    Every group comes as one array of word hashes, the byte of its text where
    each word starts, and the first word of each text, with the end last.  Texts
    longer than ``PIECE`` are groups of their own, hashed in pieces that are cut
    at white space.
    """
    for group in _groups(texts):
        if len(group) == 1:
            hashes, starts = _long_text(group[0])
            yield hashes, starts, np.array([0, len(hashes)])
        else:
            hashes, starts = _hash_piece(b" ".join(group))
            begin = np.cumsum([0, *(len(text) + 1 for text in group)])
            first = np.searchsorted(starts, begin)
            yield hashes, starts - np.repeat(begin[:-1], np.diff(first)), first


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    size = 1
    while 2 * size <= width:
        hashes = mix(hashes[:-size] * _ODD + hashes[size:])
        size *= 2
    rest = width - size
    return mix(hashes[:-rest] * _ODD + hashes[rest:]) if rest else hashes


def least_places(marks: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of every ``width`` neighbouring marks, the first one if several are equal."""
    at, size = np.arange(len(marks)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(marks[right] < marks[left], right, left)
        size += step
    return at


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values if len(values) < 2 else values[np.concatenate(([True], values[1:] != values[:-1]))]


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for place in range(width):
        total += hashes[place : place + len(total)] * _PLACE[place]
    return mix(total)


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words is one run; a text without words gives an empty set.
    """
    for hashes, _, starts in placed_words(texts):
        runs = _runs(hashes, width)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start >= width:
                yield _distinct(runs[start : end - width + 1].copy())
            else:
                yield _runs(hashes[start:end], end - start) if end > start else np.empty(0, np.uint64)
