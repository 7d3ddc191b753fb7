"""Word and shingle hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z. Hashes
are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def slices(sizes: Iterable[int], most_bytes: int, most_rows: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of bounded bytes and count; a larger row stands alone."""
    first = total = 0
    at = -1
    for at, size in enumerate(sizes):
        if at > first and (total + size > most_bytes or at - first >= most_rows):
            yield first, at
            first, total = at, 0
        total += size
    if at >= first:
        yield first, at + 1


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has (null: none)."""
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    ends_of_text = np.cumsum([len(t or b"") + 1 for t in texts])
    inside = np.concatenate(([False], IS_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE[data] * powers[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.diff(np.searchsorted(starts, ends_of_text), prepend=0)


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingles of each text: (text index, hash), sorted by both.

    A text with fewer words is one shingle of all its words; a text without words has none.
    Texts are taken a few at a time, so that the arrays stay in the processor's cache.
    """
    found = [(i, *_some_sets(texts[i:j], words)) for i, j in slices((len(t or b"") for t in texts), 1 << 18)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([i + owner for i, owner, _ in found]), np.concatenate([x for _, _, x in found])


def _some_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = word_hashes(texts)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    owner = np.repeat(np.arange(len(texts)), counts)
    left = (first + counts)[owner] - np.arange(len(hashes))  # words from here to the text's end
    shingle = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[: max(0, len(hashes) - k)] = hashes[k:]
        shingle += np.where(left > k, ahead * factor, np.uint64(0))
    whole = (left >= words) | (np.arange(len(hashes)) == first[owner])
    shingle = mix(shingle[whole] + np.minimum(left[whole], words).astype(np.uint64)) >> np.uint64(16)
    both = np.unique((owner[whole].astype(np.uint64) << np.uint64(48)) | shingle)
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)
