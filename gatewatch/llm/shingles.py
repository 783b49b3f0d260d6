"""Word shingles of a text as 64-bit numbers, computed by numpy over its bytes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = _RANDOM.integers(1, 2**62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 1 << 19


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different numbers, sorted; for the few hundred of a text much faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _chunk_words(data: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(_SPACE.take(data))
    starts, ends = np.append(0, edges + 1), np.append(edges, len(data))
    filled = ends > starts
    starts, ends = starts[filled], ends[filled]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # A byte counts by its place in the word.  Sums run over the whole text, where places
    # count from its start; a word's share is the difference, moved back to the word's start.
    terms = _BYTE.take(data)
    terms *= _powers(_BASE, len(data))
    sums = np.append(np.uint64(0), np.cumsum(terms, out=terms))
    del terms  # as long as the text, eight bytes each
    words = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return mixed(words + (ends - starts).astype(np.uint64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def word_numbers(text: str) -> np.ndarray:
    """One number per word; words are separated by spaces, tabs and line ends."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words, start = [], 0
    while start < len(data):  # in chunks that end between words, so that memory stays small
        end = min(start + CHUNK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        words.append(_chunk_words(data[start:end]))
        start = end
    return np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words (64 at most), sorted; a shorter text is one run, a text without words none."""
    words = word_numbers(text)
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, min(width, len(words)), dtype=np.uint64)
    for i, factor in enumerate(_PLACE[:min(width, len(words))]):
        total += words[i:i + runs] * factor
    return distinct(mixed(total))
