"""Vectorised word hashing for Python tasks.

Texts are cut into words at given separator bytes, A-Z count as a-z, and each
word becomes one 64-bit hash. Separators are ASCII, so UTF-8 text needs no
decoding. Memory is bounded by ``SLICE`` whatever the length of a text.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_RANDOM = np.random.default_rng(20240131)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_VALUE = _RANDOM.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_slices(texts, size: int = SLICE):
    """Runs ``(first, last)`` of neighbouring texts of about ``size`` characters in all."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts, separators: bytes = WHITE_SPACE, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more entry than texts).

    For each length in ``stems``, every word is followed by the hash of its
    first so many bytes; a shorter word is its own stem.
    """
    coded = [(t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(c) + 1 for c in coded])
    data = np.frombuffer(b" ".join(coded) + b" ", dtype=np.uint8)
    is_word = np.ones(256, dtype=bool)
    is_word[np.frombuffer(separators, dtype=np.uint8)] = False
    is_word[32] = False
    found, places, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + SLICE)
        while stop < len(data) and is_word[data[stop - 1]]:
            gap = np.flatnonzero(~is_word[data[stop:stop + SLICE]])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(len(data), stop + SLICE)
        part = data[at:stop]
        inside = is_word[part]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
        if len(starts):
            letters = part[inside]
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            value = _BYTE_VALUE[letters] * _PLACE_VALUE[place & 1023]
            hashes = np.add.reduceat(value, first) + lengths.astype(np.uint64)
            if stems:
                total = np.concatenate([[np.uint64(0)], np.cumsum(value)])
                short = [np.minimum(lengths, n) for n in stems]
                hashes = np.stack([hashes, *(total[first + n] - total[first] + n.astype(np.uint64) for n in short)], 1).ravel()
            found.append(mix(hashes))
            places.append(starts + at)
        at = stop
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(coded) + 1, dtype=np.int64)
    bounds = np.searchsorted(np.concatenate(places), ends)
    return np.concatenate(found), np.concatenate([[0], bounds]).astype(np.int64) * (1 + len(stems))
