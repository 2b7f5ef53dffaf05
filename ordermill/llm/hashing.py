"""Hashes of words and of word shingles, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Characters of text whose words are hashed at once.
TEXT_AT_ONCE = 500_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def joined_bytes(texts: list[str], lower: bool = False, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a space after each, and where each text starts, with the end last.
    ``lower`` takes A-Z as a-z; ``letters`` takes ASCII characters that are no letters as spaces."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]) or b" ", dtype=np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    if letters:
        data = np.where((data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122), data, 32).astype(np.uint8)
    return data, np.cumsum([0] + [len(r) + 1 for r in raw])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of joined bytes, where it starts, and the bounds of each text's words.

    A word's hash is a polynomial in its bytes, taken from running sums over the whole batch."""
    white = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    turns = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = turns[::2], turns[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, np.searchsorted(starts, offsets)


def word_hashes(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, split at ASCII white space, and the bounds of each text's words."""
    hashes, _, bounds = hashed_words(*joined_bytes(texts, lower))
    return hashes, bounds


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their text's index. A shorter text with a word
    has one shingle of all its words; one without a word has none."""
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    text_of = np.repeat(np.arange(len(texts)), counts)
    last = bounds[1:][text_of]
    run = np.zeros(len(hashes), dtype=np.uint64)
    at = np.arange(len(hashes))
    for k in range(size):
        run = mixed(run + np.where(at + k < last, padded[k : k + len(hashes)], np.uint64(0)) + np.uint64(k + 1))
    whole = (at + size <= last) | (at == bounds[:-1][text_of])
    return run[whole], text_of[whole]
