"""Vectorised 64-bit hashes of words and shingles, the same on every executor.

A run of symbols is hashed as a polynomial.  With running sums over a whole buffer
the hash of any stretch is one subtraction and one multiplication.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def stretch_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``symbols[start:end]`` for every pair; symbols are well-spread 64-bit numbers."""
    up, down = _powers(1 << max(16, int(len(symbols)).bit_length()))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def chunks(texts, most_chars: int = 500_000):
    """Index ranges of consecutive texts that together hold about ``most_chars`` at most."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all blank-separated words, A-Z lower-cased, and where each text's words begin
    (one more entry than texts)."""
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    blank = _BLANKS[data]
    turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    begins = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]) + 1
    return stretch_hashes(_BYTES[data], starts, ends), np.searchsorted(starts, begins)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """MinHash signatures: per stretch of ``hashes`` and seed the smallest seeded 32-bit hash.
    Stretches are ascending, apart and not empty."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.append(low, np.uint32(0))
    cuts = np.column_stack([starts, ends]).ravel()
    return np.stack([np.minimum.reduceat(low * s, cuts)[::2] for s in seeds], axis=1)


def seeds(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 31, 1 << 32, n, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
