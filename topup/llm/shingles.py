"""Texts as sets of hashed word n-grams."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one run; one without words has none.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * MIX + hashes[k:len(words) - size + 1 + k])
    total.sort()  # np.unique takes three times as long for sets of this size
    return total[np.append(True, total[1:] != total[:-1])]


def set_digest(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes, whatever their order."""
    return int(mixed(np.array([mixed(hashes).sum(dtype=np.uint64)]) + MIX).view(np.int64)[0])
