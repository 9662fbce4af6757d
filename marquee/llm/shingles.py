"""Word shingle sets as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_CACHED_WORDS = 500_000
# Odd factors that make a shingle's hash depend on the order of its words.
_FACTORS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(SHINGLE_WORDS)], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a UTF-8 text, with A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64).view(np.int64)
    mixed = sum(hashes[i:len(hashes) - SHINGLE_WORDS + 1 + i] * f for i, f in enumerate(_FACTORS))
    mixed ^= mixed >> np.uint64(32)
    return np.unique((mixed * _FACTORS[0]).view(np.int64))
