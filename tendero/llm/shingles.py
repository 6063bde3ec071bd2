"""Sets of five-word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles.

    A to Z count as lower case; words end at blanks, tabs and line ends. A text
    of one to four words has its whole sequence as its only shingle; a null or
    blank text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for offset in range(width):
        shingles = shingles * _STEP + hashes[offset : offset + count]
    return np.unique(shingles)
