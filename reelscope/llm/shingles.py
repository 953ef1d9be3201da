"""Words and word n-grams of a text as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = 0x9E3779B97F4A7C15
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of each word (bytes), computed once while the word stays in the cache."""

    limit = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= np.uint64(MULTIPLIER)
        total += hashes[k:k + n]
    return mixed(total)


def shingle_set(text: bytes | None, width: int, cache: WordHashes) -> np.ndarray:
    """Distinct word n-grams of ``text``, sorted by hash. A-Z are lower-cased and
    words end at ASCII white space. A text of fewer words than ``width`` has its
    whole sequence as its one n-gram; a text without words has none."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    found = windows(hashes, min(width, len(words)))
    if len(words) < width:
        return found ^ np.uint64(len(words))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), ends
