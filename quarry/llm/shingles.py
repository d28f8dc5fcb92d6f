"""Word shingles and minwise hashes of texts, as numpy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD_KEY = "0123456789123456"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    held = np.empty(len(words), dtype=object)
    held[:] = words
    return pd.util.hash_array(held, hash_key=WORD_KEY, categorize=False)


def text_words(text: str | None) -> list[bytes]:
    """Runs of characters other than blanks, tabs and line ends, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(LOWER).split() if text else []


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` words, in text order; a shorter text is one
    shingle, an empty one has none."""
    width = min(width, len(words))
    if width == 0:
        return words
    count = len(words) - width + 1
    joined = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count])
    return joined


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_hashes(text_words(text)), width))


class MinHash:
    """``count`` independent minwise hashes of a shingle set."""

    def __init__(self, count: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def per_block(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """The least value under each function (rows) in each run of ``size`` hashes."""
        return np.minimum.reduceat(self.factors[:, None] * hashes[None, :], np.arange(0, len(hashes), size), axis=1)

    def tokens(self, least: np.ndarray) -> np.ndarray:
        """Least values as evenly spread tokens: their own top bits are nearly always 0."""
        return mix(least)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """A token per function for the member with the least value; ``hashes`` must not be empty."""
        parts = [self.per_block(hashes[i : i + 4096], 4096) for i in range(0, len(hashes), 4096)]
        return self.tokens(np.min(parts, axis=0)[:, 0])


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[pa.Table]:
    """The groups of a stream of batches sorted by its first ``keys`` integer
    columns. One group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], axis=1)
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *starts.tolist(), batch.num_rows]
        for first, end in zip(bounds, bounds[1:]):
            key = tuple(values[first])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held)
