"""Hashes of word shingles, the unit in which texts are compared."""

from __future__ import annotations

import numpy as np
import pandas as pd

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    return values * STEP


def word_hashes(words: list) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order.

    Fewer words give one hash of the whole sequence, no words none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.zeros(runs, np.uint64)
    for offset in range(size):
        total = total * STEP + words[offset:offset + runs]
    return mixed(total + np.uint64(size))
