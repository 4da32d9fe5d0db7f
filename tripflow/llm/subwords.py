"""Hashed word and character n-gram features of whole texts."""

from __future__ import annotations

import numpy as np

from tripflow.llm.text_blocks import TextBlock


def character_ngrams(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` characters inside a document, and the document of each."""
    at = block.characters()
    if len(at) <= n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(at, block.starts)))
    inside = owner[:len(at) - n] == owner[n - 1:]
    return block.hashes(at[:-n][inside], at[n:][inside]), owner[:len(at) - n][inside]


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Place of each hash in a table of ``2**bits`` features."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
