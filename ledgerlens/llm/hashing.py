"""Hashes of the pieces of a text, computed for millions of pieces at once."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.workers import worker_state

PLACES = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each piece of ``data`` (bytes) between one start and the next.

    Every byte value has a random number for each of 64 places in a piece, and
    a piece's hash is their sum, so it depends on the piece alone.  Past 64
    bytes the places repeat.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    table = worker_state("byte place numbers", lambda: mixed(np.arange(1, PLACES * 256 + 1, dtype=np.uint64) * step))
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
    return np.add.reduceat(table[(place & PLACES - 1) << 8 | data], starts)
