"""Character n-grams of whole texts as 64-bit codes."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str) -> np.ndarray:
    """Lowered code points, every white-space run as one space, with a space at either end."""
    return np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)


def codes(chars: np.ndarray, size: int) -> np.ndarray:
    """A code for the n-gram that starts at each place; equal n-grams have equal codes."""
    n = len(chars) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out *= BASE
        out += chars[i:i + n]
        out ^= out >> np.uint64(29)
    return out
