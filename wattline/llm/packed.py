"""Sorted 64-bit numbers as bytes that compress well, for hashes and codes that travel in bulk."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)


def pack(numbers: np.ndarray) -> bytes:
    """The numbers' differences: first the lowest byte of each, then the next. In ascending numbers the last are mostly 0."""
    steps = np.diff(numbers.view(np.uint64), prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(rows: Iterable[bytes]) -> np.ndarray:
    """The numbers of several packed rows one after another, as signed 64-bit numbers."""
    found = [np.cumsum(np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()) for row in rows]
    return np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
