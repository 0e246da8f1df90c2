"""Columns of whole numbers as small binary values."""

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed: differences, with bytes of the same weight together."""
    deltas = np.concatenate([np.diff(np.asarray(c, np.int64), prepend=0) for c in columns])
    return zstandard.ZstdCompressor(level=3).compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that ``pack`` was given, one in each row."""
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.cumsum(np.ascontiguousarray(flat.reshape(8, -1).T).view(np.int64).reshape(columns, -1), axis=1)
