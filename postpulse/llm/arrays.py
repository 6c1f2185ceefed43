"""Whole texts of an Arrow batch as flat numpy arrays, so that per-character and
per-word work runs vectorised inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters and digits keep a code, A-Z in lower case; every other ASCII byte is 0.
# Bytes of non-ASCII characters count as letters.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 0 for b in range(256)],
    dtype=np.uint8,
)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def flat_texts(column: pa.Array, pad: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each with ``pad`` before it, and the ``n + 1`` offsets.

    A null text is an empty one.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    padded = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(pad, pa.large_string()))
    if isinstance(padded, pa.ChunkedArray):
        padded = padded.combine_chunks()
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset : padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """The column in runs of whole texts of about ``max_bytes`` each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 1)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values[start:end]`` for each pair; 0 for an empty range."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[ends] - total[np.minimum(starts, ends)]


class WordHasher:
    """64-bit hashes of the words (runs of letters and digits, A-Z lower-cased) of texts."""

    def __init__(self):
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _reach(self, n: int) -> None:
        if len(self._powers) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("_powers", _BASE), ("_inverses", inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words' hashes, the ``n + 1`` word offsets of the texts, and each word's end in bytes."""
        data, offsets = flat_texts(column, " ")
        codes = WORD_BYTES[data]
        self._reach(len(codes) + 1)
        inside = np.concatenate(([False], codes > 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * self._powers[: len(codes)], dtype=np.uint64)))
        hashes = (sums[ends] - sums[starts]) * self._inverses[starts]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(starts, offsets), ends
