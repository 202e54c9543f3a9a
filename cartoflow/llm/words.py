"""Word fingerprints of Arrow text batches, computed with numpy.

A word is a run of bytes other than space and 0x09-0x0D; A-Z are lower-cased
first. Every word gets a 64-bit fingerprint that depends on its bytes alone,
so tasks agree on it without a shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; numpy needs about 40 bytes for each of them.
BLOCK_BYTES = 2_000_000
#: Bytes fingerprinted at once, few enough for the processor's cache.
PIECE_BYTES = 1 << 15

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U64 = np.uint64


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a bijection)."""
    x = x.astype(_U64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> _U64(shift)
        x *= _U64(factor)
    return x ^ (x >> _U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    def row(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=_U64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    return np.multiply.outer(row(pow(base, 4096, 1 << 64), n // 4096 + 1), row(base, 4096)).reshape(-1)[:n]


_BYTE_CODES = mix64(np.arange(1, 257, dtype=_U64))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has words ``first[i]:first[i + 1]``."""

    first: np.ndarray
    codes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes.

    A longer text is a run of its own; no text is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_codes(texts: pa.Array) -> Words:
    """Fingerprint every word of every text."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return Words(np.zeros(len(offsets), np.int64), np.empty(0, _U64))
    inside = (raw != 32) & (raw - np.uint8(9) > 4)  # numbers below 9 wrap around
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(raw)]
    starts[cut] = inside[cut]  # words do not run over from one text to the next
    starts = np.flatnonzero(starts)
    codes = np.empty(len(starts), dtype=_U64)
    cuts = np.flatnonzero(np.diff(starts // PIECE_BYTES, prepend=-1, append=-1))
    bounds = np.append(starts, len(raw))
    longest = int(np.diff(bounds[cuts]).max(initial=0))
    up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
    total = np.zeros(longest + 1, dtype=_U64)
    for a, b in zip(cuts[:-1], cuts[1:]):  # a piece is whole words and the spaces after them
        at = bounds[a:b + 1] - bounds[a]
        piece = _BYTE_CODES.take(raw[bounds[a]:bounds[b]], mode="wrap")  # the fastest mode; bytes are all in range
        piece *= up[:len(piece)]
        np.cumsum(piece, out=total[1:len(piece) + 1])
        codes[a:b] = np.diff(total[at]) * down[at[:-1]]
    return Words(np.searchsorted(starts, offsets), mix64(codes))


def joined_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint for each run of ``n`` neighbouring words."""
    if len(codes) < n:
        return np.empty(0, _U64)
    out = np.zeros(len(codes) - n + 1, dtype=_U64)
    for i in range(n):
        out *= _U64(_BASE)
        out += codes[i:len(codes) - n + 1 + i]
    return mix64(out)
