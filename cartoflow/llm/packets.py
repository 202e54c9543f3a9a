"""Send many (fingerprint, text) pairs through a shuffle as few compressed rows.

Fingerprints are dealt to buckets by range. A map task sends each bucket one
packet at a time: its fingerprints, sorted, with the text that each comes
from. A pair then takes 6 to 8 bytes instead of the 30 of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def squeeze(values: np.ndarray) -> bytes:
    """Compress numbers; bytes of equal place lie together, which helps sorted ones."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def expand(data: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, dtype)
    raw = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).reshape(-1).view(dtype)


def bucket_count(spark: SparkSession) -> int:
    """Buckets in proportion to the session's shuffle partitions, so that they even out."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The run of each bucket in sorted fingerprints; empty ones are left out."""
    bounds = [(1 << 64) * b // buckets for b in range(1, buckets)]
    cuts = np.concatenate([[0], np.searchsorted(codes, np.array(bounds, dtype=np.uint64)), [len(codes)]])
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), slice(int(cuts[b]), int(cuts[b + 1]))
