"""Words of UTF-8 texts as bytes, and numbers for them that are the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MIX = np.uint64(0x9E3779B97F4A7C15)


def raw(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, null as None."""
    return column.cast(pa.large_binary()).to_pylist()


def words(text: bytes | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space (tab to carriage return, space)."""
    if not text:
        return []
    return (text.translate(LOWER) if lower else text).split()


def numbers(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, in order; shorter texts are one run."""
    n = len(hashes)
    size = min(size, n)
    if not n:
        return hashes
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = scramble(out * MIX + hashes[k : n - size + 1 + k] + np.uint64(k))
    return out


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def batches_of(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
