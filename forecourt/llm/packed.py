"""Shuffling many small records as a few packed rows.

A task that makes millions of small records sorts them by bucket and sends each
bucket's share as one row of binary columns, so Spark moves blocks, not records.
Buckets are as many as the session's shuffle partitions, so that a bucket stays as
small as any other shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def packed_schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def pack(keys: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that has records; ``keys`` are well-mixed 64-bit hashes."""
    if len(keys) == 0:
        return
    bucket = ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(count + 1, dtype=np.uint64))
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    arrays = [pa.array(full.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([planes(values[bounds[b] : bounds[b + 1]]) for b in full], pa.binary()))
    yield pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the high bytes of small numbers
    are then runs of zeros, which the shuffle's compression removes."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(table: pa.Table | pa.RecordBatch, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The records of all rows of ``table``, column by column."""
    found = {}
    for name, kind in kinds.items():
        width = np.dtype(kind).itemsize
        parts = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in table.column(name).to_pylist()]
        found[name] = np.ascontiguousarray(np.concatenate(parts)).view(kind)[:, 0] if parts else np.zeros(0, kind)
    return found
