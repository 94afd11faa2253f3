"""Exact counts of very many hashes, kept in arrays rather than rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hashes are dealt over tasks by so many of their first bits.
BLOCK_BITS = 10
#: Hashes a task gathers before it adds up those that are equal.
GATHERED = 4_000_000


def _packed(values: np.ndarray) -> bytes:
    """Bytes of the values, first all lowest ones, and so on: small values
    leave long runs of zeros, which the shuffle compresses."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _added(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, n = np.concatenate(hashes), np.concatenate(counts)
    if not len(every):
        return every, n
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[first], np.add.reduceat(n[order], first)


def frequent_hashes(
    df: DataFrame,
    hashes: Callable[[pa.RecordBatch], np.ndarray],
    least: int,
    result: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Count the unsigned 64-bit ``hashes`` of all Arrow batches of ``df``.

    Equal hashes are added up in each batch and then, by blocks of hashes, in
    the tasks that ``result`` runs in: it turns those with ``least``
    occurrences or more, and their counts, into columns of ``schema``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(hashes(batch), return_counts=True)
            blocks, starts = np.unique(found >> np.uint64(64 - BLOCK_BITS), return_index=True)
            parts = list(zip(starts, [*starts[1:], len(found)], strict=True)) if len(found) else []
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks.astype(np.int32)),
                "hashes": pa.array([_packed(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                "counts": pa.array([_packed(n[a:b].astype(np.uint32)) for a, b in parts], pa.binary()),
            })

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, gathered = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            for own, times in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found.append(np.cumsum(_unpacked(own, np.uint64), dtype=np.uint64))
                n.append(_unpacked(times, np.uint32).astype(np.int64))
                gathered += len(n[-1])
                if gathered > GATHERED:
                    one, sums = _added(found, n)
                    found, n, gathered = [one], [sums], 0
        every, sums = _added(found, n)
        often = sums >= least
        yield pa.RecordBatch.from_pydict(result(every[often], sums[often]))

    return df.mapInArrow(count, "block int, hashes binary, counts binary").repartition("block").mapInArrow(total, schema)
