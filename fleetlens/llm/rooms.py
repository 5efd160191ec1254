"""Compare the rows that meet in a room, many small rooms at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Up to this many rows, a room's pairs are compared together with those of its neighbours.
SMALL = 64


def in_rooms(df: DataFrame, keys: list[str], run: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``run`` to whole groups of rows with equal ``keys``, and to where each group starts.

    A task holds an Arrow batch and one unfinished group at a time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches, keys):
            yield run(table, _starts(table, keys))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(each, schema)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = [table.column(k).to_numpy() for k in keys]
    changed = np.ones(table.num_rows, bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(changed)


def _whole(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        one = pa.Table.from_batches([batch])
        starts = _starts(one, keys)
        first = tuple(batch.column(k)[0].as_py() for k in keys)
        cut = int(starts[-1]) if len(starts) > 1 or first != last else 0
        if cut or first != last:
            done = waiting + ([batch.slice(0, cut)] if cut else [])
            if done:
                yield pa.Table.from_batches(done)
            waiting = []
        waiting.append(batch.slice(cut))
        last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
    if waiting:
        yield pa.Table.from_batches(waiting)


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long arrays or bytes as rows of a matrix."""
    values = table.column(column).combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    if pa.types.is_binary(values.type):
        return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(values), -1)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def small_pairs(starts: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows that share a small room, a part at a time."""
    sizes = np.diff(np.append(starts, rows))
    size = np.repeat(sizes, sizes)
    left = np.repeat(np.append(starts[1:], rows), sizes) - np.arange(rows)
    for apart in range(1, int(min(SMALL, sizes.max(initial=0)))):
        a = np.flatnonzero((size <= SMALL) & (left > apart))
        yield a, a + apart


def large_rooms(starts: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    """Where the other rooms start and end."""
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), rows], strict=True):
        if b - a > SMALL:
            yield a, b


def least_linked(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the first row that pairs ``a, b`` connect it with."""
    first = np.arange(rows)
    while True:
        before = first.copy()
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        first = first[first]
        if np.array_equal(before, first):
            return first


def links(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each id with the first that pairs of positions connect it with."""
    a, b = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, int)]) for k in (0, 1))
    first = least_linked(len(ids), a, b)
    found = np.flatnonzero(first != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[found]), pa.array(ids[first[found]])], names=["a", "b"])


def spread(rest: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect whatever is linked; a row is compared only with those not reached yet."""
    a, b = [], []
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        todo = [first]
        while todo and len(rest):
            near = linked(todo.pop(), rest)
            reached, rest = rest[near], rest[~near]
            todo += reached.tolist()
            a.append(np.full(len(reached), first))
            b.append(reached)
    return tuple(np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
