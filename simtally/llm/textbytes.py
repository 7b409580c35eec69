"""Texts as byte arrays inside tasks: words, rolling hashes and window minima in numpy.

A batch of documents is joined into one buffer, a line feed after each, and
worked on in slices that fit the processor's cache, so memory does not depend on how
many documents a partition holds.  All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 17

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[32, *range(9, 14)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
# A random 64-bit value for every byte, the same in every process.
BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i < n."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Hasher:
    """Hashes of any stretch of a buffer in constant time; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` bytes, by start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_spans(data: np.ndarray, breaks: np.ndarray = IS_BREAK) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a buffer: the runs of bytes that ``breaks`` doesn't flag."""
    solid = np.concatenate(([False], ~breaks[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word of a buffer; equal words have equal ones.

    Every byte counts with a value drawn for it and its place in the word.  So
    no pattern makes long words meet, as some do where places count by powers.
    """
    length = ends - starts
    last = np.cumsum(length)
    first = last - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    byte = data[place + np.repeat(starts, length)]
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(mix(BYTE_VALUES[byte] + place.astype(np.uint64) * np.uint64(BASE)), out=sums[1:])
    return mix(sums[last] - sums[first])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least value in each window of ``width``, the leftmost of equals.

    Windows are compared on the upper bits of the values, which leaves room
    for the place in the lower ones.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    rows = -(-len(values) // width)
    keys = np.full(rows * width, np.uint64((1 << 64) - 1))
    keys[: len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    blocks = keys.reshape(rows, width)
    # A window is the end of one block and the start of the next.
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n]) & low).astype(np.int64)


class Slice:
    """Some documents of a batch as one buffer: ``data`` with each one's ``starts`` and ``ends``."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        self.rows = rows
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def owner(self, places: np.ndarray) -> np.ndarray:
        """Which document each place of the buffer lies in."""
        return np.searchsorted(self.starts, places, "right") - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut batches with a ``text`` column into slices; a longer document is one by itself.  Null counts as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > limit:
                yield Slice(batch.slice(start, i - start), texts[start:i])
                start, size = i, 0
            size += len(text) + 1
        if texts:
            yield Slice(batch.slice(start), texts[start:])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The other columns of rows that agree in the first, which batches sorted by it may part."""
    held, key = [], None
    for batch in batches:
        for name, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if name != key and held:
                yield held
                held = []
            key = name
            held.append(row)
    if held:
        yield held


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``work`` over the Arrow batches of each partition; it yields columns by name.

    The code travels with the tasks, so executors need not have this package
    installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for f in arrow for c in [columns[f.name]]]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, work: Callable[[Iterator[Slice]], Iterator[dict]], schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """The same over slices of the batches; ``df`` needs a ``text`` column."""
    return map_batches(df, lambda batches: work(slices(batches, limit)), schema)
