"""Running numpy code over a text column, in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handed to one call of a text function.  A longer text is one call by itself.
SLICE_BYTES = 1 << 19


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps Python workers for later tasks. What allocators hold on to after a task adds up over all
    workers of an executor, and over all stages of a pipeline.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``column`` holds about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def raw_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values in a row, and the offsets between values; null counts as empty."""
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data``, ``sizes`` bytes each, as one binary column."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def other_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that no name in ``names`` would clash with."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_texts(df: DataFrame, columns: T.StructType, make: Callable[[], Callable], text: str = "text") -> DataFrame:
    """``df`` with ``columns`` computed from its text column; columns of the same names are replaced.

    ``make`` runs once per task and returns a function from an Arrow array of
    texts to one array or list for each new column.
    """
    kept = other_columns(df, columns.names)
    schema = T.StructType([*(df.schema[c] for c in kept), *columns.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part.column(text))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(x if isinstance(x, pa.Array) else pa.array(x) for x in new)], schema.names)
        compute = batch = part = new = None
        release_memory()

    return df.mapInArrow(run, schema)


#: The bytes between words: blank, and tab to carriage return.
BETWEEN_WORDS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts laid end to end: their first and past-the-end bytes, and how many each text has."""
    inside = ~BETWEEN_WORDS[data]
    edge = np.zeros(len(data) + 1, bool)  # between two texts
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))
