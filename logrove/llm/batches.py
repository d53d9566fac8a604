"""Helpers for running vectorised Python over Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logrove.llm.hashing import run_bounds

T = TypeVar("T")

# Kernels use about 20x their input size in memory. This chunk size keeps the working set close to CPU cache size.
CHUNK_BYTES = 1 << 19


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of consecutive rows with about ``CHUNK_BYTES`` of text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*pair) for pair in pairwise(run_bounds(np.cumsum(sizes) // CHUNK_BYTES))
    ]


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def make_chunked_text_udf(
    func: Callable[..., pa.Array], result_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk, using ``chunk_slices`` on its first (text) argument.

    The UDF is marked non-deterministic only so that a filter on its result does not evaluate it a second time.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        ]
        return pa.chunked_array(
            [result.cast(result_type) for result in results], result_type
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class BroadcastObject(Generic[T]):
    """A broadcast object of bounded size. Its class is pickled by value, so executors need not import the package."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> T:
        """The broadcast object, deserialised on first access."""
        if self._value is None:
            self._value = cloudpickle.loads(self._broadcast.value)
        return self._value
