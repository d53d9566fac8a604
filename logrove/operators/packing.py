"""Compact columnar encoding of stored vectors to reduce shuffle size.

A service's consecutive vectors are similar and their metadata values increase steadily, but row-oriented shuffle
compression gains little from that. Packed by column with delta-encoded metadata, they take a few bytes each.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from logrove.schemas import BINARY, DOUBLE, FEATURES, INT, LONG, TIMESTAMP, struct

_METADATA_SCHEMA = struct(
    slot=LONG, hour_of_day=INT, window_end=TIMESTAMP, cycle=LONG, history_points=INT
)
_UNPACKED_SCHEMA = struct(
    slots=ArrayType(LONG),
    hours=ArrayType(INT),
    ends=ArrayType(TIMESTAMP),
    cycles=ArrayType(LONG),
    history_points=ArrayType(INT),
    errors=ArrayType(DOUBLE),
    vectors=ArrayType(DOUBLE),
)

# A pack holds one array of 64-bit words per metadata column and feature, followed by one of null bitmasks.
_NUM_PACKED_COLUMNS = len(_METADATA_SCHEMA) + len(FEATURES) + 1


def pack_vectors(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode vectors into rows of ``keys`` and a binary ``pack``. Each vector needs a ``slot`` as its sort key.

    Does not shuffle. A pack holds one key's vectors from a single Arrow batch, so a key may have several packs.
    """
    metadata_cols = (
        F.col(name).alias(f"packed_{name}") for name in _METADATA_SCHEMA.names
    )
    projected = vectors.select(
        *keys, *metadata_cols, *(F.col(name).cast("double") for name in FEATURES)
    )
    return projected.mapInArrow(
        _pack_batches,
        StructType([*projected.schema[: len(keys)], *struct(pack=BINARY)]),
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        n_keys = batch.num_columns - len(_METADATA_SCHEMA) - len(FEATURES)
        keys, columns = batch.select(range(n_keys)), batch.columns[n_keys:]
        key_ids = np.array(
            [
                key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in keys.columns
            ]
        )
        null_masks = sum(
            np.asarray(column.is_null(), np.int64) << bit
            for bit, column in enumerate(columns)
        )
        words = np.array([*map(_to_int64_words, columns), null_masks])
        order = np.lexsort([words[0], *key_ids])
        words, starts = words.take(order, 1), np.flatnonzero(
            np.diff(key_ids[:, order], prepend=-1).any(axis=0)
        )
        for values in words[: len(_METADATA_SCHEMA)]:
            values[1:], values[starts] = np.diff(values), values[starts]
        packs = [
            _compress(words[:, start:end])
            for start, end in pairwise([*starts, len(batch)])
        ]
        yield keys.take(order[starts]).append_column(
            "pack", pa.array(packs, pa.binary())
        )


def unpack_vectors(packed_df: DataFrame) -> DataFrame:
    """Replace each row's list of ``packs`` with parallel arrays of all their vectors, sorted by ascending ``slot``.

    The ``vectors`` array holds the flattened feature values.
    """
    return packed_df.mapInArrow(
        _unpack_batches,
        StructType([*packed_df.drop("packs").schema, *_UNPACKED_SCHEMA]),
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, because unpacking expands a row to many times its size."""
    for batch in batches:
        for row_idx, packs in enumerate(batch["packs"]):
            words = np.hstack([_decompress(packed) for packed in packs.as_py()])
            row = batch.drop_columns("packs").take([row_idx])
            arrays = _to_arrays(words.take(words[0].argsort(), 1))
            yield pa.RecordBatch.from_arrays(
                [*row.columns, *arrays], [*row.schema.names, *_UNPACKED_SCHEMA.names]
            )


def _to_int64_words(column: pa.Array) -> np.ndarray:
    widened = column if pa.types.is_floating(column.type) else column.cast(pa.int64())
    return widened.fill_null(0).to_numpy().view(np.int64)


def _compress(words: np.ndarray) -> bytes:
    return words.nbytes.to_bytes(4, "little") + pa.compress(
        words.tobytes(), "zstd", asbytes=True
    )


def _decompress(packed: bytes) -> np.ndarray:
    raw = pa.decompress(packed[4:], int.from_bytes(packed[:4], "little"), "zstd")
    words = np.frombuffer(raw, np.int64).reshape(_NUM_PACKED_COLUMNS, -1)
    return np.concatenate(
        [words[: len(_METADATA_SCHEMA)].cumsum(axis=1), words[len(_METADATA_SCHEMA) :]]
    )


def _to_arrays(words: np.ndarray) -> list[pa.ListArray]:
    is_null = (words[-1] >> np.arange(_NUM_PACKED_COLUMNS - 1)[:, None] & 1).astype(
        bool
    )
    types = to_arrow_schema(_METADATA_SCHEMA).types
    error_idx = FEATURES.index("error_count")
    columns = [
        pa.array(values, mask=mask).cast(data_type)
        for values, mask, data_type in zip(words, is_null, types)
    ]
    features = words[len(_METADATA_SCHEMA) : -1].view(np.float64)
    feature_nulls = is_null[len(_METADATA_SCHEMA) :]
    columns.append(pa.array(features[error_idx], mask=feature_nulls[error_idx]))
    columns.append(pa.array(features.T.ravel(), mask=feature_nulls.T.ravel()))
    return [pa.ListArray.from_arrays([0, len(column)], column) for column in columns]
