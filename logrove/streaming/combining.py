"""Map-side pre-aggregation for stateful operators that have no partial aggregation step."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from logrove.schemas import LONG


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], extremes_of: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each Arrow batch by key into ``NAME_min``, ``NAME_max`` and ``NAME_count`` per ``extremes_of`` column.

    Deduplication and custom stateful operators shuffle all rows of a key to one task, and a stream allows no
    regular aggregation before them. This stateless step reduces a hot key's row count by a factor of thousands.
    """
    aggregations = [
        (name, agg_func) for name in extremes_of for agg_func in ("min", "max", "count")
    ]
    agg_fields = (
        StructField(
            f"{name}_{agg_func}",
            LONG if agg_func == "count" else df.schema[name].dataType,
        )
        for name, agg_func in aggregations
    )
    schema = StructType([*(df.schema[key] for key in keys), *agg_fields])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate(aggregations)
            )
            yield from aggregated.select(schema.names).to_batches()

    return df.select(*keys, *extremes_of).mapInArrow(aggregate_batches, schema)
