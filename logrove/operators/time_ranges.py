"""Time range filters.

On date-partitioned tables they also filter on the partition column to enable partition pruning,
since Spark does not derive that predicate from the timestamp.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from logrove.functions.clock import DAY, MICROS_PER_SECOND, to_utc, to_epoch_micros
from logrove.schemas import DAY_COLUMN


def filter_time_range(
    df: DataFrame, time_col: str, from_micros: int | None, until_micros: int | None
) -> DataFrame:
    """Keep rows in ``[from_micros, until_micros)``, given in epoch microseconds. ``None`` means unbounded."""
    return filter_time_ranges(df, time_col, [(from_micros, until_micros)])


def filter_time_ranges(
    df: DataFrame, time_col: str, ranges: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Keep rows in any of the given ranges, with bounds interpreted as in ``filter_time_range``."""

    def build_range_predicate(
        column: str,
        sql_func: str,
        micros_per_unit: int,
        start: int | None,
        end: int | None,
    ) -> str:
        lower_predicate = (
            "true"
            if start is None
            else f"{column} >= {sql_func}({start // micros_per_unit})"
        )
        upper_predicate = (
            "true"
            if end is None
            else f"{column} < {sql_func}({(end - 1) // micros_per_unit + 1})"
        )
        return f"{lower_predicate} AND {upper_predicate}"

    ranges, column_specs = list(ranges), [(time_col, "timestamp_micros", 1)]
    if ranges == [(None, None)]:
        return df
    if DAY_COLUMN in df.columns:
        column_specs.append(
            (DAY_COLUMN, "date_from_unix_date", DAY * MICROS_PER_SECOND)
        )
    for column_spec in column_specs:
        df = df.filter(
            " OR ".join(
                build_range_predicate(*column_spec, *bounds) for bounds in ranges
            )
        )
    return df


def between(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Keep rows from ``start`` to ``end``, both inclusive. ``None`` means unbounded."""
    return filter_time_range(
        df,
        time_col,
        to_epoch_micros(start) if start else None,
        to_epoch_micros(end) + 1 if end else None,
    )


def filter_before(
    df: DataFrame,
    now: datetime | None,
    lookback: timedelta | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Keep rows in ``[now - lookback, now)``, or all rows before ``now`` if ``lookback`` is ``None``."""
    now = to_utc(now)
    return filter_time_range(
        df,
        time_col,
        None if lookback is None else to_epoch_micros(now - lookback),
        to_epoch_micros(now),
    )
