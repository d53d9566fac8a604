"""Helpers for building test data and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from logrove.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 1, 1)


def time_at(seconds=0.0, **timedelta_kwargs):
    """Return the naive UTC datetime at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_log(timestamp, service="a", level="INFO", **fields):
    defaults = {
        "host": "h1",
        "environment": "test",
        "message": "ok",
        "trace_id": "",
        "user_id": "",
    }
    return {
        "timestamp": timestamp,
        "level": level,
        "service": service,
        **defaults,
        **fields,
    }


def make_alert(detected_at, service="a", confidence=50.0, **fields):
    metrics = {
        "error_count": 1,
        "warn_count": 0,
        "total_logs": 4,
        "error_ratio": 0.25,
        "unique_hosts": 1,
    } | fields
    return {
        "detected_at": detected_at,
        "service": service,
        "confidence": confidence,
        "raw_score": -0.0625,
        **metrics,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts. Missing keys become null, and naive datetimes are treated as UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields)).to_pylist()


def values(df, *columns):
    """Collect the given columns as a list of tuples, or as a flat list for a single column."""
    rows = records(df.select(*columns))
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return records(pa.table(connection.sql(query).arrow()))


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[column], expected_row[column]) for column in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    ordered_values = [value for _, value in sorted(row.items())]
    non_float_reprs = [
        repr(value) for value in ordered_values if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in ordered_values if isinstance(value, float)
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
