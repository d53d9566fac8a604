"""Readers for a deployment's exported tables, stored in one directory as ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from logrove import schemas
from logrove.session import configure
from logrove.sources.location import Location
from logrove.sources.streams import read_stream

TABLE_SCHEMAS = {
    "service_logs": schemas.LOG_SCHEMA,
    "log_requests": schemas.REQUEST_SCHEMA,
    "stream_entries": schemas.ENTRY_SCHEMA,
    "anomalies": schemas.ALERT_SCHEMA,
    "incidents": schemas.INCIDENT_SCHEMA,
    "saved_models": schemas.SAVED_MODEL_SCHEMA,
    "saved_histories": schemas.SAVED_HISTORY_SCHEMA,
    "api_calls": schemas.API_CALL_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session and read a table using its schema from ``TABLE_SCHEMAS``."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` as a streaming DataFrame, without copying its files."""
    return read_stream(
        Location(spark, data_dir) / f"{table}.parquet", TABLE_SCHEMAS[table]
    )
