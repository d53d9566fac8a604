"""Processor-side ingestion: convert queue entries to log rows. Supports batch and streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.clock import MINUTE, timestamp_literal
from logrove.functions.iso_time import parse_iso_time
from logrove.functions.strict_json import (
    is_json,
    is_object,
    member_type,
    with_parsed_json,
    with_json_fields,
)
from logrove.schemas import UNDECODABLE_ENTRY_SCHEMA

# Default values for null or missing fields.
FIELD_DEFAULTS = {
    "level": "INFO",
    "service": "unknown",
    "host": "unknown",
    "environment": "dev",
    "message": "",
    "trace_id": "",
    "user_id": "",
}


def decode_entries(entries: DataFrame) -> DataFrame:
    """Add a ``status`` to each entry and, where it is ``ok``, the log columns and ``used_fallback``.

    Any JSON object is accepted. Non-string values are converted to JSON text. An event without a valid
    timestamp falls back to its arrival time, which, unlike the wall clock, is reproducible on replay.
    Only undecodable entries keep their payload.
    """
    is_ok = F.col("event.is_object")
    fields = (
        F.coalesce(f"event.{key}", F.lit(default)).alias(key)
        for key, default in FIELD_DEFAULTS.items()
    )
    return (
        with_json_fields(entries, "payload", "event", ["timestamp", *FIELD_DEFAULTS])
        .withColumn("stated_at", parse_iso_time(F.col("event.timestamp")))
        .select(
            "entry_id",
            "enqueued_at",
            F.when(~is_ok, F.col("payload")).alias("payload"),
            _decode_status(is_ok, F.col("event.is_json")),
            is_ok.alias("is_ok"),
            F.coalesce("stated_at", "enqueued_at").alias("timestamp"),
            *fields,
            F.isnull("stated_at").alias("used_fallback"),
        )
    )


def _decode_status(is_json_object: Column, is_valid_json: Column) -> Column:
    return (
        F.when(is_json_object, "ok")
        .when(F.isnull("payload"), "missing")
        .when(is_valid_json, "not_object")
        .otherwise("not_json")
        .alias("status")
    )


def select_decoded_logs(decoded: DataFrame) -> DataFrame:
    """Return one complete log row per successfully decoded entry."""
    return decoded.filter("is_ok").drop("payload", "status", "is_ok")


def select_undecodable_entries(decoded: DataFrame) -> DataFrame:
    """Return the raw undecodable entries, with status ``missing``, ``not_json`` or ``not_object``."""
    return decoded.filter("NOT is_ok").select(UNDECODABLE_ENTRY_SCHEMA.names)


def entries_to_logs(entries: DataFrame) -> DataFrame:
    """Decode entries and skip the undecodable ones."""
    return select_decoded_logs(decode_entries(entries))


def effective_arrival_time(started_at: datetime | None = None) -> Column:
    """Return when a monitor first sees an entry: the later of its arrival and the monitor's ``started_at``."""
    return (
        F.greatest("enqueued_at", timestamp_literal(started_at))
        if started_at
        else F.col("enqueued_at")
    )


def audit_entries(entries: DataFrame) -> DataFrame:
    """Report each entry's status and the fields that need a default value or conversion to string."""

    def matching_fields_expr(type_predicate: str, alias: str) -> str:
        field_exprs = ", ".join(
            f"if({key} {type_predicate}, '{key}', NULL)" for key in FIELD_DEFAULTS
        )
        return f"if(status = 'ok', concat_ws(',', {field_exprs}), NULL) AS {alias}"

    field_types = (
        F.coalesce(member_type("event", key), F.lit("VOID")).alias(key)
        for key in FIELD_DEFAULTS
    )
    return (
        with_parsed_json(entries, "payload", "event", list(FIELD_DEFAULTS))
        .select(
            "entry_id",
            _decode_status(is_object("event"), is_json("event")),
            *field_types,
        )
        .selectExpr(
            "entry_id",
            "status",
            matching_fields_expr("= 'VOID'", "defaulted"),
            matching_fields_expr("NOT IN ('VOID', 'STRING')", "converted"),
        )
    )


def summarize_arrival_lag(logs: DataFrame) -> DataFrame:
    """Per service and host, count logs that arrived too late for the live detector or have a bad timestamp."""
    lag_ms = F.unix_millis("enqueued_at") - F.unix_millis("timestamp")
    return logs.groupBy("service", "host").agg(
        F.count("*").alias("entry_count"),
        F.count_if("used_fallback").alias("fallback_count"),
        F.count_if(lag_ms >= MINUTE * 1000).alias("missed_count"),
        F.count_if(lag_ms < 0).alias("future_count"),
        F.max(lag_ms).alias("max_lag_ms"),
    )
