"""Collector-side ingestion: validate submitted events, enrich them and serialize them for the queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.iso_time import format_iso_time
from logrove.functions.strict_json import (
    is_json,
    is_object,
    member_count,
    member_text,
    member_type,
    with_parsed_json,
)

REQUIRED_STRING_FIELDS = ("level", "service", "message")
OPTIONAL_STRING_FIELDS = ("trace_id", "user_id")
_SUBMISSION_FIELDS = (*REQUIRED_STRING_FIELDS, *OPTIONAL_STRING_FIELDS, "metadata")

DEFAULT_HOST = "collector-01"
DEFAULT_ENVIRONMENT = "dev"


def validate_events(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the parsed ``event`` and a ``reject_reason``, which is null for a valid submission.

    The reason is ``not_json``, ``not_object`` or the first invalid key. Optional keys may be absent,
    but must have the correct type when present, so an explicit null is rejected.
    """
    reason = F.when(~is_json("event"), "not_json").when(
        ~is_object("event"), "not_object"
    )
    for key in REQUIRED_STRING_FIELDS:
        reason = reason.when(~member_type("event", key).eqNullSafe("STRING"), key)
    for key in OPTIONAL_STRING_FIELDS:
        reason = reason.when(member_type("event", key) != "STRING", key)
    reason = reason.when(
        ~member_type("event", "metadata").startswith("OBJECT"), "metadata"
    )
    return with_parsed_json(requests, body_col, "event", _SUBMISSION_FIELDS).withColumn(
        "reject_reason", reason
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return valid submissions with their fields as columns. ``metadata`` is a JSON string with its values unchanged."""
    fields = {key: member_text("event", key) for key in _SUBMISSION_FIELDS}
    fields["metadata"] = F.coalesce(fields["metadata"], F.lit("{}"))
    return (
        validated.filter("reject_reason IS NULL")
        .withColumns(fields)
        .drop("event", "reject_reason")
    )


def get_rejected_events(validated: DataFrame) -> DataFrame:
    """Return invalid submissions unmodified, with their ``reject_reason``."""
    return validated.filter("reject_reason IS NOT NULL").drop("event")


def describe_events(events: DataFrame) -> DataFrame:
    """Return the string fields of accepted events and the number of top-level keys in their metadata."""
    parsed = with_parsed_json(events, "metadata", "metadata", ())
    return parsed.select(
        *REQUIRED_STRING_FIELDS,
        *OPTIONAL_STRING_FIELDS,
        member_count("metadata").alias("metadata_keys"),
    )


def enrich_events(
    events: DataFrame,
    received_at: Column,
    host: Column | str = DEFAULT_HOST,
    environment: Column | str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Add the timestamp, host and environment, each from a column or a literal, and upper-case the level."""
    return events.withColumns(
        {
            "timestamp": received_at,
            "level": F.upper("level"),
            "host": F.lit(host),
            "environment": F.lit(environment),
        }
    )


def encode_events(events: DataFrame, entry_id_col: str = "request_id") -> DataFrame:
    """Serialize enriched events to queue entries whose payload is one JSON object, including null fields."""
    record = F.struct(
        format_iso_time("timestamp").alias("timestamp"),
        *REQUIRED_STRING_FIELDS,
        *OPTIONAL_STRING_FIELDS,
        "host",
        "environment",
    )
    # The metadata is already JSON, so concatenate it as a string to preserve it exactly.
    payload = F.expr(
        """concat(left(record, length(record) - 1), ',"metadata":', metadata, '}')"""
    )
    return events.withColumn(
        "record", F.to_json(record, {"ignoreNullFields": "false"})
    ).select(
        F.col(entry_id_col).alias("entry_id"),
        F.timestamp_millis(F.unix_millis("timestamp")).alias("enqueued_at"),
        payload.alias("payload"),
    )


def encoded_events(entries: DataFrame) -> DataFrame:
    """Deserialize the output of ``encode_events`` at full precision, keeping metadata as a JSON string."""
    string_fields = (
        *REQUIRED_STRING_FIELDS,
        *OPTIONAL_STRING_FIELDS,
        "host",
        "environment",
        "metadata",
    )
    return with_parsed_json(
        entries, "payload", "event", ("timestamp", *string_fields)
    ).select(
        F.col("entry_id").alias("request_id"),
        member_text("event", "timestamp").cast("timestamp").alias("timestamp"),
        *(member_text("event", key).alias(key) for key in string_fields),
    )
