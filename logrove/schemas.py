"""Explicit schemas for all data the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Traffic features per service and window. Order matters: models reference features by index.
FEATURE_TYPES = {
    "error_count": LONG,
    "warn_count": LONG,
    "total_logs": LONG,
    "error_ratio": DOUBLE,
    "unique_hosts": LONG,
    "error_burst": LONG,
    "message_entropy": DOUBLE,
}
FEATURES = tuple(FEATURE_TYPES)

# Sentinel hour_of_day for a global model, which covers the whole day.
GLOBAL_HOUR = -1

# Partition column of the stored tables (UTC date).
DAY_COLUMN = "event_date"

REQUEST_SCHEMA = struct(request_id=LONG, received_at=TIMESTAMP, body=STRING)
REJECTED_REQUEST_SCHEMA = struct(
    request_id=LONG, received_at=TIMESTAMP, body=STRING, reject_reason=STRING
)

ENTRY_SCHEMA = struct(entry_id=LONG, enqueued_at=TIMESTAMP, payload=STRING)
UNDECODABLE_ENTRY_SCHEMA = struct(
    entry_id=LONG, enqueued_at=TIMESTAMP, payload=STRING, status=STRING
)

LOG_SCHEMA = struct(
    timestamp=TIMESTAMP,
    level=STRING,
    service=STRING,
    host=STRING,
    environment=STRING,
    message=STRING,
    trace_id=STRING,
    user_id=STRING,
)

ALERT_SCHEMA = struct(
    detected_at=TIMESTAMP,
    service=STRING,
    confidence=FLOAT,
    raw_score=FLOAT,
    error_count=INT,
    warn_count=INT,
    total_logs=INT,
    error_ratio=FLOAT,
    unique_hosts=INT,
)

INCIDENT_SCHEMA = struct(
    incident_id=LONG,
    run_id=LONG,
    scenario=STRING,
    target_service=STRING,
    description=STRING,
    scenario_start=TIMESTAMP,
    cycle_seconds=INT,
    total_cycles=INT,
)

API_CALL_SCHEMA = struct(
    call_id=LONG,
    called_at=TIMESTAMP,
    endpoint=STRING,
    service=STRING,
    level=STRING,
    start_at=TIMESTAMP,
    end_at=TIMESTAMP,
    search_text=STRING,
    lookback_hours=INT,
    row_limit=INT,
)

# Interchange format of a forest: each tree is a list of nodes, root first; leaf nodes have feature -1.
TREES_TYPE = ArrayType(
    ArrayType(
        struct(feature=INT, threshold=DOUBLE, left_node=INT, right_node=INT, size=INT)
    )
)

# Compact internal format of the same trees, several times smaller. See logrove.functions.forest.
# An archived forest stores a recipe instead of the three arrays, from which identical trees are rebuilt on read.
FOREST_TYPE = struct(
    n_trees=INT,
    sample_size=INT,
    features=BINARY,
    thresholds=BINARY,
    leaf_sizes=BINARY,
    recipe=BINARY,
)

SAVED_MODEL_SCHEMA = struct(
    model_id=LONG,
    service=STRING,
    hour_of_day=INT,
    trained_at=TIMESTAMP,
    n_points=INT,
    sample_size=INT,
    contamination=DOUBLE,
    score_offset=DOUBLE,
    trees=TREES_TYPE,
)

SAVED_HISTORY_SCHEMA = struct(
    save_id=LONG, service=STRING, saved_at=TIMESTAMP, vectors_json=STRING
)

# A model version in the detector's store. fit_cycle is 0 unless the detection loop fitted it.
MODEL_SCHEMA = struct(
    service=STRING,
    hour_of_day=INT,
    fit_cycle=LONG,
    trained_at=TIMESTAMP,
    n_points=INT,
    contamination=DOUBLE,
    mean_score=DOUBLE,
    score_offset=DOUBLE,
    forest=FOREST_TYPE,
)

# A model fitted by the detection loop, plus the vectors it scored in the same step, stored as parallel arrays.
_SERVED_VECTORS_TYPE = struct(
    ends=ArrayType(TIMESTAMP),
    cycles=ArrayType(LONG),
    history_points=ArrayType(INT),
    vectors=ArrayType(DOUBLE),
)
FIT_SCHEMA = StructType(
    [*MODEL_SCHEMA, *struct(served=_SERVED_VECTORS_TYPE, scores=ArrayType(DOUBLE))]
)

# A feature vector in the detector's store. See logrove.operators.cycles for the counter columns.
HISTORY_SCHEMA = struct(
    service=STRING,
    window_end=TIMESTAMP,
    hour_of_day=INT,
    position=LONG,
    season_position=LONG,
    cycle=LONG,
    global_fit=LONG,
    seasonal_fit=LONG,
    **dict.fromkeys(FEATURES, DOUBLE),
)

# Source of each service's global model at the detector's first startup.
STARTUP_SCHEMA = struct(
    service=STRING,
    source=STRING,
    history_points=LONG,
    global_trained_at=TIMESTAMP,
    seasonal_hours=INT,
)

VERDICT_SCHEMA = struct(
    service=STRING,
    window_end=TIMESTAMP,
    cycle=LONG,
    history_points=INT,
    global_trained_at=TIMESTAMP,
    seasonal_trained_at=TIMESTAMP,
    raw_score=DOUBLE,
    model_used=STRING,
    confidence=DOUBLE,
    alerted=BOOLEAN,
    **FEATURE_TYPES,
)
