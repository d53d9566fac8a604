"""A small dataset of edge cases: range boundaries, ties, duplicates, unusual names and skew towards one service.

All text is synthetic test data, including the deliberately malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from logrove.sources.dataset import TABLE_SCHEMAS
from tests.support import make_alert, make_arrow_table, make_log

NOW = datetime(2025, 6, 12, 12, 30)
MIDNIGHT = datetime(2025, 6, 12)
MILLISECOND = timedelta(milliseconds=1)

SERVICES = [
    "edge-gateway",
    "edge-gateway",
    "edge-gateway",
    "Edge-Gateway",
    "",
    " ",
    "a/b=c",
    "ｚ",
    "😀",
    "null",
]
LEVELS = [
    "INFO",
    "INFO",
    "ERROR",
    "ERROR",
    "WARN",
    "DEBUG",
    "error",
    "WARNING",
    "ERROR ",
    "",
]
MESSAGES = [
    "",
    "warm CACHE",
    "LOCK_WAIT\nagain",
    "loc\u212a_wait",
    "lock wait",
    "é",
    "e\u0301",
    "ｚ",
    "😀",
    "100%",
]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "{",
    "{'level': 'INFO'}",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    '{"a":1,}',
    '{"a":NaN}',
]
NON_OBJECT_JSON = ["null", "[]", "1", '"{}"']


def boundary_timestamps():
    lookback_seconds = [
        0,
        15,
        75,
        300,
        3600,
        86400,
        7 * 86400,
        30 * 86400,
        30 * 86400 - 1,
    ]
    boundaries = [
        NOW - timedelta(seconds=lookback) for lookback in lookback_seconds
    ] + [MIDNIGHT, MIDNIGHT - timedelta(days=2)]
    return [
        boundary + offset * MILLISECOND
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]


def service_logs(rng):
    timestamps = boundary_timestamps() * 6 + [
        NOW + timedelta(seconds=rng.randrange(-3 * 3600, 200, 5)) for _ in range(1500)
    ]
    rows = [
        make_log(
            timestamp,
            rng.choice(SERVICES),
            rng.choice(LEVELS),
            host=rng.choice(["", "h1", "H1"]),
            message=rng.choice(MESSAGES),
            trace_id=rng.choice(
                ["", "00000000feedf00d", *(f"t{i}" for i in range(60))]
            ),
            user_id=rng.choice(["", "probe-0", "Probe-0"]),
        )
        for timestamp in timestamps
    ]
    offsets_ms = [0, 300_000, 600_001, 900_001]
    rows += [
        make_log(NOW - timedelta(minutes=5) - offset * MILLISECOND, "pausing")
        for offset in offsets_ms
    ]
    rows += [
        make_log(datetime(1970, 1, 1), "stuck"),
        make_log(datetime(1969, 12, 31, 19, 0, 7), "stuck", "ERROR"),
    ]
    rows += [
        make_log(datetime(2099, 1, 1), "early", message="x" * 60_000 + "Lock_wait")
    ]
    return rows + rows[:50]


def log_requests(rng):
    valid_body = {"level": "warn", "service": "", "message": 'a\n"é'}
    overrides = [
        {},
        {"level": 1},
        {"service": None},
        {"message": []},
        {"trace_id": None},
        {"user_id": 7},
    ]
    overrides += [
        {"metadata": None},
        {"metadata": []},
        {"metadata": {"a": None}},
        {"trace_id": "", "host": "other"},
    ]
    bodies = (
        MALFORMED_JSON
        + NON_OBJECT_JSON
        + [json.dumps(valid_body | override, indent=1) for override in overrides] * 2
    )
    bodies += [
        "{}",
        '{"level": 1, "level": "x", "service": "a", "message": "m", "Message": 2}',
    ]
    return [
        {
            "request_id": 2**40 + i,
            "received_at": NOW - timedelta(microseconds=rng.randrange(10**11)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def stream_entries(rng):
    entries = [
        (rng.choice(boundary_timestamps()), payload)
        for payload in MALFORMED_JSON + NON_OBJECT_JSON + ["{}", " {} "]
    ]
    for _ in range(400):
        arrival_time = MIDNIGHT + timedelta(
            milliseconds=rng.randrange(-200_000, 200_000, 2500)
        )
        event_time = arrival_time - timedelta(
            seconds=rng.choice([0, 0, 0, 2.5, 30, 57.5, 60, 4000, -10, -4000, 900_000])
        )
        event = {
            "timestamp": rng.choice(
                [event_time.isoformat()] * 8
                + ["2025-02-30", 5, None, "1970-01-01T00:00+05:45"]
            ),
            "service": rng.choice([*SERVICES, None]),
            "level": rng.choice([*LEVELS, None, 40]),
            "message": rng.choice([*MESSAGES, True, {"a": [1, 2]}]),
        }
        entries.append((arrival_time, json.dumps(event)))
    return [
        {"entry_id": 2**40 - i, "enqueued_at": arrival_time, "payload": payload}
        for i, (arrival_time, payload) in enumerate(entries + entries[-20:])
    ]


def anomalies(rng):
    timestamps = boundary_timestamps() * 2 + [
        NOW + timedelta(seconds=rng.randrange(-2400, 100, 12)) for _ in range(250)
    ]
    rows = [
        make_alert(
            timestamp,
            rng.choice(SERVICES),
            rng.choice([10.0, 25.0, 39.95, 40.0, 62.25, 75.0, 100.0]),
            total_logs=rng.choice([0, 50, 51]),
            error_ratio=rng.choice([0.0, 0.09, 0.1, 0.15, 0.4, 0.75]),
        )
        for timestamp in timestamps
    ]
    rows += [
        make_alert(MIDNIGHT - timedelta(seconds=120 * step - 60), "restless")
        for step in range(1500)
    ]
    rows += [make_alert(MIDNIGHT + timedelta(seconds=180) + MILLISECOND, "restless")]
    return rows + rows[:20]


def incidents(rng):
    return [
        {
            "incident_id": 2**40 + i,
            "run_id": i // 7,
            "scenario": "outage",
            "target_service": rng.choice([*SERVICES, "restless", "absent"]),
            "description": rng.choice([None, "a drill"]),
            "scenario_start": NOW
            - timedelta(
                seconds=rng.choice([60, 600, 1200, 90_000]), microseconds=-999_999
            ),
            "cycle_seconds": rng.choice([1, 12, 60, 86_400]),
            "total_cycles": rng.choice([1, 12, 40_000]),
        }
        for i in range(30)
    ]


def saved_models(rng):
    def make_leaf(size):
        return {
            "feature": -1,
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
            "size": size,
        }

    def make_stump(feature):
        return [
            {
                "feature": feature,
                "threshold": 1.0,
                "left_node": 2,
                "right_node": 1,
                "size": 20,
            },
            make_leaf(2),
            make_leaf(18),
        ]

    return [
        {
            "model_id": 2**40 + i,
            "service": rng.choice([*SERVICES[2:-2], "retired"]),
            "hour_of_day": rng.choice([-1, 0, 11, 12]),
            "trained_at": datetime(2025, 6, rng.choice([1, 2])),
            "n_points": 20,
            "sample_size": 20,
            "contamination": 0.0333,
            "score_offset": rng.choice([-0.5, -0.52, -0.52, None]),
            "trees": rng.choice(
                [
                    None,
                    [],
                    [make_stump(0), make_stump(2)],
                    [make_stump(4), [make_leaf(20)], make_stump(2)],
                    [make_stump(2)],
                ]
            ),
        }
        for i in range(70)
    ]


def saved_histories(rng):
    vector = [1, 0.0, 3e0, 1 / 3, 2, 1e-7, 0.9183]
    payloads = [json.dumps([vector] * size) for size in (0, 5, 19, 30, 1441)]
    payloads += [
        json.dumps([vector, [*vector[:6], *suffix]])
        for suffix in ([], [None], ["1"], [True], [[1]], [1, 1])
    ]
    payloads += [
        None,
        "",
        "[[1,",
        "[1]",
        "7",
        "{}",
        json.dumps([vector]) + "]",
        "[],[]",
    ]
    return [
        {
            "save_id": 2**40 + i,
            "service": rng.choice([*SERVICES[2:], "retired", "pausing"]),
            "saved_at": datetime(2025, 6, rng.choice([1, 9])),
            "vectors_json": payload,
        }
        for i, payload in enumerate(payloads * 2)
    ]


def api_calls(rng):
    return [
        {
            "call_id": 2**40 + i,
            "called_at": rng.choice(
                [NOW, NOW, MIDNIGHT, NOW - timedelta(minutes=30), NOW + MILLISECOND]
            ),
            "endpoint": rng.choice(["logs", "logs", "stats", "anomalies", "other"]),
            "service": rng.choice([None, None, *SERVICES]),
            "level": rng.choice([None, None, "", "error", "Info"]),
            "start_at": rng.choice(
                [None, None, datetime(1, 1, 2), NOW, NOW - timedelta(days=7)]
            ),
            "end_at": rng.choice([None, None, datetime(9999, 1, 1), NOW, MIDNIGHT]),
            "search_text": rng.choice(
                [None, None, "", "lock_wait", "%", ".*", "É", " "]
            ),
            "lookback_hours": rng.choice([None, 1, 168, 169, 0, -(2**31)]),
            "row_limit": rng.choice([None, 0, 1, 7, 1000, 1001, -1]),
        }
        for i in range(300)
    ]


def write_tables(output_dir, empty=False):
    """Write every table as Parquet to ``output_dir`` and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [] if empty else globals()[name](random.Random(name))
        pq.write_table(
            make_arrow_table(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=400,
        )
    return str(output_dir)
