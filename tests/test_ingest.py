"""Check validation and normalisation against Python's JSON and datetime handling. All event data is synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logrove import schemas
from logrove.functions.iso_time import parse_iso_time
from logrove.functions.json_scan import parse_raw_members
from logrove.jobs.ingest import BAD_LINE_LAYOUT, Collector, Processor, read_event_files
from logrove.operators import entries, submissions
from logrove.plans import ingest
from logrove.sources.dataset import load
from logrove.sources.tables import Table
from tests.awkward_tables import MALFORMED_JSON, NON_OBJECT_JSON
from tests.support import assert_same_rows, time_at, make_df, records, values


def refuse(constant):
    raise ValueError(constant)


def reject_reason(body):
    try:
        event = json.loads(body, parse_constant=refuse)
    except (TypeError, ValueError):
        return "not_json"
    if not isinstance(event, dict):
        return "not_object"
    field_types = {
        "level": str,
        "service": str,
        "message": str,
        "trace_id": str,
        "user_id": str,
        "metadata": dict,
    }
    event = {"trace_id": "", "user_id": "", "metadata": {}} | event
    return next(
        (
            key
            for key, field_type in field_types.items()
            if not isinstance(event.get(key), field_type)
        ),
        None,
    )


def queue(spark, payloads):
    rows = [
        {"entry_id": i, "enqueued_at": time_at(), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.ENTRY_SCHEMA)


@pytest.fixture(scope="module")
def damaged_bodies():
    rng = random.Random(0)
    valid_body = '{"level": "a", "service": "\\u00e9", "message": "x\\n", "user_id": "7", "metadata": {"n": [-1.5e3, true]}}'
    fuzz_tokens = [
        *"{}[],:\"'\\ \t\n\x0c\x00/#.-+0e",
        "null",
        "NaN",
        "\u00a0",
        "\ufeff",
        ',"level":1',
        ",0]",
        "/**/",
        "",
    ]
    bodies = []
    for _ in range(6000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice(
                [0, len(body), *range(len(body))] if rng.random() < 0.8 else [len(body)]
            )
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.choice([0, 0, 1, 3]) :]
            )
        bodies.append(body)
    return [
        *bodies,
        *MALFORMED_JSON[1:],
        *NON_OBJECT_JSON,
        f"[{valid_body}]",
        '{},{"_seal":"0"}]}',
    ]


def test_validation_matches_strict_parser(spark, damaged_bodies):
    requests = make_df(
        spark, ({"body": body} for body in damaged_bodies), schemas.REQUEST_SCHEMA
    )
    reasons = dict(
        values(submissions.validate_events(requests), "body", "reject_reason")
    )
    assert reasons == {body: reject_reason(body) for body in damaged_bodies}


@pytest.mark.parametrize("decode", [entries.decode_entries, entries.audit_entries])
def test_decoding_matches_strict_parser(spark, damaged_bodies, decode):
    reasons = map(reject_reason, damaged_bodies)
    expected = [
        reason if reason in ("not_json", "not_object") else "ok" for reason in reasons
    ]
    assert (
        values(decode(queue(spark, damaged_bodies)).orderBy("entry_id"), "status")
        == expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_queued_records_match_submitted_events(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for row in records(load(spark, input_dir, "log_requests")):
        if reject_reason(row["body"]) is None:
            event = json.loads(row["body"])
            expected.append(
                {
                    name: event.get(name)
                    for name in ("service", "message", "trace_id", "user_id")
                }
                | {
                    "request_id": row["request_id"],
                    "timestamp": row["received_at"],
                    "level": event["level"].upper(),
                }
                | {
                    "host": "collector-01",
                    "environment": "dev",
                    "metadata": event.get("metadata", {}),
                }
            )
    queued = records(ingest.collect_events(spark, input_dir).orderBy("request_id"))
    expected.sort(key=lambda row: row["request_id"])
    assert [
        row | {"metadata": json.loads(row["metadata"])} for row in queued
    ] == expected


def test_every_request_is_queued_or_quarantined_exactly_once(
    spark, workspace, awkward_dir
):
    requests = load(spark, awkward_dir, "log_requests")
    collector = Collector.inside(workspace)
    collector.load(requests.filter("request_id % 2 = 0"))
    collector.load(requests)
    quarantined = records(collector.quarantine.read())
    assert all(
        row["reject_reason"] == reject_reason(row["body"]) for row in quarantined
    )
    processed_ids = values(collector.queue.read(), "entry_id") + [
        row["request_id"] for row in quarantined
    ]
    assert sorted(processed_ids) == sorted(values(requests, "request_id"))


def test_encoded_event_preserves_nulls_and_uses_unicode_uppercasing(spark):
    body = '{"level": " straße", "service": "", "message": "", "host": "ignored"}'
    requests = make_df(
        spark,
        [{"request_id": 1, "received_at": time_at(0.000123), "body": body}],
        schemas.REQUEST_SCHEMA,
    )
    accepted = submissions.get_accepted_events(submissions.validate_events(requests))
    enriched = submissions.enrich_events(
        accepted,
        F.col("received_at"),
        F.concat(F.lit("node-"), "request_id"),
        "staging",
    )
    assert json.loads(submissions.encode_events(enriched).first().payload) == {
        "timestamp": "2024-01-01T00:00:00.000123",
        "level": " STRASSE",
        "service": "",
        "message": "",
        "trace_id": None,
        "user_id": None,
        "host": "node-1",
        "environment": "staging",
        "metadata": {},
    }


def test_parse_iso_time(spark):
    valid_cases = {
        "2024-01-01": time_at(),
        "2024-01-01T00:01": time_at(60),
        "2024-01-01 00:01Z": time_at(60),
        "2024-01-01T05:31+05:30": time_at(60),
        "2024-01-01T00:00:01-00:30": time_at(1801),
        "2024-01-01T23:59:00+23:59": time_at(),
        "2024-01-01T00:00:01.1": time_at(1.1),
        "2024-01-01T00:00:01." + "9" * 40 + "Z": time_at(1.999),
        "20240101T000001": time_at(1),
        "2024-02-29": datetime(2024, 2, 29),
        "1969-12-31T23:59:59.9999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "1582-10-10": datetime(1582, 10, 10),
        "00010101T000000": datetime(1, 1, 1),
        "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_cases = [
        "",
        "junk",
        "2024",
        "2024-01",
        "10:00:00",
        "20240101",
        "2024-1-1",
        "2023-02-29",
        "20230229T000000",
    ]
    invalid_cases += [
        "15000229T000000",
        "0000-01-01",
        "2024-13-01",
        "2024-01-01Z",
        " 2024-01-01",
        "2024-01-01\n",
        "٢٠٢٤-01-01",
    ]
    invalid_cases += [
        f"2024-01-01{suffix}"
        for suffix in (
            "T",
            "T10",
            "t10:00",
            "T24:00",
            "T10:00:60",
            "T10:00.5",
            "T10:00:00.",
        )
    ]
    invalid_cases += [
        f"2024-01-01T10:00:00{zone}"
        for zone in ("z", "+05", "+0530", "+24:00", "+05:60", " UTC", "ZZ")
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases)
    df = make_df(
        spark,
        ({"text": text} for text in expected),
        schemas.struct(text=schemas.STRING),
    ).repartition(2)
    assert (
        dict(
            values(df.withColumn("time", parse_iso_time(F.col("text"))), "text", "time")
        )
        == expected
    )


def with_metadata(metadata, message="c"):
    return f'{{"level": "a", "service": "b", "message": "{message}", "metadata": {metadata}}}'


def test_valid_events_exceeding_builtin_parser_limits_are_stored_unchanged(
    spark, workspace
):
    metadata_cases = [
        f'{{"deep":{"[" * depth}{"]" * depth}}}'
        for depth in (995, 996, 997, 998, 1100, 50_000)
    ]
    metadata_cases += [
        f'{{"{"k" * 60_000}":1}}',
        f'{{"n":{"7" * 1200}}}',
        f'{{"n":{"7" * 41}}}',
        '{"n":[1e999,-1E-999]}',
    ]
    metadata_cases += ['{"n":1.23456789012345678901e5}', "{}"]
    long_message = "m" * 21_000_000
    bodies = [
        *map(with_metadata, metadata_cases[:-1]),
        with_metadata("{}", long_message),
    ]
    rows = (
        {"request_id": i, "received_at": time_at(), "body": body}
        for i, body in enumerate(bodies)
    )
    collector = Collector.inside(workspace)
    processor = Processor.inside(workspace)
    collector.load(make_df(spark, rows, schemas.REQUEST_SCHEMA))
    processor.load(collector.queue.read())
    assert (
        collector.quarantine.read().isEmpty() and processor.quarantine.read().isEmpty()
    )
    queued = submissions.encoded_events(collector.queue.read())
    assert sorted(values(queued, "request_id", "metadata")) == list(
        enumerate(metadata_cases)
    )
    stored = processor.logs.read().selectExpr("level", "length(message) AS length")
    assert sorted(values(stored, "level", "length")) == [("A", 1)] * (
        len(bodies) - 1
    ) + [("A", len(long_message))]


def test_deeply_nested_invalid_events_get_correct_reject_reason(spark):
    nested_array = "[" * 5000 + "]" * 5000
    reason_by_body = {nested_array: "not_object", nested_array[:-1]: "not_json"}
    reason_by_body |= {
        with_metadata(nested_array): "metadata",
        with_metadata(nested_array + "]"): "not_json",
    }
    requests = make_df(
        spark, ({"body": body} for body in reason_by_body), schemas.REQUEST_SCHEMA
    )
    assert (
        dict(values(submissions.validate_events(requests), "body", "reject_reason"))
        == reason_by_body
    )
    statuses = values(
        entries.decode_entries(queue(spark, reason_by_body)).orderBy("entry_id"),
        "status",
    )
    assert statuses == ["not_object", "not_json", "ok", "not_json"]


def test_json_scanner_matches_strict_parser(damaged_bodies):
    for body in damaged_bodies:
        if reject_reason(body) == "not_json":
            with pytest.raises(ValueError):
                parse_raw_members(body)
        elif reject_reason(body) == "not_object":
            assert parse_raw_members(body) is None
        else:
            assert {
                key: json.loads(raw) for key, raw in parse_raw_members(body).items()
            } == json.loads(body)


def test_long_message_is_not_truncated(spark):
    logs = entries.entries_to_logs(
        queue(spark, [json.dumps({"message": "é" * 3_000_000 + "end"})])
    )
    assert logs.selectExpr("length(message)", "right(message, 3)").first() == (
        3_000_003,
        "end",
    )


def test_applies_defaults_and_type_coercion(spark):
    payloads = [
        "{}",
        '{"level":"x","level":"error","service":"","user_id":42,"message":{"a":[1, true]},"host":null,"Host":"h"}',
    ]
    logs = entries.entries_to_logs(queue(spark, payloads)).orderBy("entry_id")
    assert values(logs, *schemas.LOG_SCHEMA.names) == [
        (time_at(), "INFO", "unknown", "unknown", "dev", "", "", ""),
        (time_at(), "error", "", "unknown", "dev", '{"a":[1,true]}', "", "42"),
    ]


def test_boundary_timestamps_can_be_stored(spark, workspace):
    timestamps = [
        "0001-01-01T00:00+01:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31T23:59-01:00",
    ]
    processor = Processor.inside(workspace)
    entries_df = queue(spark, [json.dumps({"timestamp": ts}) for ts in timestamps])
    processor.load(entries_df)
    micros_expr = "unix_micros(timestamp) AS micros"
    assert_same_rows(
        processor.logs.read().selectExpr(micros_expr),
        entries.entries_to_logs(entries_df).selectExpr(micros_expr),
    )
    assert len(processor.logs.days()) == 4


def test_load_is_idempotent_and_keeps_distinct_entries_with_identical_payloads(
    spark, workspace, tmp_path
):
    processor = Processor.inside(workspace)
    entries_df = queue(spark, ["{}", "{}", "{", None])
    processor.load(entries_df)
    files = set(tmp_path.rglob("event_date=*/*.parquet"))
    processor.load(entries_df)
    assert set(tmp_path.rglob("event_date=*/*.parquet")) == files
    assert processor.logs.read().count() == 2
    quarantined = values(processor.quarantine.read(), "entry_id", "payload", "status")
    assert sorted(quarantined) == [(2, "{", "not_json"), (3, None, "missing")]


def test_load_scans_input_only_once(spark, workspace):
    processor = Processor.inside(workspace)
    read_count = spark.sparkContext.accumulator(0)
    processor.load(queue(spark, ["{}", "{"]))

    @F.udf("string")
    def count_reads(payload):
        read_count.add(1)
        return payload

    processor.load(
        queue(spark, ["{}", "{", "{}", "{"]).withColumn(
            "payload", count_reads("payload")
        )
    )
    assert read_count.value == 4


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    workspace, folder, tmp_path
):
    valid_line = '{"level": "warn", "service": "ü", "message": "", "metadata": {"a": null, "b": {"c": 1}, "a": 2}}'
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "today.jsonl").write_text(
        "\n".join([valid_line, '{"level": "cut', "", valid_line]), encoding="utf-8"
    )
    quarantine = Table.inside(workspace, "bad", BAD_LINE_LAYOUT)
    events = submissions.describe_events(
        read_event_files(folder / "events", quarantine)
    )
    assert values(events, *events.columns) == [("warn", "ü", "", None, None, 2)] * 2
    assert sorted(values(quarantine.read(), "body")) == ["", '{"level": "cut']
    read_event_files(folder / "events", quarantine)
    assert quarantine.read().count() == 2
