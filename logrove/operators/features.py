"""Compute the detector's seven traffic features per service and time window.

Exact features are derived from *facts*. Each log yields three: a count fact for its level and a distinct
fact each for its host and message. Facts are first pre-aggregated by content, which spreads even a heavily
skewed service and minute across the whole cluster. The final aggregation only has to sum the results.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove.functions.clock import (
    MINUTE,
    to_utc,
    timestamp_literal,
    alias_with_watermark,
    period_end,
    period_index,
    add_seconds,
    utc_date,
    utc_hour,
    floor_to_minute,
)
from logrove.functions.numbers import stable_stddev_pop, round_half_even
from logrove.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    hash_columns,
)
from logrove.functions.text import fingerprint
from logrove.operators.rollups import WARN, is_error
from logrove.operators.time_ranges import filter_before
from logrove.schemas import FEATURES
from logrove.settings import DEFAULT_SETTINGS

WINDOW_SECONDS = MINUTE
BURST_SECONDS = 10
LIVE_SLIDE_SECONDS = 5

# The only log columns required to compute features.
LOG_COLUMNS = ("timestamp", "service", "level", "host", "message")

# A window overlaps at most seven burst buckets, so the bucket index modulo seven is unique within it.
# Error facts use that remainder as their kind; the other kinds are numbered after them.
_NUM_BURST_BUCKETS = WINDOW_SECONDS // BURST_SECONDS + 1
_WARN, _OTHER, _HOST, _MESSAGE = range(_NUM_BURST_BUCKETS, _NUM_BURST_BUCKETS + 4)
_FACT_KINDS = range(_MESSAGE + 1)

# Number of windows that fit in one bitmask without reaching the sign bit.
_MASK_BITS = 62

# For distinct facts, high and low hold the two halves of the value's fingerprint.
FACT_COLUMNS = ("kind", "high", "low")
IS_DISTINCT_FACT = f"kind >= {_HOST}"


def message_entropy(unique_messages: Column, total_logs: Column) -> Column:
    """Return a cheap proxy for message entropy: the binary entropy of the ratio of distinct messages to logs."""
    ratio = unique_messages / total_logs
    return round_half_even(
        -ratio * F.log2(ratio + 1e-9) - (1 - ratio) * F.log2(1 - ratio + 1e-9), 4
    )


def _count_fact_kind() -> Column:
    bucket = F.pmod(
        period_index("timestamp", BURST_SECONDS), F.lit(_NUM_BURST_BUCKETS)
    ).cast("int")
    return (
        F.when(is_error(), bucket).when(F.col("level") == WARN, _WARN).otherwise(_OTHER)
    )


def hash_host_and_message(logs: DataFrame) -> DataFrame:
    """Replace ``host`` and ``message`` with 16-byte hashes, which yield the same features in far less space."""
    return logs.withColumns(
        {name: F.struct(*fingerprint(name)) for name in ("host", "message")}
    )


def facts(logs: DataFrame, *keep: Column | str) -> DataFrame:
    """Unpivot each log into three fact rows, with the ``keep`` columns followed by ``FACT_COLUMNS``."""
    count_fact = (_count_fact_kind(), F.expr("0L"), F.expr("0L"))
    host_fact = (F.lit(_HOST), *fingerprint("host"))
    message_fact = (F.lit(_MESSAGE), *fingerprint("message"))
    return logs.select(
        *keep,
        F.stack(F.lit(3), *count_fact, *host_fact, *message_fact).alias(*FACT_COLUMNS),
    )


def _fact_weight() -> Column:
    """Aggregate a group of identical facts into a weight: the row count for count facts, 1 for distinct facts."""
    return F.expr(f"if({IS_DISTINCT_FACT}, 1, count(*)) AS n")


def aggregate_facts(weighted_facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate facts with weight ``n`` into features. Distinct facts must already be deduplicated."""
    sums = [
        F.expr(f"sum(if(kind = {kind}, n, 0)) AS kind_{kind}") for kind in _FACT_KINDS
    ]
    return _derive_features(weighted_facts.groupBy(*keys).agg(*sums)).select(
        *keys, *FEATURES
    )


def _derive_features(sums: DataFrame) -> DataFrame:
    """Derive the features and ``unique_messages`` from one ``kind_N`` column per fact kind."""
    count_cols = [f"kind_{kind}" for kind in range(_HOST)]
    errors = F.expr(" + ".join(count_cols[:_NUM_BURST_BUCKETS]))
    total = F.expr(" + ".join(count_cols))
    unique_messages = F.col(f"kind_{_MESSAGE}")
    return sums.withColumns(
        {
            "error_count": errors,
            "warn_count": F.col(f"kind_{_WARN}"),
            "total_logs": total,
            "error_ratio": errors / total,
            "unique_hosts": F.col(f"kind_{_HOST}"),
            "error_burst": F.greatest(*count_cols[:_NUM_BURST_BUCKETS]),
            "message_entropy": message_entropy(unique_messages, total),
            "unique_messages": unique_messages,
        }
    )


def compute_window_features(logs: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute features per ``service`` and ``window_end`` from batch or streaming logs that have both columns."""
    keys = ("service", "window_end", *extra_keys)
    weighted_facts = (
        facts(logs, *keys).groupBy(*keys, *FACT_COLUMNS).agg(_fact_weight())
    )
    return aggregate_facts(weighted_facts, *keys)


def with_minute_window_end(logs: DataFrame) -> DataFrame:
    """Add ``window_end``: the exclusive end of each log's one-minute tumbling window."""
    return logs.select(
        "*",
        alias_with_watermark(
            logs, "timestamp", period_end("timestamp", MINUTE), "window_end"
        ),
    )


def minute_features(logs: DataFrame) -> DataFrame:
    """Compute one feature vector per service and non-empty one-minute tumbling window."""
    return compute_window_features(with_minute_window_end(logs))


def compute_closed_minute_features(
    logs: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compute ``minute_features`` for the windows that have closed by ``now``."""
    return minute_features(filter_before(logs, floor_to_minute(to_utc(now))))


def current_features(logs: DataFrame, now: datetime | None = None) -> DataFrame:
    """Compute one feature vector per service that logged in the minute before ``now``."""
    now = to_utc(now)
    recent_logs = filter_before(logs, now, timedelta(seconds=WINDOW_SECONDS))
    return compute_window_features(
        recent_logs.withColumn("window_end", timestamp_literal(now))
    )


def windows_per_log(slide_seconds: int) -> int:
    """Return the number of sliding windows that contain each log for a slide of ``slide_seconds``."""
    if slide_seconds < 1 or WINDOW_SECONDS % slide_seconds:
        raise ValueError(f"the slide must divide {WINDOW_SECONDS} seconds")
    return WINDOW_SECONDS // slide_seconds


def sliding_features(
    logs: DataFrame,
    slide_seconds: int = LIVE_SLIDE_SECONDS,
    arrival_col: str | None = None,
) -> DataFrame:
    """Compute one feature vector per service and one-minute sliding window ending on a multiple of ``slide_seconds``.

    If ``arrival_col`` is given, a log counts only in windows that end after its arrival time, which
    reproduces what a live detector would have seen.

    Facts are not duplicated per window. Windows ending within the same clock minute form a block, and as many
    blocks as fit in one bitmask form a span. A fact falls in at most two spans, usually one, and its mask marks
    the windows it counts in within each. Masks are split into blocks only after the facts are pre-aggregated.
    """
    n_slots = windows_per_log(slide_seconds)
    n_blocks = _MASK_BITS // n_slots
    span_logs = _explode_window_spans(
        logs, slide_seconds, arrival_col, n_blocks * n_slots
    )
    if n_slots == 1:
        return compute_window_features(
            span_logs.withColumn("window_end", period_end("timestamp", WINDOW_SECONDS))
        )
    per_block = (
        f"span * {n_blocks} + {i}, shiftright(mask, {i * n_slots}) & {2**n_slots - 1}L"
        for i in range(n_blocks)
    )
    # Distinct facts for the same value OR their masks together. Count facts are summed only if their masks match.
    weighted_facts = (
        facts(span_logs, "service", "span", "mask")
        .withColumn("high", F.expr(f"if({IS_DISTINCT_FACT}, high, mask)"))
        .groupBy("service", "span", *FACT_COLUMNS)
        .agg(F.bit_or("mask").alias("mask"), _fact_weight())
        .selectExpr(
            "service",
            "kind",
            "n",
            f"stack({n_blocks}, {', '.join(per_block)}) AS (block, mask)",
        )
        .filter("mask != 0")
    )
    per_slot = ", ".join(f"sum(n * getbit(mask, {slot}))" for slot in range(n_slots))
    sums = (
        weighted_facts.groupBy("service", "block", "kind")
        .agg(F.expr(f"array({per_slot}) AS per_slot"))
        # Shuffle first: a block's few rows are in different tasks, so partial aggregation would only widen them.
        .repartition("service", "block")
        .groupBy("service", "block")
        .agg(
            *(
                F.expr(f"first(per_slot) FILTER (WHERE kind = {kind}) AS kind_{kind}")
                for kind in _FACT_KINDS
            )
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))))
        .selectExpr(
            "service",
            f"timestamp_seconds((block * {n_slots} + slot + 1) * {slide_seconds}) AS window_end",
            *(f"coalesce(kind_{kind}[slot], 0) AS kind_{kind}" for kind in _FACT_KINDS),
        )
    )
    return _derive_features(sums.filter(f"kind_{_HOST} > 0")).select(
        "service", "window_end", *FEATURES
    )


def _explode_window_spans(
    logs: DataFrame, slide_seconds: int, arrival_col: str | None, width: int
) -> DataFrame:
    """Explode each log into one row per ``span`` of ``width`` windows, with a ``mask`` of the windows it counts in."""
    n_slots = windows_per_log(slide_seconds)
    event_index = period_index("timestamp", slide_seconds)
    first_index = (
        F.greatest(event_index, period_index(arrival_col, slide_seconds))
        if arrival_col
        else event_index
    )
    start_slot = f"greatest(first - span * {width}, 0)"
    end_slot = f"least(beyond - span * {width}, {width})"
    return (
        logs.withColumns({"first": first_index, "beyond": event_index + n_slots})
        .filter("first < beyond")
        .withColumn(
            "span",
            F.expr(
                f"explode(sequence(floor(first / {width}), floor((beyond - 1) / {width})))"
            ),
        )
        .withColumn(
            "mask",
            F.expr(
                f"shiftleft(1L, int({end_slot})) - shiftleft(1L, int({start_slot}))"
            ),
        )
    )


def estimated_minute_features(logs: DataFrame) -> DataFrame:
    """Compute ``minute_features`` with approximate distinct counts, plus ``unique_messages``.

    Uses a single aggregation with bounded state per service and minute, so it is suitable for streaming.
    """
    hosts, messages = (
        estimate_distinct_count(distinct_sketch(column), F.count("*"))
        for column in ("host", "message")
    )
    features = _aggregate_single_pass(
        hash_columns(logs, "host", "message"), hosts, messages
    )
    return features.select("service", "window_end", *FEATURES, "unique_messages")


def compute_count_only_features(logs: DataFrame) -> DataFrame:
    """Compute ``minute_features`` without reading hosts or messages; ``unique_hosts`` and ``message_entropy`` are null."""
    null_count = F.lit(None).cast("long")
    return _aggregate_single_pass(logs, null_count, null_count).select(
        "service", "window_end", *FEATURES
    )


def _aggregate_single_pass(
    logs: DataFrame, hosts: Column, messages: Column
) -> DataFrame:
    counts = (
        F.expr(f"count_if(kind = {kind}) AS kind_{kind}") for kind in range(_HOST)
    )
    by_minute = (
        with_minute_window_end(logs)
        .withColumn("kind", _count_fact_kind())
        .groupBy("service", "window_end")
    )
    return _derive_features(
        by_minute.agg(
            *counts, hosts.alias(f"kind_{_HOST}"), messages.alias(f"kind_{_MESSAGE}")
        )
    )


def bootstrap_features(
    logs: DataFrame,
    now: datetime | None = None,
    hours: int = DEFAULT_SETTINGS.bootstrap_hours,
) -> DataFrame:
    """Compute cold-start training vectors, one per service and minute of the last ``hours``.

    They differ from live vectors in two ways: ``hour_of_day`` is taken from the window start, and
    ``error_burst`` is the total error count.
    """
    minute_start = add_seconds("window_end", -MINUTE)
    return minute_features(
        filter_before(logs, now, timedelta(hours=hours))
    ).withColumns(
        {
            "minute_start": minute_start,
            "hour_of_day": utc_hour(minute_start),
            "error_burst": F.col("error_count"),
        }
    )


def compute_gap_filled_features(
    logs: DataFrame,
    now: datetime | None = None,
    hours: int = DEFAULT_SETTINGS.bootstrap_hours,
) -> DataFrame:
    """Compute minute vectors for the last ``hours``, filling gaps after a service's first log with ``silent`` zeros."""
    now = to_utc(now)
    minute = F.col("minute")
    next_minute = F.lead(minute).over(Window.partitionBy("service").orderBy(minute))
    fill_end = F.coalesce(
        next_minute - 1,
        F.greatest(minute, period_index(timestamp_literal(now), MINUTE)),
    )
    return (
        minute_features(filter_before(logs, now, timedelta(hours=hours)))
        .withColumn("minute", period_index("window_end", MINUTE))
        .withColumn("through", fill_end)
        .withColumn("covered", F.explode(F.sequence(minute, "through")))
        .selectExpr(
            "service",
            f"timestamp_seconds(covered * {MINUTE}) AS window_end",
            "covered > minute AS silent",
            *(f"if(covered > minute, 0, {name}) AS {name}" for name in FEATURES),
        )
    )


def compute_shannon_entropy(logs: DataFrame) -> DataFrame:
    """Compute the exact Shannon entropy of messages per service and minute, alongside the detector's proxy."""
    frequency = F.col("count")
    total_logs = F.sum("count")
    unique_messages = F.count("*")
    entropy = F.log2(total_logs) - F.sum(frequency * F.log2(frequency)) / total_logs
    return (
        with_minute_window_end(logs)
        .groupBy("service", "window_end", *fingerprint("message"))
        .count()
        .groupBy("service", "window_end")
        .agg(
            total_logs.alias("total_logs"),
            unique_messages.alias("unique_messages"),
            F.least(F.greatest(entropy, F.lit(0.0)), F.log2(unique_messages)).alias(
                "shannon_entropy"
            ),
            message_entropy(unique_messages, total_logs).alias("message_entropy"),
        )
    )


def seasonal_profile(logs: DataFrame) -> DataFrame:
    """Compute baseline per-minute traffic statistics by service and hour of day."""
    return (
        compute_count_only_features(logs)
        .groupBy("service", utc_hour("window_end").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_vectors"),
            F.count_distinct(utc_date("window_end")).alias("n_days"),
            F.avg("total_logs").alias("mean_logs"),
            stable_stddev_pop("total_logs").alias("std_logs"),
            F.avg("error_ratio").alias("mean_error_ratio"),
            F.max("error_burst").alias("max_burst"),
        )
    )
