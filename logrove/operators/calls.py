"""Evaluate recorded query service calls in batch, instead of scanning once per call."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove import schemas
from logrove.execution import checkpoint_dataframe
from logrove.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    period_start,
)
from logrove.functions.text import lower_ascii
from logrove.operators.intervals import OPEN_END, IntervalGrid
from logrove.operators.ranking import top_per_group
from logrove.operators.rollups import count_by_hour
from logrove.operators.search import SEARCH_COLUMNS, newest_first_order
from logrove.settings import (
    DEFAULT_LOOKBACK_HOURS,
    DEFAULT_ROW_LIMIT,
    MAX_LOOKBACK_HOURS,
    MAX_ROW_LIMIT,
    RETENTION_DAYS,
)

LOGS = "logs"
STATS = "stats"
ANOMALIES = "anomalies"

_HOUR_MICROS = HOUR * MICROS_PER_SECOND

# Resolution of the log-scale age buckets: each is about 3% older than the previous one.
_AGE_GROUPS_PER_UNIT = 32

# Bucket size of the shared rollup used to count matches for searches without a text filter.
_COUNT_BUCKET_SECONDS = 5 * MINUTE

# Number of partitions that each call's candidates are split into before the final ranking.
_RANKING_PARTITIONS = 64


def _rejection_reason() -> Column:
    has_limit = F.col("endpoint").isin(LOGS, ANOMALIES)
    exceeds_max_lookback = F.col("endpoint").isin(STATS, ANOMALIES) & (
        F.col("lookback_hours") > MAX_LOOKBACK_HOURS
    )
    return (
        F.when(exceeds_max_lookback, f"look-back above {MAX_LOOKBACK_HOURS} hours")
        .when(has_limit & (F.col("row_limit") < 0), "limit below 0")
        .when(
            has_limit & (F.col("row_limit") > MAX_ROW_LIMIT),
            f"limit above {MAX_ROW_LIMIT}",
        )
    )


def refused_calls(calls: DataFrame, *endpoints: str) -> DataFrame:
    """Return the calls to the given endpoints that have out-of-range arguments, with the rejection ``reason``."""
    with_reasons = calls.filter(F.col("endpoint").isin(*endpoints)).select(
        "call_id", "endpoint", _rejection_reason().alias("reason")
    )
    return with_reasons.filter("reason IS NOT NULL")


def answer_log_searches(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the latest matching logs for each ``logs`` call, ranked by ``row_no``."""
    searches = _get_valid_calls(
        calls,
        LOGS,
        f"coalesce(unix_micros(start_at), unix_micros(called_at) - {_HOUR_MICROS})",
        f"coalesce(unix_micros(end_at) + 1, {OPEN_END})",
        F.expr("upper(coalesce(level, '')) AS wanted_level"),
        lower_ascii(F.expr("coalesce(search_text, '')")).alias("wanted_text"),
    )
    searches_without_text = searches.filter("wanted_text = ''")
    matches_level = F.expr("wanted_level IN ('', level)")
    matches_text = F.expr("contains(folded, wanted_text)")

    def with_lowercase_message(df: DataFrame) -> DataFrame:
        # Keep the column non-nullable, or the optimizer would lowercase each message again just for a null check.
        return df.withColumn("folded", F.coalesce(lower_ascii("message"), F.lit("")))

    def count_matches(grid: IntervalGrid) -> DataFrame:
        logs_in_range = grid.in_reach(logs, "timestamp")
        rollup = logs_in_range.groupBy(
            period_index("timestamp", _COUNT_BUCKET_SECONDS), "service", "level"
        ).agg(
            F.count("*").alias("matches"),
            F.min("timestamp").alias("timestamp"),
            F.max("timestamp").alias("newest"),
        )
        joined_rollup = _join_calls(
            grid, rollup, "timestamp", grid.spread(searches_without_text)
        )
        joined_logs = _join_calls(
            grid,
            with_lowercase_message(logs),
            "timestamp",
            grid.spread(searches.filter("wanted_text != ''")),
        )
        count_dfs = (
            joined_rollup.filter(matches_level).filter(
                "unix_micros(newest) < until_micros"
            ),
            # Buckets only partly in range are not counted, so a search below its limit must scan back to its start.
            searches_without_text.selectExpr(
                "*", "timestamp_micros(from_micros) AS timestamp", "0 AS matches"
            ),
            joined_logs.filter(matches_level & matches_text).withColumn(
                "matches", F.lit(1)
            ),
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        )

    def fetch_matches(grid: IntervalGrid, call_intervals: DataFrame) -> DataFrame:
        candidate_logs = with_lowercase_message(
            grid.in_cells_of(call_intervals, logs, "timestamp")
        )
        return _join_calls(
            grid, candidate_logs, "timestamp", grid.spread(call_intervals)
        ).filter(matches_level & matches_text)

    return _get_latest_per_call(searches, SEARCH_COLUMNS, count_matches, fetch_matches)


def answer_anomaly_calls(calls: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the latest alerts for each ``anomalies`` call, ranked by ``row_no``."""
    anomaly_calls = _get_lookback_calls(calls, ANOMALIES)

    def fetch_matches(
        grid: IntervalGrid, call_intervals: DataFrame = anomaly_calls
    ) -> DataFrame:
        return _join_calls(
            grid, alerts, "detected_at", grid.spread(call_intervals)
        ).withColumn("matches", F.lit(1))

    return _get_latest_per_call(
        anomaly_calls, schemas.ALERT_SCHEMA.names, fetch_matches, fetch_matches
    )


def answer_stats_calls(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Return log counts by hour and level for each ``stats`` call.

    Full hours are read from a rollup shared by all calls. Only partially covered hours are counted
    from the raw logs.
    """
    valid_calls = _get_lookback_calls(calls, STATS)
    grid = IntervalGrid.measure(
        valid_calls, HOUR, "called_micros", MAX_LOOKBACK_HOURS * HOUR
    )
    call_hours = grid.spread(valid_calls)
    is_full_hour = F.expr(
        f"from_micros <= cell * {_HOUR_MICROS} AND (cell + 1) * {_HOUR_MICROS} <= until_micros"
    )
    hourly_rollup = count_by_hour(grid.in_reach(logs, "timestamp"), "service", "level")
    full_hours = _join_calls(
        grid, hourly_rollup, "hour_start", call_hours.filter(is_full_hour)
    )
    partial_hours = _join_calls(
        grid, logs, "timestamp", call_hours.filter(~is_full_hour)
    ).withColumns(
        {"hour_start": period_start("timestamp", HOUR), "log_count": F.lit(1)}
    )
    group_cols = ["call_id", "hour_start", "level"]
    counts = full_hours.select(*group_cols, "log_count").unionByName(
        partial_hours.select(*group_cols, "log_count")
    )
    return counts.groupBy(group_cols).agg(F.sum("log_count").alias("log_count"))


def _get_valid_calls(
    calls: DataFrame,
    endpoint: str,
    from_micros: str,
    until_micros: str,
    *filter_cols: Column,
) -> DataFrame:
    """Return an endpoint's valid calls as intervals, with defaults applied. An empty ``wanted_service`` matches all."""
    return (
        calls.filter((F.col("endpoint") == endpoint) & _rejection_reason().isNull())
        .select(
            "call_id",
            F.expr("unix_micros(called_at) AS called_micros"),
            F.expr(f"{from_micros} AS from_micros"),
            F.expr(f"{until_micros} AS until_micros"),
            F.expr("coalesce(service, '') AS wanted_service"),
            F.expr(f"coalesce(row_limit, {DEFAULT_ROW_LIMIT}) AS row_limit"),
            *filter_cols,
        )
        .filter("from_micros < until_micros")
    )


def _get_lookback_calls(calls: DataFrame, endpoint: str) -> DataFrame:
    hours_expr = f"greatest(coalesce(lookback_hours, {DEFAULT_LOOKBACK_HOURS}), 0)"
    return _get_valid_calls(
        calls,
        endpoint,
        f"unix_micros(called_at) - {hours_expr} * {_HOUR_MICROS}",
        "unix_micros(called_at)",
    )


def _join_calls(
    grid: IntervalGrid, df: DataFrame, time_col: str, call_cells: DataFrame
) -> DataFrame:
    """Join each row to the calls for its service and, using an empty join key, to the calls for all services."""
    probe_df = df.withColumn(
        "scope", F.expr("explode(if(service = '', array(''), array('', service)))")
    )
    return grid.join(probe_df, time_col, call_cells, F.expr("scope = wanted_service"))


def _get_latest_per_call(
    calls: DataFrame,
    columns: list[str],
    count_matches: Callable[[IntervalGrid], DataFrame],
    fetch_matches: Callable[[IntervalGrid, DataFrame], DataFrame],
) -> DataFrame:
    """Return the latest ``row_limit`` matching rows for each call, in two passes.

    A broad call may match most of the table, yet returns at most a thousand rows. The first pass therefore only
    counts ``matches`` by age to find each call's cutoff time, and the second fetches and ranks the rows from that
    cutoff on. Undercounting in the first pass is safe, as it only widens the range of the second.
    Ages are bucketed on a log scale, which gives fine resolution for the recent rows that satisfy a high-volume
    call and few buckets however long the range is.
    """
    time_col = columns[0]
    grid = IntervalGrid.measure(calls, HOUR, "called_micros", RETENTION_DAYS * DAY)
    age_millis = (
        f"((least(called_micros, until_micros) - unix_micros({time_col})) / 1000)"
    )
    age_group = F.expr(
        f"floor(signum({age_millis}) * ln(1 + abs({age_millis})) * {_AGE_GROUPS_PER_UNIT}) AS age_group"
    )
    cumulative_matches = F.sum("matches").over(
        Window.partitionBy("call_id").orderBy("age_group")
    )
    cutoffs = (
        count_matches(grid)
        .groupBy("call_id", "row_limit", age_group)
        .agg(F.sum("matches").alias("matches"), F.min(time_col).alias("oldest"))
        .withColumn("newer_matches", cumulative_matches - F.col("matches"))
        .filter("newer_matches < row_limit")
        .groupBy("call_id")
        .agg(F.expr("unix_micros(min(oldest)) AS needed_from"))
    )
    narrowed_calls = calls.join(cutoffs, "call_id").withColumn(
        "from_micros", F.greatest("from_micros", "needed_from")
    )
    candidates = fetch_matches(grid, checkpoint_dataframe(narrowed_calls)).withColumn(
        "part", F.spark_partition_id() % _RANKING_PARTITIONS
    )
    sort_order = newest_first_order(columns)
    top_per_partition = top_per_group(
        candidates, ["call_id", "part"], sort_order, MAX_ROW_LIMIT
    ).filter("row_no <= row_limit")
    ranked = top_per_group(
        top_per_partition, ["call_id"], sort_order, MAX_ROW_LIMIT
    ).filter("row_no <= row_limit")
    return ranked.select("call_id", "row_no", *columns)
