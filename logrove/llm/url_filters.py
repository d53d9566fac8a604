"""Judge every web capture by the block and allow lists as they stood when it was fetched. Built-in functions only.

A list entry has a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), a ``category``, the time it was
``listed_at`` and the time it ``expires_at``, or null. A pattern is a host, which includes its subdomains, and
optionally a path, which includes everything below it. Schemes, users, ports, queries, fragments and the case of the
host are ignored on both sides. An IP address matches only itself.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove.llm.frames import join_result_column, unique_column_name
from logrove.sources.workspace import materialize

# Of a pattern's entries with the same time, the one furthest down this list counts.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Each entry as a normalised ``rule`` that holds from ``valid_from`` up to ``valid_to``, where null is never.

    An entry ends when it expires or at its pattern's next entry, whichever is first. Entries without a host, a time
    or a known action are ignored. No task orders more than one day of a rule's entries, or one row for each day.
    """
    usable = entries.filter(
        (_extract_host("pattern") != "") & F.col("action").isin(*ACTIONS)
    ).select(
        F.concat_ws(
            "/", _extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("rule"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp"),
        "action",
        "category",
    )
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    entry = F.max(
        F.struct(precedence, F.isnull("expires_at"), "expires_at", "action", "category")
    ).alias("entry")
    changes = (
        usable.filter("valid_from IS NOT NULL").groupBy("rule", "valid_from").agg(entry)
    )
    changes = changes.withColumn("day", F.to_date("valid_from"))

    openings = changes.groupBy("rule", "day").agg(
        F.min("valid_from").alias("opened_at")
    )
    openings = openings.withColumn(
        "next_opening",
        F.lead("opened_at").over(Window.partitionBy("rule").orderBy("day")),
    )
    next_that_day = F.lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    valid_to = F.least(
        F.coalesce(next_that_day, "next_opening"), "entry.expires_at"
    ).alias("valid_to")
    intervals = changes.join(openings, ["rule", "day"]).select(
        "rule", "entry.action", "entry.category", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def match_url_rules(
    captures: DataFrame, entries: DataFrame, column: str = "verdict"
) -> DataFrame:
    """Add to each row of ``url`` and ``fetched_at`` the interval that decides it, or null if none was active.

    The rule with the longest host decides, and then that with the longest path. A capture without a host or a time
    matches nothing. Repeated rows get the same verdict.

    The as-of join has two steps, so that a much visited host is never multiplied by a long history: each rule's
    calendar gives the last day on which it changed before the fetch, and only that day's intervals are compared.
    """
    intervals = materialize(
        build_validity_intervals(entries).withColumn("day", F.to_date("valid_from")),
        "url-intervals",
    )
    openings = intervals.groupBy("rule", "day").agg(
        F.min("valid_from").alias("opened_at")
    )
    calendars = materialize(
        openings.groupBy("rule").agg(F.collect_list("opened_at").alias("openings")),
        "url-calendars",
    )

    capture = F.struct("url", F.col("fetched_at").cast("timestamp").alias("at"))
    visits = captures.select(capture.alias("capture")).distinct()
    listed = _candidate_rules(visits, calendars).join(calendars, "rule")
    last_change = F.array_max(
        F.filter("openings", lambda opened_at: opened_at <= F.col("capture.at"))
    )
    active = listed.withColumn("day", F.to_date(last_change)).join(
        intervals, ["rule", "day"]
    )
    active = active.filter(
        "valid_from <= capture.at AND (valid_to IS NULL OR capture.at < valid_to)"
    )
    verdict = F.struct("rule", "action", "category", "valid_from", "valid_to")
    verdicts = active.groupBy("capture").agg(
        F.max_by(verdict, F.struct("labels", "segments")).alias("verdict")
    )
    return join_result_column(
        captures, capture, materialize(verdicts, "url-verdicts"), column
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures that were not blocked when they were fetched, with their columns unchanged."""
    verdict = unique_column_name(captures, "verdict")
    return (
        match_url_rules(captures, entries, verdict)
        .filter(f"{verdict}.action IS DISTINCT FROM 'block'")
        .drop(verdict)
    )


def _extract_host(url: str) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".*"))


def _extract_path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _candidate_rules(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Every ``rule`` that would cover a visit: its host's last ``labels`` with its path's first ``segments``.

    None is made that is deeper than all real rules, so an absurdly long URL costs no more than another.
    """
    most_labels, most_segments = rules.agg(
        F.max(F.size(F.split(_extract_host("rule"), r"\."))),
        F.max(F.size(_extract_path_segments("rule"))),
    ).first()
    parsed = visits.select(
        "capture",
        _extract_host("capture.url").alias("host"),
        _extract_path_segments("capture.url").alias("path"),
    )
    own_labels = F.array_size(F.split("host", r"\."))
    suffixes = F.sequence(F.lit(1), F.least(own_labels, F.lit(most_labels or 1)))
    labels = F.explode(
        F.when(F.col("host").rlike(_IP_ADDRESS_PATTERN), F.array(own_labels)).otherwise(
            suffixes
        )
    )
    segments = F.explode(
        F.sequence(F.lit(0), F.least(F.array_size("path"), F.lit(most_segments or 0)))
    )
    depths = parsed.withColumn("labels", labels).withColumn("segments", segments)
    rule = F.expr(
        "concat_ws('/', substring_index(host, '.', -labels), slice(path, 1, segments))"
    )
    return depths.select("capture", "labels", "segments", rule.alias("rule"))
