"""Log viewer job: compute every dashboard panel for one set of filters, as of the same timestamp."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.functions.clock import to_utc
from logrove.jobs.reports import publish_all
from logrove.operators import rollups
from logrove.operators.alerts import anomaly_summary, hourly_anomaly_stats
from logrove.operators.search import get_recent_anomalies, search_logs
from logrove.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from logrove.sources.location import Location

FEED_ROW_LIMIT = 50

_DISPLAY_SCHEMA = struct(
    panel=STRING,
    row_no=INT,
    point_at=TIMESTAMP,
    service=STRING,
    level=STRING,
    message=STRING,
    row_count=LONG,
    confidence=DOUBLE,
)
_DISPLAY_COLUMN_ALIASES = {
    **dict.fromkeys(("timestamp", "detected_at", "hour_start"), "point_at"),
    **dict.fromkeys(("log_count", "anomaly_count", "total_anomalies"), "row_count"),
    "avg_confidence": "confidence",
}


@dataclass(frozen=True)
class View:
    """User-selected filters. An empty filter matches all rows."""

    service: str = ""
    level: str = ""
    text: str = ""
    hours: int = 1


def refresh_viewer(
    logs: DataFrame,
    alerts: DataFrame,
    output_dir: Location,
    filters: View = View(),
    now: datetime | None = None,
) -> dict[str, DataFrame]:
    """Publish each panel, overwriting the previous refresh, and return the panels read back from storage.

    The log search always starts one hour back, and the alert statistics always cover all services. A lookback
    window that is too long is rejected before anything is written.
    """
    now = to_utc(now)
    alert_stats = hourly_anomaly_stats(alerts, filters.hours, now)
    panels = {
        "services": rollups.list_services(logs),
        "logs": search_logs(
            logs,
            service=filters.service,
            level=filters.level,
            text=filters.text,
            now=now,
        ),
        "stats": rollups.hourly_level_counts(
            logs, service=filters.service, hours=filters.hours, now=now
        ),
        "alerts": get_recent_anomalies(
            alerts,
            service=filters.service,
            hours=filters.hours,
            limit=FEED_ROW_LIMIT,
            now=now,
        ),
        "alert_stats": alert_stats,
        "summary": anomaly_summary(alert_stats),
    }
    return publish_all(panels, output_dir)


def union_panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """Conform all panels to the display schema and union them into one DataFrame."""
    labeled_dfs = (
        df.withColumnsRenamed(_DISPLAY_COLUMN_ALIASES).withColumn("panel", F.lit(name))
        for name, df in panels.items()
    )
    return reduce(DataFrame.union, (df.to(_DISPLAY_SCHEMA) for df in labeled_dfs))
