"""The operations dashboard: six panels over one time range, all computed as of the same timestamp."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from logrove.functions.clock import to_utc
from logrove.jobs.reports import publish_all
from logrove.operators import rollups
from logrove.operators.alerts import confidence_series, incident_timeline
from logrove.operators.time_ranges import between
from logrove.sources.location import Location

# The (time, label, value) SQL expressions plotted by each panel.
_PANEL_PLOT_COLUMNS = {
    "volume": ("minute_start", "NULL", "volume"),
    "error_rate": ("minute_start", "NULL", "error_rate"),
    "confidence": ("detected_at", "NULL", "confidence"),
    "health": ("NULL", "NULL", "is_up"),
    "top_errors": ("NULL", "message", "error_count"),
    "timeline": ("detected_at", "incident_type", "confidence"),
}


def refresh_dashboard(
    logs_df: DataFrame,
    alerts_df: DataFrame,
    output_dir: Location,
    now: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> dict[str, DataFrame]:
    """Write each panel to its own subdirectory, overwriting the previous refresh, and return the stored panels."""
    now = to_utc(now)
    recent_logs_df = between(logs_df, now - lookback, now)
    recent_alerts_df = between(alerts_df, now - lookback, now, "detected_at")
    panels = {
        "volume": rollups.volume_per_minute(recent_logs_df),
        "error_rate": rollups.error_rate_per_minute(recent_logs_df),
        "confidence": confidence_series(recent_alerts_df),
        "health": rollups.compute_service_health(logs_df, now, include_silent=False),
        "top_errors": rollups.top_error_messages(recent_logs_df),
        "timeline": incident_timeline(recent_alerts_df),
    }
    return publish_all(panels, output_dir)


def union_plot_points(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels in long format, with columns ``panel``, ``point_at``, ``service``, ``detail`` and ``figure``."""
    point_dfs = (
        panels[name].selectExpr(
            f"'{name}' AS panel",
            f"timestamp({time_expr}) AS point_at",
            "service",
            f"string({label_expr}) AS detail",
            f"double({value_expr}) AS figure",
        )
        for name, (time_expr, label_expr, value_expr) in _PANEL_PLOT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, point_dfs)
