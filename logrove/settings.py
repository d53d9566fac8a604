"""Application limits and default settings."""

from dataclasses import dataclass

RETENTION_DAYS = 30

# A service with no logs for this long is considered down.
HEALTH_TIMEOUT_SECONDS = 300

DEFAULT_ROW_LIMIT = 100
MAX_ROW_LIMIT = 1000
DEFAULT_LOOKBACK_HOURS = 24
MAX_LOOKBACK_HOURS = 168


@dataclass(frozen=True)
class DetectorSettings:
    """Training and alerting parameters for the anomaly detector. History sizes are measured in feature vectors."""

    min_points: int = 20
    history_size: int = 1440
    seasonal_history_size: int = 60
    refit_every: int = 60
    bootstrap_hours: int = 24
    global_trees: int = 150
    seasonal_trees: int = 100
    seed: int = 42
    min_confidence: float = 25.0

    def __post_init__(self) -> None:
        if (
            not 2
            <= self.min_points
            <= min(self.history_size, self.seasonal_history_size)
        ):
            raise ValueError(
                "min_points must be at least 2 and fit into both histories"
            )
        if (
            min(
                self.refit_every,
                self.bootstrap_hours,
                self.global_trees,
                self.seasonal_trees,
            )
            < 1
        ):
            raise ValueError(
                "refit_every, bootstrap_hours and the tree counts must be positive"
            )


DEFAULT_SETTINGS = DetectorSettings()
