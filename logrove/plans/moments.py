"""Default reference timestamps. Exports are static snapshots, so plans need a fixed "now" to be reproducible."""

from datetime import datetime, timezone

NOW = datetime(2025, 6, 12, 12, 30, tzinfo=timezone.utc)
TODAY = NOW.replace(hour=0, minute=0)
