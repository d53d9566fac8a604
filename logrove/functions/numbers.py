"""Column expressions for rounding, standard deviation and severity bucketing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as a double with ties to even. Adding 0.0 normalizes negative zero."""
    scale = 10.0**decimals
    return F.rint(value.cast("double") * scale) / scale + 0.0


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or 0 if ``total`` is 0."""
    return F.coalesce(
        round_half_even(F.try_divide(part, total) * 100, decimals), F.lit(0.0)
    )


def stable_stddev_pop(column: str) -> Column:
    """Compute the population standard deviation of a group, returning exactly 0 when all values are equal."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))


class SeverityBands(NamedTuple):
    """Three severity bands. ``cuts`` holds the inclusive lower bounds of the middle and high bands."""

    cuts: tuple[float, float]
    labels: tuple[str, str, str]

    def of(self, value: Column) -> Column:
        """Return the label of the band that contains the value."""
        low, medium, high = self.labels
        return (
            F.when(value >= self.cuts[1], high)
            .when(value >= self.cuts[0], medium)
            .otherwise(low)
        )


# Colour thresholds for the dashboard and the alert feed.
ERROR_RATE_BANDS = SeverityBands((5, 20), ("green", "yellow", "red"))
ERROR_COUNT_BANDS = SeverityBands((10, 50), ("yellow", "orange", "red"))
CONFIDENCE_BANDS = SeverityBands((40, 75), ("yellow", "orange", "red"))
SEVERITY_BANDS = SeverityBands((40, 75), ("low", "medium", "high"))
