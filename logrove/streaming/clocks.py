"""Stream clocks: the timestamps that advance a stream's watermark.

Only rows can advance the clock, so an idle source sends *heartbeats*: rows that contain only a timestamp.
Heartbeats are excluded from all results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_COLUMN = "enqueued_at"


def stream_clock(logs_df: DataFrame, clock_column: str | None = None) -> Column:
    """Return the timestamp to which each row advances the stream clock, or null if it does not advance it.

    Log producers cannot influence the default clock: it uses the arrival time if the logs have one, and heartbeat
    timestamps otherwise. Pass ``timestamp`` as ``clock_column`` only if the input is known to be sorted by it.
    """
    if clock_column or ARRIVAL_COLUMN in logs_df.columns:
        return F.col(clock_column or ARRIVAL_COLUMN)
    return F.when(F.isnull("service"), F.col("timestamp"))
