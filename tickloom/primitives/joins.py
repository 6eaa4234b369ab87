"""Join planning for inputs whose size Spark cannot estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.tickloom.broadcastRows"

_DEFAULT_BROADCAST_ROWS = 500_000
_NARROW_ROW_BYTES = 128


def is_broadcastable(df: DataFrame, bounded_by: DataFrame | None = None) -> bool:
    """Return whether ``df`` is within the broadcast row limit, weighting wide rows by their schema-estimated size.

    ``bounded_by`` must have at least as many rows as ``df``. It is counted first as a cheaper upper bound.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    width_factor = max(df._jdf.schema().defaultSize() / _NARROW_ROW_BYTES, 1)
    return any(
        candidate_df.count() * width_factor <= max_rows
        for candidate_df in (bounded_by, df)
        if candidate_df is not None
    )


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``. Larger inputs are shuffled, and AQE splits skewed partitions."""
    return F.broadcast(df) if is_broadcastable(df, bounded_by) else df
