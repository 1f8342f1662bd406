"""Time-based holdout: reserve the most recent days to evaluate a model on unseen data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import DAY, add_duration, window_end


def get_holdout_start(df: DataFrame, days: int, time_column: str = "ts") -> Column:
    """Return the UTC midnight starting the last ``days`` of ``df`` as a constant; null if empty."""
    max_micros = df.agg(F.unix_micros(F.max(time_column))).first()[0]
    return add_duration(
        window_end(F.timestamp_micros(F.lit(max_micros).cast("long")), DAY), -days * DAY
    )
