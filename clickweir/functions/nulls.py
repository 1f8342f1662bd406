"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in columns))
