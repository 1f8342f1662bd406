"""Mergeable, bounded-size sketches for approximate distinct counts of IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hll_sketch(id_column: str) -> Column:
    """Aggregate IDs into a HyperLogLog sketch of at most 16 KB, with a standard error of 0.8%."""
    return F.hll_sketch_agg(id_column, 14)


def theta_sketch(id_column: str) -> Column:
    """Aggregate IDs into a Theta sketch of at most 256 KB, which also supports intersection.

    It is exact up to 32,768 IDs and has a standard error of 0.55% above that.
    """
    return F.theta_sketch_agg(id_column, 15)
