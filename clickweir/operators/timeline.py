"""Skew-aware window aggregates over each key's preceding or following rows.

A window function sorts all rows of a key in one task. A ``Timeline`` first splits hot keys into
ranges at sampled boundaries and runs the window per range. Contributions from other ranges come
from one summary row per range, and there are at most ``2 * skew.MAX_DRAWS`` such rows.
Without hot keys this is a plain window function with a single shuffle.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickweir.operators.skew import (
    POSITION_JSON_OPTIONS,
    sample_hot_keys,
    key_hash,
    position,
)
from clickweir.storage import materialize

EVENT_ORDER = ("ts", "seq")

_RANGE_ID_COLUMN = "_stretch"


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over the rows preceding or following each row."""

    value: Column

    def fold(self, values: Column) -> Column:
        """Aggregate values that are ordered from farthest to nearest."""
        raise NotImplementedError

    def summarize(
        self, sort_key: Column, nearest_by: Callable[[Column, Column], Column]
    ) -> Column:
        """Aggregate a whole range, whose rows may be in any order."""
        return self.fold(self.value)

    def merge(self, current_range: Column, other_ranges: Column) -> Column:
        """Combine the result within a row's range with that of the ranges before or after it."""
        raise NotImplementedError


class NearestNonNull(Measure):
    """The nearest non-null value."""

    def fold(self, values):
        return F.last(values, ignorenulls=True)

    def summarize(self, sort_key, nearest_by):
        return nearest_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def merge(self, current_range, other_ranges):
        return F.coalesce(current_range, other_ranges)


class Max(Measure):
    """The largest value."""

    def fold(self, values):
        return F.max(values)

    def merge(self, current_range, other_ranges):
        return F.greatest(current_range, other_ranges)


class Min(Measure):
    """The smallest value."""

    def fold(self, values):
        return F.min(values)

    def merge(self, current_range, other_ranges):
        return F.least(current_range, other_ranges)


class Sum(Measure):
    """The sum of integers, or the count of true values; 0 if there are none."""

    def fold(self, values):
        return F.sum(values.cast("long"))

    def merge(self, current_range, other_ranges):
        return F.zeroifnull(current_range) + F.zeroifnull(other_ranges)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted by the ``order`` columns."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_hot: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        merge_ties: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Timeline":
        """Build a timeline, reading ``df`` twice: to find hot keys, then to sort or materialize it.

        Rows with equal sort keys cannot be split across ranges. If ties are possible,
        ``merge_ties`` must merge them into one row without changing the result. It is applied only
        if ties are frequent enough to appear in the sample.
        """
        if merge_ties:
            id_cols = [F.monotonically_increasing_id()]
        else:
            # Sampling by seq alone lets Spark filter out lines before parsing them.
            id_cols = ["seq"] if order == EVENT_ORDER else [*keys, *order]
        samples_by_key = sample_hot_keys(df, keys, id_cols, order)
        if not samples_by_key:
            return cls.unsplit(df, keys, order)
        boundary_counts = Counter(
            boundary for samples in samples_by_key.values() for boundary in samples
        )
        if merge_ties and boundary_counts.total() > len(boundary_counts):
            df = materialize(merge_ties(df))
        is_hot = key_hash(keys).isin(list(samples_by_key))
        df = materialize(
            _with_range_id(
                df, F.when(is_hot, position(keys, order)), list(boundary_counts)
            )
        )
        return cls(df, tuple(keys), tuple(order), is_hot)

    @classmethod
    def unsplit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline from rows that are known to have no hot keys."""
        return cls(df, tuple(keys), tuple(order), None)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_RANGE_ID_COLUMN)

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns for later measures. Key and order columns must not be replaced."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def in_tasks(self, num_partitions: int) -> "Timeline":
        """Repartition so that the sort runs in ``num_partitions`` tasks, overriding Spark's choice."""
        partition_cols = (
            self._keys if self._is_hot is None else (*self._keys, _RANGE_ID_COLUMN)
        )
        return replace(
            self, _rows=self._rows.repartition(num_partitions, *partition_cols)
        )

    def before(self, **measures: Measure) -> "Timeline":
        """Add each measure over the key's preceding rows, excluding the current row."""
        return self._scan(measures, F.asc, F.max_by)

    def after(self, **measures: Measure) -> "Timeline":
        """Add each measure over the key's following rows, excluding the current row."""
        return self._scan(measures, F.desc, F.min_by)

    def _scan(
        self, measures: dict[str, Measure], direction: Callable, nearest_by: Callable
    ):
        df, partition_cols = self._rows, self._keys
        other_ranges = dict.fromkeys(measures, F.lit(None))
        if self._is_hot is not None:
            partition_cols = (*self._keys, _RANGE_ID_COLUMN)
            summaries = F.broadcast(
                self._beyond_each_stretch(measures, direction, nearest_by)
            )
            df = df.join(
                summaries, F.struct(*partition_cols) == F.col("_owner"), "left"
            )
            other_ranges = {name: F.col("_beyond")[name] for name in measures}
        window = _preceding_window(partition_cols, self._order, direction)
        results = {
            name: measure.merge(
                measure.fold(measure.value).over(window), other_ranges[name]
            )
            for name, measure in measures.items()
        }
        return replace(self, _rows=df.withColumns(results).drop("_owner", "_beyond"))

    def _beyond_each_stretch(self, measures, direction, nearest_by) -> DataFrame:
        """For each range of a hot key, compute the measures over all prior ranges in scan order."""
        sort_key = F.struct(*self._order)
        range_summaries = (
            self._rows.filter(self._is_hot)
            .groupBy(*self._keys, _RANGE_ID_COLUMN)
            .agg(
                *(
                    m.summarize(sort_key, nearest_by).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        window = _preceding_window(
            [key_hash(self._keys), *self._keys], [_RANGE_ID_COLUMN], direction
        )
        other_ranges = (
            m.fold(F.col(name)).over(window).alias(name) for name, m in measures.items()
        )
        join_key = F.struct(*self._keys, _RANGE_ID_COLUMN)
        return materialize(
            range_summaries.select(
                join_key.alias("_owner"), F.struct(*other_ranges).alias("_beyond")
            )
        )


def _preceding_window(
    partition_cols: Sequence, order: Sequence[str], direction: Callable
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_range_id(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Add each row's range ID: the number of ascending ``boundaries`` at or before its sort key.

    This is a binary search with one projection per level. Unlike a search with higher-order
    functions, it supports Spark's code generation.
    """
    columns = df.columns
    df = df.select("*", sort_key.alias("_place"), F.lit(0).alias(_RANGE_ID_COLUMN))
    array_type = ArrayType(df.schema["_place"].dataType)
    for stride in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        pivots_json = F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]")
        pivot = F.get(
            F.from_json(pivots_json, array_type, POSITION_JSON_OPTIONS),
            _RANGE_ID_COLUMN,
        )
        next_range_id = (
            f"2 * {_RANGE_ID_COLUMN} + if(_pivot <= _place, 1, 0) as {_RANGE_ID_COLUMN}"
        )
        df = df.withColumn("_pivot", pivot).selectExpr(
            *columns, "_place", next_range_id
        )
    return df.drop("_place")
