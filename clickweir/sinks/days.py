"""Result tables partitioned by UTC day, with support for date range backfills."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import DAY, MICROSECOND, add_duration, utc_day
from clickweir.sinks import tables


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"the range of days starts on {self.first}, after its end")

    def events(
        self,
        events: DataFrame,
        before: timedelta | None = timedelta(0),
        after: timedelta | None = timedelta(0),
    ) -> DataFrame:
        """Filter events to this range plus a margin on each side; a ``None`` margin is unbounded.

        The bounds are literals, so they are pushed down to the scan and prune any ``day``
        partitions.
        """
        is_partitioned = "day" in events.columns
        if self.first and before is not None:
            start = _utc_midnight(self.first) - before
            events = events.filter(F.col("ts") >= start)
            if is_partitioned:
                events = events.filter(F.col("day") >= start.date())
        if self.last and after is not None:
            end = _utc_midnight(self.last) + DAY + after - MICROSECOND
            events = events.filter(F.col("ts") <= end)
            if is_partitioned:
                events = events.filter(F.col("day") <= end.date())
        return events.drop("day")


ALL_DAYS = DayRange()


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    day: Column,
    events: DataFrame,
    days: DayRange = ALL_DAYS,
    reach: timedelta = timedelta(0),
) -> DataFrame:
    """Overwrite the partitions in ``days`` with the matching rows of ``df`` and return the table.

    ``df`` is derived from ``events``, each of which affects results up to ``reach`` later. An
    existing partition in the range with no new rows is emptied if the events affect it or the range
    has a start date. Other partitions are preserved, so results outlive their source events.
    """
    spark = df.sparkSession
    dated_df = df.withColumn("day", day)
    if days.first:
        dated_df = dated_df.filter(F.col("day") >= days.first)
    if days.last:
        dated_df = dated_df.filter(F.col("day") <= days.last)
    first = (days.first or date.min).isoformat()
    last = (days.last or date.max).isoformat()
    existing_days = tables.list_partitions(spark, path, "day")
    recomputed_days = {value for value in existing_days if first <= value <= last}
    if recomputed_days and not days.first:
        spans = events.select(utc_day("ts"), utc_day(add_duration("ts", reach))).toDF(
            "since", "to"
        )
        affected_days = spans.distinct().selectExpr(
            "explode(sequence(since, to)) as day"
        )
        recomputed_days.intersection_update(
            tables.get_partition_values(affected_days, "day")
        )
    tables.replace_partitions(dated_df, path, "day", recomputed_days)
    return tables.read_table(spark, path, df.schema)


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)
