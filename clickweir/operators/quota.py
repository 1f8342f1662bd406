"""Daily quota per key: events within the limit pass, the next one alerts and the rest are dropped.

Events are ordered by ``ts`` and ``seq``, and counts reset at UTC midnight, so a replay assigns
the same statuses as the live run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import utc_day
from clickweir.operators.ranking import top_n
from clickweir.operators.timeline import EVENT_ORDER, Timeline, Sum

PASS, ALERT, DROP, INVALID = STATUSES = ("pass", "alert", "drop", "invalid")


@dataclass(frozen=True)
class DailyQuota:
    """A quota of at most ``limit`` events per key and UTC day."""

    keys: Sequence[str]
    limit: int

    def __post_init__(self):
        if self.limit < 0:
            raise ValueError("a quota cannot be negative")

    @property
    def account(self) -> list[str]:
        """The grouping columns that the quota is tracked by."""
        return [*self.keys, "day"]

    def countable(self, events: DataFrame) -> DataFrame:
        """Filter to events with a non-null key and timestamp, and add their UTC ``day``."""
        return events.filter(known(*self.keys, "ts")).withColumn("day", utc_day("ts"))

    def tag(self, events: DataFrame) -> DataFrame:
        """Add each event's ``status`` and its row ``number`` within its key and day."""
        timeline = Timeline.of(self.countable(events), self.account)
        numbered_events = timeline.before(earlier=Sum(F.lit(1))).rows
        invalid_events = events.filter(~known(*self.keys, "ts"))
        return (
            numbered_events.select(*events.columns, F.expr("earlier + 1 as number"))
            .unionByName(invalid_events, allowMissingColumns=True)
            .withColumn("status", self._status())
        )

    def admit(self, events: DataFrame) -> DataFrame:
        """Return only the events that pass or alert, with the columns of ``tag`` plus ``day``.

        Each input task truncates hot keys to the quota before the shuffle.
        """
        earliest_events = top_n(
            self.countable(events), self.account, EVENT_ORDER, self.limit + 1
        )
        return self.judge(
            earliest_events.withColumn("number", F.expr("bigint(rank)")).drop("rank")
        )

    def judge(self, events: DataFrame) -> DataFrame:
        """Add ``status`` based on each event's ``number``, keeping those that pass or alert."""
        return events.filter(f"number <= {self.limit + 1}").withColumn(
            "status", self._status()
        )

    def _status(self) -> Column:
        row_number = F.col("number")
        return (
            F.when(row_number.isNull(), INVALID)
            .when(row_number <= self.limit, PASS)
            .when(row_number == self.limit + 1, ALERT)
            .otherwise(DROP)
        )
