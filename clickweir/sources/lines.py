"""Parse the three raw feeds into typed events, tagging malformed lines with a rejection reason."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.text import (
    WHITESPACE,
    epoch_time,
    format_template,
    integer,
    log_time,
    trim_whitespace,
    zone_offset_seconds,
)
from clickweir.sources.tables import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    ORDER_FILE_LINES,
    Table,
)


@dataclass(frozen=True)
class LineFormat:
    """The expressions that split a line into ``fields`` and parse their values."""

    fields: Column
    min_fields: int
    ids: dict[str, Column]
    time_text: Column
    read_time: Callable[[Column], Column]
    unchecked: dict[str, Column]

    @cached_property
    def checked(self) -> Column:
        """A struct of the values that require validation: the IDs and the timestamp."""
        values = self.ids | {"ts": self.read_time(F.col("time_text"))}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    @cached_property
    def reason(self) -> Column:
        """A line's first validation error, or null if it is valid.

        Expects the fields of ``checked`` to be available as top-level columns.
        """
        line = F.col("line")
        short_reason = F.when(trim_whitespace(line) == "", "empty").otherwise(
            "too_few_fields"
        )
        reason = F.when(line.isNull(), "empty").when(
            F.size("fields") < self.min_fields, short_reason
        )
        for name in self.ids:
            reason = reason.when(F.col(name).isNull(), "bad_id")
        return reason.when(F.col("ts").isNull(), "bad_time")


@dataclass(frozen=True)
class LineFeed:
    """A feed of raw lines, defined by its archive table, event columns and line format.

    Extra input columns, such as ``seq``, are passed through to both events and rejected lines.
    """

    table: Table
    columns: tuple[str, ...]
    layout: Callable[[], LineFormat]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add typed columns and a rejection ``reason``, which is null for valid lines."""
        line_format = self.layout()
        # Filters are not pushed through a generator, so these one-row generators keep the
        # optimizer from repeating the split and the casts in every later predicate.
        split_df = lines.select(
            "*", F.explode(F.array(line_format.fields)).alias("fields")
        )
        split_df = split_df.withColumn("time_text", line_format.time_text)
        typed_df = split_df.select(
            "*", F.inline(F.array(line_format.checked))
        ).withColumns(line_format.unchecked)
        return typed_df.select(
            *lines.columns, *self.columns, line_format.reason.alias("reason")
        )

    def storable(self, parsed: DataFrame) -> DataFrame:
        """Null out the raw text of valid lines, which is not needed after parsing."""
        return parsed.withColumn("line", F.expr("nvl2(reason, line, null)"))

    def accepted(self, parsed: DataFrame, strict: bool = False) -> DataFrame:
        """Return the valid events in ``parsed``. If ``strict``, a malformed line fails the job."""
        columns = [name for name in parsed.columns if name not in ("line", "reason")]
        is_valid = F.col("reason").isNull()
        if not strict:
            return parsed.filter(is_valid).select(*columns)
        origin = F.struct(
            *(name for name in parsed.columns if name not in self.columns)
        )
        error = format_template(
            f"malformed line in {self.table.name}: {{origin}}", origin=F.to_json(origin)
        )
        event = F.when(is_valid, F.struct(*columns)).otherwise(F.raise_error(error))
        return parsed.select(F.inline(F.array(event)))

    def rejected(self, parsed: DataFrame) -> DataFrame:
        """Return the malformed lines with their original text and rejection reason."""
        return parsed.filter(F.col("reason").isNotNull()).drop(*self.columns)

    def events(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse ``lines`` and return the valid ones as typed events."""
        return self.accepted(self.parse(lines), strict)

    def read(
        self, spark: SparkSession, data_dir: str, landed: bool = False
    ) -> DataFrame:
        """Read typed events from the archive table, or from a landed table including ``day``."""
        if landed:
            return spark.read.parquet(f"{data_dir}/events")
        return self.events(self.table.read(spark, data_dir))


def _get_field(index: int | Column) -> Column:
    return F.get("fields", index)


@cache
def _clickstream_format() -> LineFormat:
    """Return the format ``user,item,category,behavior,epoch seconds``; extra fields are ignored."""
    return LineFormat(
        fields=F.split("line", ",", 6),
        min_fields=5,
        ids={
            "user_id": integer(_get_field(0)),
            "item_id": integer(_get_field(1)),
            "category_id": integer(_get_field(2), "int"),
        },
        time_text=_get_field(4),
        read_time=epoch_time,
        unchecked={"behavior": trim_whitespace(_get_field(3))},
    )


@cache
def _web_log_format() -> LineFormat:
    """Return the format ``ip user - time offset [server] method url``; the server is optional."""
    method_index = F.when(F.size("fields") >= 8, 6).otherwise(5)
    offset = zone_offset_seconds(trim_whitespace(_get_field(4)))
    return LineFormat(
        fields=F.split(F.rtrim(F.col("line"), F.lit(WHITESPACE)), " ", 9),
        min_fields=7,
        ids={},
        time_text=trim_whitespace(_get_field(3)),
        read_time=log_time,
        unchecked={
            "ip": trim_whitespace(_get_field(0)),
            "user_id": trim_whitespace(_get_field(1)),
            "zoned_ts": F.timestamp_seconds(F.unix_seconds("ts") - offset),
            "method": trim_whitespace(_get_field(method_index)),
            "url": trim_whitespace(_get_field(method_index + 1)),
        },
    )


@cache
def _order_format() -> LineFormat:
    """Return the format ``order,event type,transaction,epoch seconds``; extra fields are ignored."""
    return LineFormat(
        fields=F.split("line", ",", 5),
        min_fields=4,
        ids={"order_id": integer(_get_field(0))},
        time_text=_get_field(3),
        read_time=epoch_time,
        unchecked={
            "event_type": trim_whitespace(_get_field(1)),
            "tx_id": trim_whitespace(_get_field(2)),
        },
    )


CLICKSTREAM = LineFeed(
    BEHAVIOR_LINES,
    ("user_id", "item_id", "category_id", "behavior", "ts"),
    _clickstream_format,
)
WEB_LOG = LineFeed(
    ACCESS_LINES, ("ip", "user_id", "ts", "zoned_ts", "method", "url"), _web_log_format
)
ORDER_FILES = LineFeed(
    ORDER_FILE_LINES, ("order_id", "event_type", "tx_id", "ts"), _order_format
)

LINE_FEEDS = (CLICKSTREAM, WEB_LOG, ORDER_FILES)
