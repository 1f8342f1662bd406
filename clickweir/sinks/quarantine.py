"""Quarantine malformed lines so that their producers can fix and resend them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.sinks.tables import insert_missing
from clickweir.sources.lines import LineFeed
from clickweir.storage import materialize


def get_provenance_columns(lines: DataFrame) -> list[str]:
    """Return the names of the available columns that identify a line's source."""
    return [name for name in ("file_name", "seq") if name in lines.columns]


def build_quarantine_rows(feed: LineFeed, parsed: DataFrame) -> DataFrame:
    """Select a feed's rejected lines in the quarantine table's schema."""
    feed_name = F.lit(feed.table.name).alias("feed")
    return feed.rejected(parsed).select(
        feed_name, *get_provenance_columns(parsed), "reason", "line"
    )


def quarantine(malformed: DataFrame, path: str) -> None:
    """Append malformed lines to a quarantine table, skipping those already present."""
    insert_missing(malformed, path, get_provenance_columns(malformed), partition="feed")


def parse_and_quarantine(
    feed: LineFeed, lines: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Parse ``lines`` into events. Malformed lines are quarantined, or fail the job if ``strict``.

    The result is materialized, so reusing the events does not read or parse the lines again.
    """
    if strict:
        return materialize(feed.events(lines, strict=True))
    parsed = materialize(feed.storable(feed.parse(lines)))
    quarantine(build_quarantine_rows(feed, parsed), path)
    return feed.accepted(parsed)
