"""Run a streaming job over archived input, writing its outputs to a temporary directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.replay import Replay
from clickweir.sources.tables import Table
from clickweir.storage import new_temp_path
from clickweir.streaming.options import BACKLOG, StreamOptions

EntryPoint = Callable[..., DataFrame]


def process_backlog(
    job: EntryPoint, spark: SparkSession, table: Table, data_dir: str
) -> DataFrame:
    """Process the table as a backlog, treating no rows as late, and return the final result."""
    return job(
        spark,
        table.as_source(data_dir),
        new_temp_path(spark, table.name),
        options=BACKLOG,
    )


def replay(
    job: EntryPoint,
    spark: SparkSession,
    table: Table,
    data_dir: str,
    options: StreamOptions = BACKLOG,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the table in ``seq`` order, one job run per delivery, and return the final result."""
    feed = Replay(table.read(spark, data_dir), deliveries)
    output_dir = new_temp_path(spark, table.name)
    results = [
        job(spark, feed.source, output_dir, options=options.for_delivery(is_last))
        for is_last in feed
    ]
    return results[-1]
