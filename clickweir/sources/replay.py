"""Replay an archived feed, unmodified and in its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.sources.streams import ParquetFolder


class Replay:
    """Writes an archive to a new folder in batches of consecutive ``seq`` ranges.

    A job that reads ``source`` after each batch sees the feed as it originally arrived, which
    shows how a given watermark delay or a restart would have affected its results.
    """

    def __init__(self, archive: DataFrame, deliveries: int = 3):
        if deliveries < 1:
            raise ValueError("a replay needs at least one delivery")
        self._archive = archive
        self._deliveries = deliveries
        self.source = ParquetFolder(
            storage.new_temp_path(archive.sparkSession, "replay")
        )
        storage.make_folder(archive.sparkSession, self.source.path)

    def __iter__(self) -> Iterator[bool]:
        """Write each batch in turn, yielding whether it is the last one."""
        fractions = [(i + 1) / self._deliveries for i in range(self._deliveries)]
        quantiles = self._archive.agg(
            F.percentile_approx("seq", fractions, 1000)
        ).first()[0]
        remaining_df = self._archive
        for upper_bound in (quantiles or [])[:-1]:
            self._deliver(remaining_df.filter(F.col("seq") <= upper_bound))
            remaining_df = remaining_df.filter(F.col("seq") > upper_bound)
            yield False
        self._deliver(remaining_df)
        yield True

    def _deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.source.path)
