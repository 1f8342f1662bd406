"""Model training outputs. Each run has its own folder, so earlier models remain usable."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickweir.sinks.tables import read_table, create_small_dataframe

logger = logging.getLogger(__name__)


class RunFolder:
    """The output folder of one training run: ``<output>/<UTC start time>``."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"

    def path(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return f"{self._folder}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        df.write.parquet(self.path(name))
        return read_table(self._spark, self.path(name), df.schema)

    def report(self, metrics: dict[str, float | None]) -> None:
        """Log the model's evaluation metrics and write them to the ``quality`` table."""
        logger.info("quality of %s: %s", self._folder, metrics)
        rows = [
            (name, None if value is None else float(value))
            for name, value in metrics.items()
        ]
        self.store(
            "quality",
            create_small_dataframe(self._spark, rows, "figure string, value double"),
        )
