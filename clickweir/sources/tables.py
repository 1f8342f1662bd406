"""The shop's source tables and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.streams import ParquetFolder


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` under a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def as_source(self, data_dir: str) -> ParquetFolder:
        """Return the table as a streaming source."""
        return ParquetFolder(self.path(data_dir))


# ``seq`` is a row's sequence number: unique within its feed and increasing in arrival order.
MESSAGE_SCHEMA = "seq bigint, received_at timestamp, line string"

BEHAVIOR_LINES = Table("behavior_lines", MESSAGE_SCHEMA)
ACCESS_LINES = Table("access_lines", MESSAGE_SCHEMA)
ORDER_FILE_LINES = Table(
    "order_file_lines", "seq bigint, file_name string, line string"
)
BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
)
MARKETING_EVENTS = Table(
    "marketing_events", "user_id string, behavior string, channel string, ts timestamp"
)
AD_CLICK_EVENTS = Table(
    "ad_click_events",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp",
)
AD_USER_LABELS = Table(
    "ad_user_labels", "user_id bigint, is_fraud boolean, holdout boolean"
)
LOGIN_EVENTS = Table(
    "login_events",
    "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
)
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)
