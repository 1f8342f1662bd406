"""Streaming sources: a Kafka topic, a Parquet directory or a directory of text files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir import storage
from clickweir.functions.text import parse_epoch_millis
from clickweir.sources.text import add_sequence_numbers

_PARTITION_BITS = 16


class Source(Protocol):
    """Interface for sources that a job can read as a stream."""

    batch_limit: int | None
    """Maximum files or messages per micro-batch. If None, a batch reads all available input."""

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""


@dataclass(frozen=True)
class ParquetFolder:
    """Source that reads each new Parquet file once. The path may be a directory or a single file."""

    path: str
    batch_limit: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        # Spark's file source only accepts a single file when it is given as a glob.
        parent_dir, _, name = self.path.rpartition("/")
        path = (
            f"{parent_dir or '.'}/{{{name}}}"
            if storage.is_file(spark, self.path)
            else self.path
        )
        options = _normalize_options(maxFilesPerTrigger=self.batch_limit)
        return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class TextFolder:
    """Source that reads each new text file once, e.g. hourly point-of-sale exports."""

    path: str
    batch_limit: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        if "line" not in StructType.fromDDL(schema).names:
            raise ValueError("text files can only feed jobs that read raw lines")
        options = _normalize_options(maxFilesPerTrigger=self.batch_limit)
        return add_sequence_numbers(spark.readStream.options(**options).text(self.path))


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka source. Requires the ``spark-sql-kafka`` connector on the classpath.

    ``starting_offsets`` only applies when the job has no checkpointed offsets. ``settings`` holds
    extra connector options, such as ``failOnDataLoss`` or ``kafka.security.protocol``.
    """

    servers: str
    topic: str
    group: str | None = None
    starting_offsets: str = "latest"
    batch_limit: int | None = None
    # Excluded from repr because it may contain credentials.
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return all Kafka connector options."""
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        } | _normalize_options(
            startingOffsets=self.starting_offsets,
            maxOffsetsPerTrigger=self.batch_limit,
            **{"kafka.group.id": self.group},
        )
        return base_options | _normalize_options(**self.settings)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        records = spark.readStream.format("kafka").options(**self.options()).load()
        return decode_records(records, schema)


def decode_records(records: DataFrame, schema: str) -> DataFrame:
    """Decode Kafka records as raw lines if the schema has a ``line`` column, otherwise as JSON.

    ``seq`` combines offset and partition, so it is unique per topic and increasing per partition.
    An event's ``ts`` is either an ISO 8601 string (UTC by default) or epoch milliseconds.
    """
    seq = (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq")
    payload = F.col("value").cast("string")
    struct_type = StructType.fromDDL(schema)
    if "line" in struct_type.names:
        return records.select(
            seq, F.col("timestamp").alias("received_at"), payload.alias("line")
        )
    event = F.from_json(payload, struct_type, {"timeZone": "UTC"})
    ts = F.coalesce(parse_epoch_millis(F.get_json_object(payload, "$.ts")), event["ts"])
    columns = {name: event[name] for name in struct_type.names} | {"seq": seq, "ts": ts}
    return records.select(*(columns[name].alias(name) for name in struct_type.names))


def _normalize_options(**options) -> dict[str, str]:
    return {name: str(value) for name, value in options.items() if value is not None}
