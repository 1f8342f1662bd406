"""Merge-on-read Parquet tables with one current row per key, updated by batch upserts.

Parquet files are immutable, and the cost of a full rewrite per batch would grow with the table.
Each batch therefore writes only its changes, which are merged at read time. Windowed tables are
partitioned by day, and partitions without changes are never rewritten.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir import storage
from clickweir.functions.time import window_day
from clickweir.sinks.parts import Snapshot, VersionedTable
from clickweir.sinks.tables import create_small_dataframe, list_partitions


@dataclass(frozen=True)
class KeyedTableSpec:
    """A keyed table's folder name, schema and key columns.

    An upsert overwrites the values for its key. Columns in ``combine`` instead merge the existing
    and new values with the named aggregate function, such as ``sum``.
    """

    name: str
    schema: str
    keys: Sequence[str]
    combine: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession, output: str) -> "KeyedTable":
        """Open the table described by this spec under the ``output`` folder."""
        return KeyedTable(spark, f"{output}/{self.name}", self)


class KeyedTable:
    """A single-writer table that applies each batch exactly once, based on its batch ID."""

    def __init__(self, spark: SparkSession, path: str, spec: KeyedTableSpec):
        self._spark = spark
        self._path = path
        self._layout = spec
        self._columns = StructType.fromDDL(spec.schema).names
        self._has_days = "window_end" in spec.keys

    def read(self) -> DataFrame:
        """Return the current row for each key. Key filters are pushed down to the file scan."""
        snapshots = self._contents()
        if not (paths := [path for snapshot in snapshots for path in snapshot.paths]):
            return create_small_dataframe(self._spark, [], self._layout.schema)
        df = self._rows_at(*paths)
        return (self._merged(df) if len(paths) > len(snapshots) else df).select(
            *self._columns
        )

    def next_batch_id(self) -> int:
        """Return the last applied batch ID plus one, or 0 for a new table."""
        return max((snapshot.batch_id + 1 for snapshot in self._contents()), default=0)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one change per key, skipping it if already applied."""
        changes = changes.selectExpr(*self._columns, f"{batch_id}L as _batch_id")
        if not self._has_days:
            VersionedTable(self._spark, self._path).append(
                batch_id, changes, merge=self._compacted
            )
            return
        with storage.scratch_scope():
            staging_path = storage.new_scratch_path(self._spark)
            changes.withColumn("day", window_day()).write.partitionBy("day").parquet(
                staging_path
            )
            for day in list_partitions(self._spark, staging_path, "day"):
                partition_path = f"{staging_path}/day={day}"
                df = self._rows_at(partition_path)
                self._day(day).append(
                    batch_id, df, merge=self._compacted, staged_at=partition_path
                )

    def _day(self, day: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/day={day}")

    def _contents(self) -> list[Snapshot]:
        day_tables = map(self._day, list_partitions(self._spark, self._path, "day"))
        tables = [VersionedTable(self._spark, self._path), *day_tables]
        return list(filter(None, (table.contents() for table in tables)))

    def _rows_at(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(
            f"{self._layout.schema}, _batch_id bigint"
        ).parquet(*paths)

    def _compacted(self, df: DataFrame, is_full_table: bool) -> DataFrame:
        return self._merged(df).sortWithinPartitions(*self._layout.keys)

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = self._layout.keys
        latest = {
            name: f"max_by({name}, _batch_id)"
            for name in df.columns
            if name not in keys
        }
        combined = {
            name: f"{function}({name})"
            for name, function in self._layout.combine.items()
        }
        agg_exprs = (
            F.expr(expr).alias(name) for name, expr in (latest | combined).items()
        )
        return df.groupBy(*keys).agg(*agg_exprs)
