"""An append-only Parquet table that commits each batch atomically and at most once.

Each batch writes its rows as one part, regardless of the table's contents. To limit the number of
parts, every ``MAX_PARTS`` parts of one generation are compacted into one part of the next. A row is
thus rewritten once per generation rather than every N batches. Expired parts are not read.
"""

import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweir import storage
from clickweir.sinks.tables import create_small_dataframe

MAX_PARTS = 16
NO_EXPIRY = 2**63 - 1

_COMMIT_MARKER_PATTERN = re.compile(
    r"_((\d+)_(\d+)_(\d+)_(-?\d+)_(-?\d+)_[0-9a-f]+)\.complete"
)

MergeFunction = Callable[[DataFrame, bool], DataFrame]


@dataclass(frozen=True, order=True)
class _Part:
    """Metadata for a part that holds the rows of batches ``since`` through ``batch_id``."""

    batch_id: int
    since: int
    generation: int
    as_of: int
    expires: int
    name: str


@dataclass(frozen=True)
class Snapshot:
    """A table's state after a batch. ``as_of`` is the event-time progress in microseconds."""

    spark: SparkSession
    batch_id: int
    as_of: int
    paths: list[str]

    def rows(self, schema: StructType | str) -> DataFrame:
        """Read the parts that had not expired as of this snapshot."""
        if not self.paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*self.paths)


class VersionedTable:
    """A single-writer table stored in a folder and versioned by batch ID.

    A batch retried after a failure reads the same prior snapshot as its first attempt, so any
    results derived from it are reproducible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def contents(self, before: float = math.inf) -> Snapshot | None:
        """Return the latest snapshot with a batch ID less than ``before``, if there is one."""
        if not (parts := [part for part in self._listed() if part.batch_id < before]):
            return None
        paths = [
            f"{self._folder}/{part.name}"
            for part in _get_active_parts(parts, parts[-1].as_of)
        ]
        return Snapshot(self._spark, parts[-1].batch_id, parts[-1].as_of, paths)

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        as_of: int = 0,
        expires: int = NO_EXPIRY,
        merge: MergeFunction = lambda df, is_full_table: df,
        staged_at: str | None = None,
    ) -> None:
        """Append a batch's rows, retaining them until ``as_of`` reaches ``expires``.

        ``merge`` compacts the rows of several parts and receives a flag indicating whether they
        make up the full table. Data already staged in the scratch folder ``staged_at`` is moved
        instead of rewritten.
        """
        parts = self._listed()
        if parts and parts[-1].batch_id >= batch_id:
            return
        self._free_unused(parts)
        retained, to_compact, generation = _get_active_parts(parts, as_of), [], 0
        while sum(part.generation == generation for part in retained) >= MAX_PARTS - 1:
            to_compact += [part for part in retained if part.generation == generation]
            retained, generation = [
                part for part in retained if part not in to_compact
            ], generation + 1
        first_batch_id = min([batch_id, *(part.since for part in to_compact)])
        expires = max([expires, *(part.expires for part in to_compact)])
        name = f"{batch_id}_{first_batch_id}_{generation}_{as_of}_{expires}_{uuid.uuid4().hex}"
        path = storage.register_temp_path(f"{self._folder}/{name}")
        marker_path = self._mark(name)
        if to_compact:
            paths = (f"{self._folder}/{part.name}" for part in to_compact)
            existing_df = self._spark.read.schema(df.schema).parquet(*paths)
            merge(df.unionByName(existing_df), not retained).write.parquet(path)
        elif staged_at:
            storage.move(self._spark, staged_at, path)
        elif expires > as_of:
            df.write.parquet(path)
        storage.touch(self._spark, storage.register_temp_path(marker_path))

    def _mark(self, name: str) -> str:
        return f"{self._folder}/_{name}.complete"

    def _listed(self) -> list[_Part]:
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                storage.list_folder(self._spark, self._folder),
            ),
        )
        return sorted(
            _Part(*map(int, marker.groups()[1:]), marker[1]) for marker in markers
        )

    def _free_unused(self, parts: list[_Part]) -> None:
        """Delete parts created by this process that the latest snapshot no longer references."""
        active_parts = _get_active_parts(parts, parts[-1].as_of) if parts else []
        for part in set(parts[:-1]).difference(active_parts):
            storage.release(self._spark, self._mark(part.name))
            storage.release(self._spark, f"{self._folder}/{part.name}")


def _get_active_parts(parts: list[_Part], now: int) -> list[_Part]:
    """Return the parts that have neither expired nor been compacted into a later part.

    ``parts`` must be sorted in ascending order.
    """
    current_parts, min_covered_batch_id = [], math.inf
    for part in reversed(parts):
        if part.batch_id < min_covered_batch_id:
            current_parts.append(part)
            min_covered_batch_id = part.since
    return [part for part in reversed(current_parts) if part.expires > now]
