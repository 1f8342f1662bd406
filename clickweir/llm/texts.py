"""Helpers for passing text to Python workers and sizing downstream shuffles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from clickweir.llm.arrays import (
    ROW_BYTES,
    list_array,
    release_memory,
    rebatch_by_text_size,
)
from clickweir.llm.columns import whole_text

BATCH_BYTES = 2 * 2**20
# Limit blocks that are converted to dense matrices to this much text and at most 256 documents.
DENSE_BLOCK_BYTES = 2**19
DENSE_ROW_BYTES = 2**11

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text() -> Column:
    """Prepare ``text`` for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(whole_text()).alias("text")


def arrow_field(df: DataFrame, name: str) -> pa.Field:
    """Return the Arrow field for a DataFrame column."""
    return pa.field(name, to_arrow_type(df.schema[name].dataType))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already configures a limit.

    Spark's default suits narrow rows. Text batches are large, and several copies are held in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(df: DataFrame, func: BatchFunction, schema: pa.Schema) -> DataFrame:
    """Apply ``mapInArrow`` with an Arrow schema and small batches, freeing memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def iter_dense_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch into blocks small enough for a dense feature matrix with one row per document."""
    return rebatch_by_text_size(batches, DENSE_BLOCK_BYTES, DENSE_ROW_BYTES)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including the per-row overhead used to size blocks."""
    return docs.select(F.sum(F.octet_length(whole_text()) + ROW_BYTES)).first()[0] or 0


def collect_examples(
    sample: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    n_features: int,
) -> tuple[list, np.ndarray]:
    """Collect the labels and text feature matrix of a bounded sample, ordered by ``ticket``.

    Features are computed on the executors, so the result size does not depend on text length.
    """
    vector_field = pa.field("vector", pa.list_(pa.float32()))
    schema = pa.schema(
        [arrow_field(sample, "ticket"), arrow_field(sample, "label"), vector_field]
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_dense_blocks(batches):
            vectors = list_array(
                extract_features(block["text"]).ravel(),
                np.full(block.num_rows, n_features),
            )
            yield pa.record_batch([block["ticket"], block["label"], vectors], schema)

    table = map_batches(
        sample.select("ticket", "label", "text"), featurize, schema
    ).toArrow()
    table = table.sort_by([("ticket", "ascending"), ("label", "ascending")])
    matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return table["label"].to_pylist(), matrix
