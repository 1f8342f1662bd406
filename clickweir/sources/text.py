"""Line-based readers for plain text files. Large files are split across tasks as usual.

``file_name`` holds the full path, to distinguish files with the same name in different directories.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POSITION_BITS = 20
_FILE_NAME = "_metadata.file_path as file_name"


def list_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and ``modified`` time of each non-empty file without reading it."""
    files = spark.read.format("binaryFile").load(folder)
    return files.selectExpr(_FILE_NAME, "unix_micros(modificationTime) as modified")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with ``file_name`` and ``line`` columns."""
    return spark.read.text(path).selectExpr(_FILE_NAME, "value as line")


def read_selected_files(files: DataFrame, folder: str) -> DataFrame:
    """Read lines from a subset of ``list_text_files``, pruning files older than all of them."""
    min_modified = files.select(F.min("modified")).first()[0]
    is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
        F.lit(min_modified or 0)
    )
    lines = files.sparkSession.read.text(folder).filter(
        is_recent & F.lit(min_modified is not None)
    )
    return lines.selectExpr(_FILE_NAME, "value as line").join(
        files, "file_name", "semi"
    )


def add_sequence_numbers(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to the message schema plus ``file_name``.

    ``seq`` is based on the file's modification time and increases with each line, so ``seq`` and
    ``file_name`` form a unique key. Spark does not expose line numbers, but each task reads its
    file split in order, and a split has fewer lines than bytes, so their ranges do not overlap.
    """
    lines = text_df.selectExpr(
        f"shiftleft(unix_millis(_metadata.file_modification_time), {_POSITION_BITS})"
        " + _metadata.file_block_start as seq",
        "unix_millis(_metadata.file_modification_time) as received_at",
        _FILE_NAME,
        "value as line",
    )

    def add_line_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines_read = Counter()
        for batch in batches:
            seq = batch["seq"].to_numpy().copy()
            file_names = batch["file_name"].dictionary_encode()
            split_changes = np.diff(seq, prepend=-1) | np.diff(
                file_names.indices.to_numpy(), prepend=-1
            )
            split_starts = np.flatnonzero(split_changes)
            for start, end in zip(split_starts, [*split_starts[1:], len(seq)]):
                split_key = file_names[start].as_py(), seq[start]
                seq[start:end] += lines_read[split_key] + np.arange(end - start)
                lines_read[split_key] += end - start
            yield batch.set_column(0, batch.field(0), pa.array(seq))

    return lines.mapInArrow(add_line_offsets, lines.schema).selectExpr(
        "seq", "timestamp_millis(received_at) as received_at", "file_name", "line"
    )
