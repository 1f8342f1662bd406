"""Executor-side NumPy and Arrow helpers shared by the operators."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

# The odd Fibonacci hashing multiplier, and the SplitMix64 finalizer's (shift, multiplier) steps.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, row_bytes: int = ROW_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size, ending each block with the row that reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(byte_lengths(batch["text"]) + row_bytes)
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                len(cumulative_bytes),
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same value in ``column``."""

    def iter_keyed_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy(zero_copy_only=False)
            yield from (
                (keys[start], batch.slice(start, length))
                for start, length in zip(*find_runs(keys))
            )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def release_memory() -> None:
    """Release unused Arrow and NumPy allocator memory, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch from the given columns, filling the schema's other columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes, or 0 for null."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all strings."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8)
    _, value_offsets, data = strings.buffers()
    value_offsets = np.frombuffer(value_offsets, np.int64)[strings.offset :]
    return np.frombuffer(data or b"", np.uint8)[
        value_offsets[0] : value_offsets[len(strings)]
    ]


def binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into byte strings of the given lengths."""
    buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in _GOLDEN_GAMMA:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(min(ngram_size, len(hashes))):
        combined[: len(hashes) - offset] += hashes[offset:]
        combined *= _GOLDEN
    return combined


def hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, num_buckets)`` using its high bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace, returning parent row indices and dictionary-encoded words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    parent_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    return parent_indices, tokens.flatten().filter(is_word).dictionary_encode()


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
