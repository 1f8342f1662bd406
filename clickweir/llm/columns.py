"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies the array, so prefix scans are built in chunks of this length.
_CHUNK_SIZE = 256


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64(whole_text()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated once however often lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by combining its halves, which may overlap."""
    if width == 1:
        return values

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width // 2, F.lit(0))
        first, second = (F.slice(halves, start + 1, count) for start in (0, width // 2))
        return F.zip_with(first, second, lambda left, right: combine(left, right))

    return let(sliding_reduce(values, width - width // 2, combine), combine_halves)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial zero followed by the inclusive scan of an int array with ``combine``."""

    def scan_chunk(scanned_chunks: Column, chunk: Column) -> Column:
        carry = F.array(F.element_at(F.element_at(scanned_chunks, -1), -1))
        scanned = F.aggregate(
            chunk,
            carry,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.array_append(scanned_chunks, F.slice(scanned, 2, _CHUNK_SIZE))

    def split_into_chunks(values: Column) -> Column:
        num_chunks = F.ceil(F.size(values) / _CHUNK_SIZE).cast("int")
        return F.transform(
            index_range(num_chunks),
            lambda i: F.slice(values, i * _CHUNK_SIZE + 1, _CHUNK_SIZE),
        )

    initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.flatten(F.aggregate(let(numbers, split_into_chunks), initial, scan_chunk))
