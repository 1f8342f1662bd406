"""Compact per-document word shingle sets for similarity joins.

A shingle unique to one document adds to its set size but not to any intersection, so it is counted
and dropped. Shingles that occur in exactly the same documents are interchangeable, so they are
merged into one ``bundle`` with their count as its ``weight``. Two near duplicates then share a
single bundle, and set and intersection sizes stay exact. Shingles are compared by 64-bit hash.

The texts are read and shuffled as hashes once. Within a block, documents that share a shingle are
grouped under one ``holder`` id, so even the most frequent shingle is emitted only once per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    build_record_batch,
    binary_array,
    ngram_hashes,
    groups,
    list_array,
    mix64,
    offsets,
    concat_ranges,
    concat_bytes,
    find_runs,
    hash_to_buckets,
    split_words,
    rebatch_by_text_size,
    word_hashes,
)
from clickweir.llm.columns import document_key
from clickweir.llm.texts import (
    arrow_field,
    map_batches,
    total_text_bytes,
    sanitize_text,
)
from clickweir.operators.skew import get_parallelism
from clickweir.storage import materialize

BLOCK_BYTES = 2 * 2**20
# A task processes one bucket at a time, and is assigned several once the task limit is reached.
TEXT_BYTES_PER_BUCKET = 16 * 2**20
MAX_TASKS_PER_CORE = 32

# A packet is a shuffle record with one block's shingles for one bucket, grouped by holder.
_PACKET_SCHEMA = pa.schema(
    {
        "holders": pa.list_(pa.int64()),
        "holder_documents": pa.list_(pa.int32()),
        "holder_shingles": pa.list_(pa.int32()),
        "shingles": pa.binary(),
    }
)
_BUNDLE_WEIGHT_SCHEMA = pa.schema(
    {"bundle": pa.int64(), "spread": pa.int64(), "weight": pa.int64()}
)


def build_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the documents (``row``, ``key``, set ``size``) and their shared shingle bundles.

    Bundle rows have ``row``, ``size``, ``bundle``, ``weight`` and ``spread`` (document frequency).
    ``row`` is a surrogate key that is unique regardless of the document ids.
    """
    n_cores = get_parallelism(docs.sparkSession)
    n_buckets = max(n_cores, total_text_bytes(docs) // TEXT_BYTES_PER_BUCKET + 1)
    # Sort so that a retried task assigns the same row ids.
    sorted_docs = docs.select(
        document_key().alias("key"), sanitize_text()
    ).sortWithinPartitions("key")
    int_fields = [(name, pa.int64()) for name in ("holder", "row", "size")]
    member_schema = pa.schema([*int_fields, arrow_field(sorted_docs, "key")])
    shuffle_schema = pa.schema(
        [("bucket", pa.int32()), *member_schema, *_PACKET_SCHEMA]
    )
    output_schema = pa.schema([*member_schema, *_BUNDLE_WEIGHT_SCHEMA])
    packets = map_batches(
        sorted_docs,
        lambda batches: _partition_shingles(batches, width, n_buckets, shuffle_schema),
        shuffle_schema,
    )
    by_bucket = packets.repartitionById(
        min(n_buckets, MAX_TASKS_PER_CORE * n_cores), "bucket"
    )

    def aggregate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, "bucket"):
            yield from _count_bundle_weights(bucket, output_schema)

    aggregated = materialize(
        map_batches(
            by_bucket.sortWithinPartitions("bucket"), aggregate_buckets, output_schema
        )
    )
    bundle_weights = (
        aggregated.filter("bundle is not null")
        .groupBy("holder", "bundle", "spread")
        .agg(F.sum("weight").alias("weight"))
    )
    members = aggregated.filter("row is not null").select("holder", "row", "size")
    documents = aggregated.filter("row = holder").select("row", "key", "size")
    return documents, members.join(bundle_weights, "holder").drop("holder")


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every shingle, including duplicates."""
    doc_indices, words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    padded = np.zeros(len(doc_indices) + (width - 1) * len(texts), np.uint64)
    padded[np.arange(len(doc_indices)) + (width - 1) * doc_indices] = word_hashes(words)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(offsets(word_counts + width - 1)[:-1], shingle_counts)
    return (
        np.repeat(np.arange(len(texts)), shingle_counts),
        ngram_hashes(padded, width)[starts],
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the holder membership rows and one shingle packet per bucket."""
    base_id = TaskContext.get().partitionId() << 36
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        shingles, doc_indices, starts, doc_freqs = _build_postings(
            *shingle_hashes(block["text"], width)
        )
        set_sizes = np.bincount(doc_indices, minlength=block.num_rows)
        row_ids = base_id + np.arange(block.num_rows)
        yield build_record_batch(
            schema,
            bucket=row_ids % n_buckets,
            holder=row_ids,
            row=row_ids,
            size=set_sizes,
            key=block["key"],
        )

        holders = doc_indices[starts]
        shared_indices = np.flatnonzero(doc_freqs > 1)
        posting_hashes = np.add.reduceat(mix64(doc_indices), starts)[shared_indices]
        _, representatives, group_ids = np.unique(
            posting_hashes, return_index=True, return_inverse=True
        )
        holders[shared_indices], representatives = (
            block.num_rows + group_ids,
            shared_indices[representatives],
        )
        members = doc_indices[
            concat_ranges(starts[representatives], doc_freqs[representatives])
        ]
        yield build_record_batch(
            schema,
            bucket=np.arange(len(members)) % n_buckets,
            holder=base_id
            + np.repeat(holders[representatives], doc_freqs[representatives]),
            row=row_ids[members],
            size=set_sizes[members],
        )

        sort_keys = hash_to_buckets(shingles, n_buckets) << 32 | holders
        order = np.argsort(sort_keys)
        holder_starts, shingles_per_holder = find_runs(sort_keys[order])
        holder_starts = order[holder_starts]
        packet_starts, holders_per_packet = find_runs(sort_keys[holder_starts] >> 32)
        yield build_record_batch(
            schema,
            bucket=sort_keys[holder_starts[packet_starts]] >> 32,
            holders=list_array(base_id + holders[holder_starts], holders_per_packet),
            holder_documents=list_array(
                doc_freqs[holder_starts].astype(np.int32), holders_per_packet
            ),
            holder_shingles=list_array(
                shingles_per_holder.astype(np.int32), holders_per_packet
            ),
            shingles=binary_array(
                shingles[order], 8 * np.add.reduceat(shingles_per_holder, packet_starts)
            ),
        )
        base_id += block.num_rows + len(representatives)


def _build_postings(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique hashes, their flattened posting lists, and each list's offset and length."""
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(hash_indices << 32 | doc_indices)
    pairs = pairs[find_runs(pairs)[0]]
    return unique_hashes, pairs & 0xFFFFFFFF, *find_runs(pairs >> 32)


def _count_bundle_weights(
    bucket: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Count one bucket's shingles per holder and bundle, passing membership rows through."""
    members = bucket.filter(bucket["row"].is_valid())
    yield build_record_batch(
        schema, **{name: members[name] for name in ("holder", "row", "size", "key")}
    )
    holders, doc_counts, shingle_counts = (
        bucket[name].flatten().to_numpy() for name in _PACKET_SCHEMA.names[:3]
    )
    shingles = concat_bytes(bucket["shingles"]).view(np.uint64)
    shared_indices = _find_shared_shingles(
        shingles, np.repeat(doc_counts > 1, shingle_counts)
    )
    holder_indices = np.repeat(np.arange(len(holders), dtype=np.int32), shingle_counts)[
        shared_indices
    ]
    starts, run_lengths = find_runs(shingles[shared_indices])
    holder_ids = holders[holder_indices]
    doc_freqs = np.add.reduceat(doc_counts[holder_indices], starts, dtype=np.int64)
    bundles = np.add.reduceat(mix64(holder_ids), offsets(run_lengths)[:-1]).view(
        np.int64
    )
    occurrences = pa.table(
        {
            "holder": holder_ids,
            "bundle": bundles.repeat(run_lengths),
            "spread": doc_freqs.repeat(run_lengths),
        }
    )
    weights = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    for batch in weights.rename_columns({"count_all": "weight"}).to_batches():
        yield build_record_batch(schema, **dict(zip(batch.column_names, batch.columns)))


def _find_shared_shingles(
    shingles: np.ndarray, is_shared_in_block: np.ndarray
) -> np.ndarray:
    """Return the indices of shingles that occur in multiple documents, sorted by hash."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_shared = is_shared_in_block[order]
    is_duplicate = sorted_shingles[1:] == sorted_shingles[:-1]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    return order[is_shared]
