"""Byte-level BPE that encodes each distinct word in the corpus once.

1. Explode each block of documents into words and their positions. Words are deduplicated within
   the block, so even the most frequent word is emitted only once per block.
2. Shuffle the words by hash, so all occurrences of a word reach the same task, which encodes it.
3. Join the token IDs back to their blocks and reassemble them by position.

Words and token IDs are shuffled as one compressed packet per block and bucket, at about five bytes
per word. Decoding joins the IDs to the broadcast token-byte table one batch at a time.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweir.llm.arrays import (
    build_record_batch,
    binary_array,
    byte_lengths,
    list_array,
    offsets,
    concat_bytes,
    release_memory,
    find_runs,
    hash_to_buckets,
    rebatch_by_text_size,
    word_hashes,
)
from clickweir.llm.columns import document_key
from clickweir.llm.texts import (
    arrow_field,
    limit_arrow_batch_size,
    map_batches,
    total_text_bytes,
    sanitize_text,
)
from clickweir.llm.tokenizer import Splitter, Tokenizer
from clickweir.operators.skew import get_parallelism

# Blocks grow by BLOCK_BYTES every BUCKETS_PER_BLOCK_SIZE buckets, so packets still compress well.
BLOCK_BYTES = 4 * 2**20
BUCKETS_PER_BLOCK_SIZE = 512
MAX_BLOCK_BYTES = 64 * 2**20
# Per-task LRU cache size. Words are re-encoded only if a bucket has more distinct words than this.
MAX_BUCKET_WORDS = 2**20
# The token-byte table is broadcast, so the vocabulary size is capped.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Each task assigns block IDs from its own range; a block's ``home`` partition is its ID modulo the
# bucket count. Golden-ratio steps spread the starting partitions evenly for any number of tasks.
_MAX_BLOCKS_PER_HOME_BUCKET = 2**14
_GOLDEN_RATIO = (1 + 5**0.5) / 2

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PACKET_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "lengths": pa.binary(),
        "content": pa.binary(),
    }
)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and its token ``ids``.

    No special tokens are used. Null or empty text yields no tokens, duplicate rows and null
    document IDs are preserved, and an empty input returns no rows.
    """
    return _encode_documents(
        docs, tokenizer, {"ids": _TOKEN_IDS_TYPE}, lambda ids: {"ids": ids}
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """Decode the token array column ``ids`` into a binary ``decoded`` column.

    A null or empty array yields empty bytes, and an array with a null or unknown ID yields null.
    Any existing ``decoded`` column is replaced. No shuffle is required.
    """
    token_bytes = _broadcast_token_bytes(df.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def decode_udf(tokens: pa.Array) -> pa.Array:
        return _decode_tokens(tokens, token_bytes.value)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", decode_udf(F.coalesce(F.col(ids), F.array())))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, keep_ids: bool = True
) -> DataFrame:
    """Encode and decode each document, returning checksums of both results.

    The output has ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if ``keep_ids``
    is set, ``ids``. Token IDs are hashed as little-endian 32-bit integers. ``decoded_sha256``
    matches the digest of the input text, showing that the encoding is lossless. Decoding runs in
    the same task that assembles the IDs.
    """
    token_bytes = _broadcast_token_bytes(docs.sparkSession, tokenizer)

    def compute_checksums(ids: pa.ListArray) -> dict:
        texts = _decode_tokens(ids, token_bytes.value)
        return {
            "n_tokens": ids.value_lengths(),
            "ids_sha256": [
                sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
            ],
            "decoded_sha256": [sha256(text.as_py()).hexdigest() for text in texts],
            "ids": ids,
        }

    columns = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    return _encode_documents(
        docs,
        tokenizer,
        columns | ({"ids": _TOKEN_IDS_TYPE} if keep_ids else {}),
        compute_checksums,
    )


def _encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    columns: dict,
    build_columns: Callable[[pa.ListArray], dict],
) -> DataFrame:
    """Return ``doc_id`` and the ``columns`` that ``build_columns`` derives from a block's tokens."""
    # By Heaps' law, the number of distinct words grows roughly as the square root of corpus size.
    num_buckets = max(
        get_parallelism(docs.sparkSession), math.isqrt(total_text_bytes(docs) // 2**20)
    )
    encoding = docs.sparkSession.sparkContext.broadcast(tokenizer.word_encoding())
    schema = pa.schema([arrow_field(docs, "doc_id"), *columns.items()])

    def assemble_block(layout: pa.Table, packets: pa.Table) -> pa.Table:
        release_memory()
        layout = layout.filter(layout["layout_of"].is_valid())
        doc_ids = layout["doc_ids"].combine_chunks().flatten()
        return pa.table(
            build_record_batch(
                schema,
                doc_id=doc_ids,
                **build_columns(_assemble_token_ids(layout, packets)),
            )
        )

    # Both cogroup sides reuse this shuffle, which sends each layout to its block's final partition.
    shuffled_df = _explode_word_packets(
        docs, tokenizer.splitter(), num_buckets
    ).repartitionById(num_buckets, "home")
    encoded_df = map_batches(
        shuffled_df,
        lambda batches: _encode_bucket(batches, encoding.value),
        _PACKET_SCHEMA,
    )
    token_packets = encoded_df.withColumn("home", F.expr(f"int(block % {num_buckets})"))
    token_packets = token_packets.repartitionById(num_buckets, "home").groupBy(
        "home", "block"
    )
    cogrouped = shuffled_df.groupBy("home", "layout_of").cogroup(token_packets)
    return cogrouped.applyInArrow(assemble_block, from_arrow_schema(schema))


def _explode_word_packets(
    docs: DataFrame, split: Splitter, num_buckets: int
) -> DataFrame:
    """For each block, emit one packet of distinct words per ``bucket`` and one layout row.

    The layout holds the ``doc_ids``, their ``lengths`` in words, the ``counts`` of the distinct
    words in packet order, and ``positions``, the frequency rank of the word at each position.
    ``home`` is the row's target partition.
    """
    layout_fields = {
        "home": pa.int32(),
        "layout_of": pa.int64(),
        "doc_ids": pa.list_(arrow_field(docs, "doc_id").type),
        "counts": pa.binary(),
        "positions": pa.binary(),
    }
    schema = pa.unify_schemas([_PACKET_SCHEMA, pa.schema(layout_fields)])
    block_bytes = min(
        BLOCK_BYTES * (num_buckets // BUCKETS_PER_BLOCK_SIZE + 1), MAX_BLOCK_BYTES
    )

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        first_block_id = partition_id * _MAX_BLOCKS_PER_HOME_BUCKET * num_buckets + int(
            partition_id * _GOLDEN_RATIO % 1 * num_buckets
        )
        for block_id, block in enumerate(
            rebatch_by_text_size(batches, block_bytes), first_block_id
        ):
            yield from _build_block_rows(block, block_id, split, num_buckets, schema)
            release_memory()

    # Sort so that a retried task produces the same blocks.
    keyed_df = docs.select("doc_id", sanitize_text(), document_key().alias("key"))
    return map_batches(
        keyed_df.sortWithinPartitions("key").drop("key"), explode_partition, schema
    )


def _build_block_rows(
    block: pa.RecordBatch,
    number: int,
    split: Splitter,
    num_buckets: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    words = [pa.array(split(text.as_py()), pa.string()) for text in block["text"]]
    lengths = list(map(len, words))
    words = pa.concat_arrays(words)
    words = words.dictionary_encode()
    distinct_words = words.dictionary
    word_indices = words.indices.to_numpy()
    bucket_ids = hash_to_buckets(
        word_hashes(distinct_words.dictionary_encode()), num_buckets
    )
    order = pc.sort_indices(distinct_words).to_numpy()
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    starts, sizes = find_runs(bucket_ids[order])
    packets = list(map(distinct_words.take(order).slice, starts, sizes))
    yield build_record_batch(
        schema,
        block=[number] * len(packets),
        bucket=bucket_ids[order[starts]],
        home=bucket_ids[order[starts]],
        lengths=[_pack_int32(byte_lengths(packet)) for packet in packets],
        content=[zstandard.compress(concat_bytes(packet)) for packet in packets],
    )
    counts = np.bincount(word_indices)[order]
    ranks = np.argsort(order[_order_by_frequency(counts)]).astype(np.uint32)
    yield build_record_batch(
        schema,
        layout_of=[number],
        home=[number % num_buckets],
        doc_ids=list_array(block["doc_id"], [block.num_rows]),
        lengths=[_pack_int32(lengths)],
        counts=[_pack_int32(counts)],
        positions=[_pack_int32(ranks[word_indices])],
    )


def _encode_bucket(
    batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding
) -> Iterator[pa.RecordBatch]:
    """Encode each packet of words into a packet of token IDs."""

    @lru_cache(MAX_BUCKET_WORDS)
    def encode_word(word: bytes) -> bytes:
        return np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()

    for batch in batches:
        packets = batch.select(_PACKET_SCHEMA.names).drop_null()
        lengths, contents = [], []
        for word_lengths, content in zip(packets["lengths"], packets["content"]):
            words = binary_array(
                zstandard.decompress(content.as_py()), _unpack_int32(word_lengths)
            )
            ids = list(map(encode_word, words.to_numpy(zero_copy_only=False)))
            lengths.append(_pack_int32(np.fromiter(map(len, ids), np.int64) // 4))
            contents.append(_pack_int32(np.frombuffer(b"".join(ids), "<u4")))
        yield build_record_batch(
            _PACKET_SCHEMA,
            block=packets["block"],
            bucket=packets["bucket"],
            lengths=lengths,
            content=contents,
        )


def _assemble_token_ids(layout: pa.Table, packets: pa.Table) -> pa.ListArray:
    """Reassemble the token IDs of each document in a block."""

    def unpack_column(table: pa.Table, name: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int32), *map(_unpack_int32, table[name])])

    packets = packets.sort_by("bucket")
    ids_by_word = list_array(
        unpack_column(packets, "content"), unpack_column(packets, "lengths")
    )
    ids_by_position = ids_by_word.take(
        _order_by_frequency(unpack_column(layout, "counts"))
    ).take(unpack_column(layout, "positions"))
    doc_offsets = ids_by_position.offsets.take(
        offsets(unpack_column(layout, "lengths"))
    )
    return pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)


def _broadcast_token_bytes(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the lookup table that maps each token ``id`` to its bytes (``piece``)."""
    table = pa.table(
        {"id": list(tokenizer.ranks.values()), "piece": list(tokenizer.ranks)}
    )
    if table.nbytes > MAX_VOCABULARY_BYTES:
        raise ValueError("the vocabulary is too large to be broadcast")
    return spark.sparkContext.broadcast(table)


def _decode_tokens(ids: pa.ListArray, token_bytes: pa.Table) -> pa.Array:
    """Hash-join the token IDs to the token-byte table and concatenate each row's pieces."""
    vocab_ids = token_bytes["id"].cast(ids.type.value_type)
    pieces = token_bytes["piece"].chunk(0).take(pc.index_in(ids.flatten(), vocab_ids))
    return pc.binary_join(list_array(pieces, ids.value_lengths().to_numpy()), b"")


def _order_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return word indices by descending frequency. Small ranks make positions compress well."""
    return np.argsort(-counts, kind="stable")


def _pack_int32(values) -> bytes:
    """Split 32-bit integers into byte planes (byte stream split) and compress them."""
    planes = np.asarray(values).astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_int32(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.ascontiguousarray(planes.T).view("<i4").ravel()
