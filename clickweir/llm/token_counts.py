"""Per-field or per-section token counts that sum to the document total.

Encoding sections separately gives wrong counts because tokens can cross section boundaries.
Instead, each document is encoded once, each token is mapped to its character span, and those spans
are joined to the section spans. An ``AttributionRule`` assigns a token that overlaps several
sections to one of them. The join runs in the task that encodes the document, avoiding a shuffle.

Sections are an array of ``name``, ``start`` and exclusive ``end``, in zero-based code points.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    build_record_batch,
    list_array,
    offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from clickweir.llm.columns import let, prefix_scan, whole_text
from clickweir.llm.texts import arrow_field, map_batches, sanitize_text
from clickweir.llm.tokenizer import Tokenizer

BLOCK_BYTES = 2**20

_SECTION_TYPE = pa.struct(
    {
        "name": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_COUNT_FIELDS = {
    "n_tokens": pa.int64(),
    "n_crossing": pa.int64(),
    "n_unassigned": pa.int64(),
    "sections": pa.list_(_SECTION_TYPE),
}


class AttributionRule(StrEnum):
    """How to assign a token that overlaps several sections. Ties go to the first section."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest-overlap"


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline, named by 1-based line number."""
    lengths = F.transform(F.split(text, "\n"), lambda line: F.length(line) + 1)
    return _build_consecutive_sections(lengths, lambda i: (i + 1).cast("string"), gap=0)


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column. Nulls are treated as empty."""
    values = F.array(*map(whole_text, fields))
    lengths = F.transform(values, lambda value: F.length(value))
    sections = _build_consecutive_sections(
        lengths, lambda i: F.lit(list(fields))[i], gap=len(separator)
    )
    return F.array_join(values, separator), sections


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer: Tokenizer,
    rule: AttributionRule = AttributionRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_unassigned`` and ``sections`` per row.

    Each section gets its own ``n_tokens``. These counts plus ``n_unassigned`` (tokens outside all
    sections) sum to the document total. ``n_crossing`` counts the tokens assigned by ``rule``.

    Sections are sorted by start and clipped to the text. Overlapping characters go to the earlier
    section, and a null start or end defaults to that of the text. Null or empty text has no
    tokens. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (
            tokenizer.text_encoding(),
            tokenizer.word_encoding(),
            *_build_character_tables(tokenizer),
        )
    )
    split = tokenizer.splitter()
    schema = pa.schema([arrow_field(docs, "doc_id"), *_COUNT_FIELDS.items()])

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_encoder, word_encoder, chars_started, chars_spanned = broadcast_state.value

        def encode(text: str) -> np.ndarray:
            try:
                return text_encoder.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's own pre-tokenizer fails on about a million consecutive spaces.
                return np.concatenate(
                    [word_encoder.encode_to_numpy(word) for word in split(text)]
                )

        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            encoded_docs = [encode(text) for text in block["text"].to_pylist()]
            token_ids = np.concatenate(encoded_docs)
            ends = np.cumsum(chars_started[token_ids])
            n_tokens = np.array([len(doc_tokens) for doc_tokens in encoded_docs])
            counts = _attribute_tokens(
                block, ends - chars_spanned[token_ids], ends, n_tokens, rule
            )
            yield build_record_batch(schema, doc_id=block["doc_id"], **counts)

    df = docs.select("doc_id", sanitize_text(), sections.alias("sections"))
    df = df.withColumn(
        "sections", _normalize_sections(F.col("sections"), F.length("text"))
    )
    return map_batches(df, count_batch_tokens, schema)


def _build_consecutive_sections(
    lengths: Column, get_name: Callable[[Column], Column], gap: int
) -> Column:
    """Build sections of the given lengths, ``gap`` apart. ``get_name`` maps an index to a name."""

    def build_from_bounds(bounds: Column) -> Column:
        starts = F.slice(bounds, 1, F.size(bounds) - 1)
        return F.transform(
            starts,
            lambda start, i: _build_section(get_name(i), start, bounds[i + 1] - gap),
        )

    return let(
        prefix_scan(F.transform(lengths, lambda length: length + gap), operator.add),
        build_from_bounds,
    )


def _build_section(name: Column, start: Column, end: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), name.cast("string").alias("name")
    )


def _normalize_sections(sections: Column, text_length: Column) -> Column:
    """Clip sections to the text, sort them and remove overlaps."""

    def clip_section(section: Column, length: Column) -> Column:
        start = F.least(F.greatest(section["start"], F.lit(0)), length)
        end = F.greatest(F.least(section["end"], length), start)
        return _build_section(section["name"], start.cast("int"), end.cast("int"))

    def remove_overlaps(sorted_sections: Column, max_ends: Column) -> Column:
        def trim_section(section: Column, i: Column) -> Column:
            start = F.greatest(section["start"], max_ends[i])
            return _build_section(section["name"], start, max_ends[i + 1])

        return F.transform(sorted_sections, trim_section)

    non_null = F.array_compact(F.coalesce(sections, F.array()))
    clipped = let(
        text_length,
        lambda length: F.transform(
            non_null, lambda section: clip_section(section, length)
        ),
    )
    return let(
        F.sort_array(clipped),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: remove_overlaps(ordered, max_ends),
        ),
    )


def _build_character_tables(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables, by token id, of how many characters start in and overlap each token."""
    chars_started, chars_spanned = np.zeros(
        (2, max(tokenizer.ranks.values()) + 1), np.int64
    )
    continuation_bytes = bytes(range(0x80, 0xC0))
    for token, rank in tokenizer.ranks.items():
        chars_started[rank] = len(token.translate(None, continuation_bytes))
        chars_spanned[rank] = chars_started[rank] + (token[0] in continuation_bytes)
    return chars_started, chars_spanned


def _attribute_tokens(
    block: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    n_tokens: np.ndarray,
    rule: AttributionRule,
) -> dict:
    """Compute a block's count columns from the token spans in its concatenated texts."""
    sections = block["sections"].flatten()
    n_sections = block["sections"].value_lengths().to_numpy()
    doc_offsets = np.repeat(
        offsets(pc.utf8_length(block["text"]).to_numpy())[:-1], n_sections
    )
    section_starts, section_ends = (
        sections.field(name).to_numpy() + doc_offsets for name in ("start", "end")
    )
    non_empty = np.flatnonzero(section_starts < section_ends)
    section_starts = section_starts[non_empty]
    section_ends = section_ends[non_empty]

    section_indices = np.searchsorted(section_ends, starts, "right")
    n_overlaps = np.searchsorted(section_starts, ends) - section_indices
    crossing = np.flatnonzero(n_overlaps > 1)
    if rule == AttributionRule.LAST:
        section_indices += n_overlaps - 1
    elif rule == AttributionRule.LARGEST_OVERLAP:
        tokens = np.repeat(crossing, n_overlaps[crossing])
        candidates = concat_ranges(section_indices[crossing], n_overlaps[crossing])
        overlap_lengths = np.minimum(
            ends[tokens], section_ends[candidates]
        ) - np.maximum(starts[tokens], section_starts[candidates])
        ranked_candidates = candidates[np.lexsort((-overlap_lengths, tokens))]
        section_indices[crossing] = ranked_candidates[
            offsets(n_overlaps[crossing])[:-1]
        ]

    def count_per_document(token_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(token_indices, offsets(n_tokens)))

    counts = np.bincount(
        non_empty[section_indices[n_overlaps > 0]], minlength=len(sections)
    )
    fields = [*map(sections.field, ("name", "start", "end")), pa.array(counts)]
    return {
        "n_tokens": n_tokens,
        "n_crossing": count_per_document(crossing),
        "n_unassigned": count_per_document(np.flatnonzero(n_overlaps == 0)),
        "sections": list_array(
            pa.StructArray.from_arrays(fields, _SECTION_TYPE.names), n_sections
        ),
    }
