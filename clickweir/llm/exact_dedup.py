"""Exact deduplication, prefiltered by a Bloom filter of hashes that may occur more than once.

The first pass increments four counters per row in one block of a counting Bloom filter. Blocks are
summed across tasks, and each counter above one sets a bit. In the second pass, a row with any of
its bits unset is guaranteed unique and bypasses the shuffle. Only the remaining rows are shuffled
and compared by SHA-256, so a false positive costs time but never changes the result. No Python
runs on the executors.

Texts must match exactly, and null is treated as the empty string. Among duplicates, the row with
the largest ``doc_id`` is kept; null ids sort lowest, and exactly one row is kept on a tie.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.columns import whole_text
from clickweir.llm.joins import join_lookup
from clickweir.storage import materialize

# Each row maps to one bit in each lane of a 64-bit word. At two rows per word, the false positive
# rate for unique rows is about 1 in 200.
LANES = 4
LANE_BITS = 16
ROWS_PER_WORD = 2
# A lane's counters are packed into the sixteen nibbles of a bigint. They could overflow if a word
# has more rows than this, so such a word is saturated (all bits set).
MAX_COUNT = 7
MAX_FILTER_WORDS = 2**21

_LOW_BITS_MASK = 0x1111_1111_1111_1111


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter of ``size`` words, with non-empty words stored as (``word``, ``bits``) rows."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, digests: DataFrame, max_words: int = MAX_FILTER_WORDS
    ) -> "RepeatFilter":
        """Build a filter of the possibly duplicated ``digest`` values in a materialized DataFrame.

        The counting filter scales with the row count. Bits seen more than once are then folded into
        at most ``max_words`` words, which bounds the broadcast size without false negatives.
        """
        target_size = digests.count() // ROWS_PER_WORD + 1
        size = min(target_size, max_words)
        counting_size = -(-target_size // size) * size
        lanes = (
            F.expr(f"try_sum(shiftleft(1L, 4 * {_lane_slot_expr(lane)}))")
            for lane in range(LANES)
        )
        is_repeated = (
            f"shiftright(lanes[int(n / {LANE_BITS})], 4 * (n % {LANE_BITS})) & 14 != 0"
        )
        bits = f"aggregate(sequence(0, 63), 0L, (b, n) -> b | shiftleft(bigint({is_repeated}), n))"
        words = (
            digests.groupBy(_filter_word_index(counting_size))
            .agg(
                F.expr(f"count(*) > {MAX_COUNT} as is_full"),
                F.array(*lanes).alias("lanes"),
            )
            .filter(f"is_full or forall(lanes, lane -> lane & ~{_LOW_BITS_MASK}L != 0)")
            .groupBy((F.col("word") % size).alias("word"))
            .agg(F.expr(f"bit_or(if(is_full, -1L, {bits})) as bits"))
        )
        return cls(materialize(words), size)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split by ``digest`` into guaranteed unique rows and duplicate candidates, with no shuffle."""
        lane_masks = (
            f"shiftleft(1L, {lane * LANE_BITS} + {_lane_slot_expr(lane)})"
            for lane in range(LANES)
        )
        mask = F.expr(" | ".join(lane_masks))
        probed = df.select("*", _filter_word_index(self.size)).join(
            F.broadcast(self.words), "word", "left"
        )
        is_candidate = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            probed.filter(condition).select(df.columns)
            for condition in (~is_candidate, is_candidate)
        )


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The texts are scanned once. Empty input produces an empty result.
    """
    digests = _materialize_digests(docs)
    unique, candidates = RepeatFilter.of(digests, max_filter_words).split(digests)
    groups = candidates.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    resolved = join_lookup(candidates, groups, ["digest"], spread_by=["row"])
    singletons = unique.withColumns(
        {"keeper": F.struct("doc_id", "row"), "group_size": F.lit(1)}
    )
    return resolved.unionByName(singletons).selectExpr(
        "doc_id",
        "keeper.doc_id as keep_id",
        "group_size",
        "keeper.row = row as kept",
        "digest as text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep one row per distinct text. Each task shuffles at most one row per duplicate group."""
    repeat_filter = RepeatFilter.of(_materialize_digests(docs), max_filter_words)
    unique, candidates = repeat_filter.split(
        docs.select(F.struct("*").alias("document"), _text_digest())
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("document", F.struct("document.doc_id")).alias("document")
    )
    return unique.unionByName(deduplicated).select("document.*")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize ids and digests so that the tie-breaking ``row`` ids stay stable."""
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(docs.select("doc_id", _text_digest(), row_id))


def _text_digest() -> Column:
    return F.sha2(whole_text(), 256).alias("digest")


def _filter_word_index(size: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(size)).alias("word")


def _lane_slot_expr(lane: int) -> str:
    return f"pmod(hash(digest, {lane}), {LANE_BITS})"
