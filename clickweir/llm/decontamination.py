"""Detect benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is selected as a fingerprint, so two texts
that share ``k + w - 1`` consecutive words also share a fingerprint. Documents and benchmark items
are joined on fingerprints, and each match is expanded to the surrounding passages, which are
compared exactly. No passage is missed, and hash collisions cause no false positives. No Python
runs on the executors.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A passage
is ``passage_words`` consecutive words of an item, or the entire item if it is shorter. Null and
empty texts have no words in either input. Items with the same ID count once; an item with a null
ID contributes matches but is omitted from ``item_ids``. Duplicate documents each produce a row.
An empty benchmark matches nothing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.columns import (
    ascii_lower,
    document_key,
    index_range,
    let,
    sliding_reduce,
    whole_text,
)
from clickweir.llm.joins import keyed_documents, join_lookup

PASSAGE_WORDS = 13
MIN_HIT_PERCENT = 5
STRETCH_WORDS = 1024

# Java regex uses a lookup table for listed characters, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Winnowing:
    """Winnowing scheme: texts that share ``guarantee`` consecutive words share a fingerprint."""

    guarantee: int

    @property
    def gram(self) -> int:
        """The number of words in each hashed k-gram."""
        return min(self.guarantee, max(3, self.guarantee // 2))

    @property
    def window(self) -> int:
        """The number of consecutive hashes from which each fingerprint is selected."""
        return self.guarantee - self.gram + 1

    def fingerprints(self, words: Column) -> Column:
        """Return each ``fingerprint`` with the ``position`` of the first window that selected it.

        Ties go to the leftmost hash, so a fingerprint covers at most ``window`` windows.
        """

        def select_fingerprints(hashes: Column, minima: Column) -> Column:
            def is_new_minimum(i: Column) -> Column:
                return (
                    (i == 0)
                    | (minima[i] != minima[i - 1])
                    | (minima[i] == hashes[i - 1])
                )

            return F.transform(
                F.filter(index_range(F.size(minima)), is_new_minimum),
                lambda i: F.struct(minima[i].alias("fingerprint"), i.alias("position")),
            )

        def winnow(hashes: Column) -> Column:
            return let(
                sliding_reduce(hashes, self.window, F.least),
                lambda minima: select_fingerprints(hashes, minima),
            )

        hashed_words = F.transform(words, lambda word: F.xxhash64(word))
        return let(sliding_reduce(hashed_words, self.gram, F.xxhash64), winnow)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    The output has ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and
    ``contaminated`` for each input row. ``passages`` lists the matches as ``start`` and exclusive
    ``end`` word offsets, and ``n_hit`` counts the words they cover. A document is contaminated if
    ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.
    """
    n_words = F.regexp_count(whole_text(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts_df = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    matches_df = _find_passage_matches(docs, benchmark, passage_words).drop("n_words")
    report_df = join_lookup(word_counts_df, matches_df, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("passages", F.array()).alias("passages"),
    )
    return report_df.withColumn("contaminated", _is_contaminated(min_hit_percent))


def without_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags as contaminated."""
    contaminated_df = _find_passage_matches(docs, benchmark, passage_words).filter(
        _is_contaminated(min_hit_percent)
    )
    clean_df = join_lookup(
        keyed_documents(docs), contaminated_df.select("key"), ["key"], "anti"
    )
    return clean_df.select("document.*")


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(whole_text()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, passage_words: int
) -> DataFrame:
    """Return one row per document ``key`` whose text contains a benchmark passage."""
    items_df = (
        benchmark.select("item_id", _extract_words())
        .withColumn("length", F.least(F.size("words"), F.lit(passage_words)))
        .filter("length > 0")
    )
    passages_df = items_df.select(
        "*",
        F.explode(index_range(F.size("words") - F.col("length") + 1)).alias("shift"),
    ).select("item_id", "length", _extract_passage())
    matches_df = join_lookup(
        _find_candidate_passages(docs, items_df, passage_words),
        passages_df.distinct(),
        ["passage", "length"],
        spread_by=["key", "start"],
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    doc_matches_df = matches_df.groupBy("key", "n_words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set(span)).alias("passages"),
    )
    return doc_matches_df.withColumn(
        "n_hit", _count_covered_positions(F.col("passages"))
    )


def _find_candidate_passages(
    docs: DataFrame, items_df: DataFrame, passage_words: int
) -> DataFrame:
    """Return each document ``passage`` that starts in a window whose fingerprint matches an item's.

    Short items need denser fingerprints, so they share schemes by rounding their length down to a
    power of two. Documents are winnowed only at the densities that the benchmark requires.
    """
    lengths = [
        length for (length,) in items_df.select("length").distinct().take(passage_words)
    ]
    schemes = {
        length: Winnowing(
            length if length == passage_words else 2 ** (length.bit_length() - 1)
        )
        for length in sorted(lengths) or [passage_words]
    }

    def select_by_length(get_value) -> Column:
        return F.coalesce(
            *(F.when(F.col("length") == n, get_value(s)) for n, s in schemes.items())
        )

    words = F.col("words")
    item_fingerprints_df = items_df.select(
        "length",
        select_by_length(lambda scheme: scheme.window).alias("window"),
        F.explode(select_by_length(lambda scheme: scheme.fingerprints(words))).alias(
            "print"
        ),
    ).select("print.fingerprint", "length", "window")
    fingerprints = F.concat(
        *(scheme.fingerprints(words) for scheme in dict.fromkeys(schemes.values()))
    )
    max_span_words = max(
        length + scheme.window - 1 for length, scheme in schemes.items()
    )
    # Spark only applies codegen to the next step if the fingerprints are in their own column.
    doc_fingerprints_df = (
        _split_into_chunks(docs, overlap=passage_words - 1)
        .withColumn("prints", fingerprints)
        .select("key", "n_words", "offset", "words", F.inline_outer("prints"))
        .withColumn("words", F.slice(words, F.col("position") + 1, max_span_words))
        .withColumn("position", F.col("offset") + F.col("position"))
    )
    matches_df = join_lookup(
        doc_fingerprints_df,
        item_fingerprints_df.distinct(),
        ["fingerprint"],
        spread_by=["key", "position"],
    )
    return matches_df.withColumn(
        "shift", F.explode(index_range(F.col("window")))
    ).select(
        "key",
        "n_words",
        "length",
        F.expr("position + shift as start"),
        _extract_passage(),
    )


def _split_into_chunks(docs: DataFrame, overlap: int) -> DataFrame:
    """Split documents into overlapping chunks of ``words`` with an ``offset``, to keep rows small."""

    def build_chunk(i: Column) -> Column:
        words = F.slice("words", i * STRETCH_WORDS + 1, STRETCH_WORDS + overlap)
        return F.struct((i * STRETCH_WORDS).alias("offset"), words.alias("words"))

    chunk_indices = index_range(F.ceil(F.size("words") / STRETCH_WORDS).cast("int"))
    n_words = F.size("words").cast("long").alias("n_words")
    tokenized_df = docs.select(document_key().alias("key"), _extract_words())
    return tokenized_df.select(
        "key", n_words, F.inline(F.transform(chunk_indices, build_chunk))
    )


def _extract_passage() -> Column:
    return F.expr("array_join(slice(words, shift + 1, length), ' ') as passage")


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def build_state(total: Column, end: Column) -> Column:
        return F.struct(total.cast("long").alias("total"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return build_state(
            acc["total"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(spans, build_state(F.lit(0), F.lit(0)), merge_span)["total"]
