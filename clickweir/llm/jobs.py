"""Command-line jobs that run the operators on Parquet tables.

Each job takes its inputs as paths. Filter jobs preserve all columns, so the saved output of one
job can be used as the input of the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm import bpe, decontamination, jaccard, language, pii, quality, warc
from clickweir.llm.columns import whole_text
from clickweir.llm.exact_dedup import drop_exact_duplicates
from clickweir.llm.token_counts import count_tokens, line_sections
from clickweir.llm.tokenizer import Tokenizer
from clickweir.llm.url_reputation import (
    ALLOW,
    BLOCK,
    CONFIDENCE,
    MAX_BAD_SHARE,
    UrlRule,
    classify_urls,
)


def judge_pages(
    spark: SparkSession,
    pages: str,
    outcomes: str,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Allow or block each page by URL rule (e.g. ``example.com/ads/``), else by host reputation.

    ``outcomes`` has the columns ``url`` and ``bad``. Block takes precedence for a rule in both lists.
    """
    rules = [UrlRule.parse(BLOCK, pattern) for pattern in block]
    rules += [UrlRule.parse(ALLOW, pattern) for pattern in allow]
    read = spark.read.parquet
    return classify_urls(read(pages), read(outcomes), rules, max_bad_share, confidence)


def mask_personal_data(
    spark: SparkSession, documents: str, min_score: float = pii.MIN_SCORE
) -> DataFrame:
    """Replace PII in each text with an entity type placeholder. Null text stays null."""
    spans = pii.find_pii_spans(whole_text(), min_score=min_score)
    return spark.read.parquet(documents).withColumn(
        "text", pii.mask_spans(F.col("text"), spans)
    )


def count_line_tokens(
    spark: SparkSession, documents: str, ranks: str | None = None
) -> DataFrame:
    """Count tokens per document and per line, using the rank file ``ranks``."""
    docs = spark.read.parquet(documents)
    return count_tokens(docs, line_sections(whole_text()), Tokenizer.load(ranks))


def archive_pages(spark: SparkSession, pages: str, archives: str) -> DataFrame:
    """Write pages as WARC files to the empty directory ``archives`` and return the record count."""
    record_count = warc.write_archives(spark.read.parquet(pages), archives)
    return spark.range(1).select(F.lit(record_count).cast("long").alias("records"))


def unpack_archives(
    spark: SparkSession, archives: str, split_bytes: int = warc.SPLIT_BYTES
) -> DataFrame:
    """Read records from WARC files, using input splits of ``split_bytes`` bytes."""
    return warc.read_archives(spark, archives, split_bytes)


def filter_language(
    spark: SparkSession,
    documents: str,
    examples: str | None = None,
    min_margin: float = language.MIN_MARGIN,
    max_examples: int = language.MAX_EXAMPLES,
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on ``text`` and ``lang`` from ``examples``, which defaults to ``documents``.
    """
    model = language.LanguageModel.fit(
        spark.read.parquet(examples or documents), max_examples
    )
    return language.drop_rejected_language(
        spark.read.parquet(documents), model, min_margin
    )


def drop_exact_copies(spark: SparkSession, documents: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(spark.read.parquet(documents))


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    shingle_words: int = jaccard.SHINGLE_WORDS,
    threshold: float = jaccard.THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return jaccard.without_near_duplicates(
        spark.read.parquet(documents), shingle_words, threshold
    )


def drop_contaminated(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    passage_words: int = decontamination.PASSAGE_WORDS,
    min_hit_percent: int = decontamination.MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop documents that overlap too much with the benchmark."""
    docs = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    return decontamination.without_contaminated(
        docs, benchmark_items, passage_words, min_hit_percent
    )


def rate_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    examples: str | None = None,
    neighbours: int = quality.NEIGHBOURS,
    max_examples: int = quality.MAX_EXAMPLES,
) -> DataFrame:
    """Score document quality by k-nearest-neighbour voting over labelled examples.

    ``labels`` assigns a ``quality`` to ids in ``examples``, which defaults to ``documents``.
    """
    read = spark.read.parquet
    model = quality.QualityModel.fit(
        read(examples or documents), read(labels), max_examples
    )
    return quality.score_quality(read(documents), model, neighbours)


def encode_documents(
    spark: SparkSession, documents: str, ranks: str | None = None
) -> DataFrame:
    """Encode each text as token ``ids``, using the rank file ``ranks``."""
    return bpe.encode(spark.read.parquet(documents), Tokenizer.load(ranks))


def decode_tokens(
    spark: SparkSession, tokens: str, ranks: str | None = None
) -> DataFrame:
    """Add the bytes decoded from each row's token ``ids``."""
    return bpe.decode(spark.read.parquet(tokens), Tokenizer.load(ranks))
