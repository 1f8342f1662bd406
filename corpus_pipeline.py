"""Corpus pipeline: language filtering, exact and near deduplication, decontamination, tokenization.

Each stage reads the full output of the previous one. All but the last return rows of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm.bpe import round_trip
from clickweir.llm.decontamination import without_contaminated
from clickweir.llm.exact_dedup import drop_exact_duplicates
from clickweir.llm.jaccard import without_near_duplicates
from clickweir.llm.language import LanguageModel, drop_rejected_language
from clickweir.llm.queries import read_corpus_table
from clickweir.llm.tokenizer import Tokenizer
from clickweir.storage import register_temp_path, new_temp_path, release, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return drop_rejected_language(docs, LanguageModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a digest of the decoded text."""
    return round_trip(docs, Tokenizer.load())


STAGES = [
    ("language_id", filter_language),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each stage's output is written to the shared directory and released once the next stage
    completes, so the directory never holds more than two versions of the corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        output_path = register_temp_path(new_temp_path(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_path:
            release(spark, previous_path)
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return docs
