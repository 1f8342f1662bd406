"""Queries that run each operator on a full table in a data directory and report with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm import bpe, warc
from clickweir.llm.columns import in_fold, whole_text
from clickweir.llm.decontamination import detect_contamination
from clickweir.llm.exact_dedup import find_exact_duplicates
from clickweir.llm.jaccard import find_near_duplicates
from clickweir.llm.language import LanguageModel, identify_language
from clickweir.llm.pii import detect_pii
from clickweir.llm.quality import QualityModel, score_quality
from clickweir.llm.token_counts import count_tokens, line_sections
from clickweir.llm.tokenizer import Tokenizer
from clickweir.llm.url_reputation import ALLOW, BLOCK, UrlRule, classify_urls
from clickweir.storage import new_temp_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
MIN_QUALITY = 0.3
ARCHIVE_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to host reputation.

    A page is matched to a labelled document by the id at the end of its URL path. The page is
    flagged as bad if any label marks that document as toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]++)(?:/|\.html)?(?:[?#]|\z)", 1
    )
    page_docs = pages.select("url", url_doc_id.try_cast("long").alias("doc_id"))
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_flags = labels.groupBy("doc_id").agg(
        F.expr("max(greatest(1 - quality, toxic)) = 1 as bad")
    )
    return classify_urls(pages, page_docs.join(doc_flags, "doc_id"), URL_RULES)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-line token counts for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, line_sections(whole_text()), Tokenizer.load())


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index each page's record and payload."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_temp_path(spark, "archives")
    id_type = pages.schema["page_id"].dataType
    warc.write_archives(pages, archive_dir)
    index = warc.build_payload_index(
        warc.read_archives(spark, archive_dir, ARCHIVE_SPLIT_BYTES)
    )
    return index.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near duplicates."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, Tokenizer.load(), keep_ids=False)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
