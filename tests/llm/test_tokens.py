"""Test encoding, decoding and token attribution against reference tokenizer libraries."""

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from clickweir.llm import bpe
from clickweir.llm.queries import read_corpus_table, line_token_counts, token_round_trip
from clickweir.llm.token_counts import (
    AttributionRule,
    count_tokens,
    concat_fields,
    line_sections,
)
from clickweir.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ordered,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_dataframe, rows

TOKENIZER = Tokenizer.load()
ENCODING = TOKENIZER.text_encoding()
SECTIONED_DOC_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


def random_texts(count):
    rng = Random(7)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        " the",
        "tion",
        "'s",
        "\u088f",
        "\U00011de0",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def expected_digests(doc_id, text):
    ids = np.array(ENCODING.encode_ordinary(text or ""), "<u4")
    return (
        doc_id,
        len(ids),
        sha256(ids).hexdigest(),
        sha256((text or "").encode()).hexdigest(),
    )


def test_corpus_round_trip_matches_reference_tokenizer(spark, medium_dir):
    docs = rows(
        read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    assert rows(token_round_trip(spark, medium_dir)) == [
        expected_digests(*doc) for doc in docs
    ]


def test_round_trip_handles_edge_cases_across_blocks_and_batches(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 300)
    docs = with_edge_case_rows(random_texts(150))
    expected = [
        (*expected_digests(*doc), ENCODING.encode_ordinary(doc[1] or ""))
        for doc in docs
    ]
    assert rows(bpe.round_trip(make_corpus(spark, docs), TOKENIZER)) == ordered(
        expected
    )


def test_round_trip_handles_very_long_texts_and_words(spark):
    docs = list(enumerate(["ab" * 100_000, " " * 100_000 + "x", "the end. " * 100_000]))
    result_df = bpe.round_trip(make_corpus(spark, docs), TOKENIZER, keep_ids=False)
    assert rows(result_df) == [expected_digests(*doc) for doc in docs]


def test_unknown_ids_decode_to_null(spark):
    ids = [[31373, 995], None, [], [31373, 99_999], [None]]
    df = add_conflicting_columns(
        make_dataframe(spark, "n int, ids array<int>", enumerate(ids))
    )
    decoded = rows(bpe.decode(df, TOKENIZER).select("n", "decoded"))
    assert decoded == list(enumerate([b"hello world", b"", b"", None, None]))


def test_line_token_counts_sum_to_document_total(spark, medium_dir):
    texts = dict(
        rows(read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text"))
    )
    actual = line_token_counts(spark, medium_dir).toArrow().to_pylist()
    assert len(actual) == len(texts)
    for row in actual:
        text, lines = texts[row["doc_id"]], row["sections"]
        line_texts = [text[line["start"] : line["end"]].rstrip("\n") for line in lines]
        assert line_texts == text.split("\n")
        assert (
            sum(line["n_tokens"] for line in lines)
            == row["n_tokens"]
            == expected_digests(0, text)[1]
        )


@pytest.mark.parametrize("rule", AttributionRule)
def test_attribution_matches_huggingface_offsets(spark, rule):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path))
    rng = Random(8)
    hf_tokenizer.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
    docs, expected = [], []
    for doc_id, text in enumerate(random_texts(200)):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        docs.append((doc_id, text, [("part", *span) for span in reversed(spans)]))
        counts = [0] * len(spans)
        n_crossing = 0
        offsets = hf_tokenizer.encode(text).offsets
        for start, end in offsets:
            overlaps = [min(end, high) - max(start, low) for low, high in spans]
            if overlapping := [i for i, overlap in enumerate(overlaps) if overlap > 0]:
                index_by_rule = {
                    AttributionRule.FIRST: overlapping[0],
                    AttributionRule.LAST: overlapping[-1],
                }
                counts[index_by_rule.get(rule, overlaps.index(max(overlaps)))] += 1
                n_crossing += len(overlapping) > 1
        expected.append(
            (doc_id, len(offsets), n_crossing, len(offsets) - sum(counts), counts)
        )
    result_df = count_tokens(
        make_dataframe(spark, SECTIONED_DOC_SCHEMA, docs),
        F.col("parts"),
        TOKENIZER,
        rule,
    )
    assert (
        rows(result_df.withColumn("sections", F.col("sections.n_tokens"))) == expected
    )
    assert sum(row[2] for row in expected) > 100


def test_count_tokens_handles_concatenated_fields_and_invalid_sections(spark):
    schema = "doc_id int, title string, note string, body string"
    df = make_dataframe(spark, schema, [(1, "a b", None, "c")])
    text, sections = concat_fields(["title", "note", "body"])
    (actual,) = count_tokens(df.withColumn("text", text), sections, TOKENIZER).collect()
    assert actual[1:] == (
        5,
        0,
        2,
        [("title", 0, 3, 2), ("note", 4, 4, 0), ("body", 5, 6, 1)],
    )

    parts = [
        ("rest", 1, None),
        None,
        ("head", -5, 3),
        ("beyond", 90, 99),
        ("backwards", 2, 1),
    ]
    df = make_dataframe(
        spark,
        SECTIONED_DOC_SCHEMA,
        [(1, "a b c d", parts), (2, "a b", None), (3, None, parts[:1])],
    )
    actual = count_tokens(df, F.col("parts"), TOKENIZER).orderBy("doc_id").collect()
    expected = [
        ("head", 0, 3, 2),
        ("rest", 3, 7, 2),
        ("backwards", 7, 7, 0),
        ("beyond", 7, 7, 0),
    ]
    assert [row[3:] for row in actual] == [
        (0, expected),
        (2, []),
        (0, [("rest", 0, 0, 0)]),
    ]


def test_count_tokens_handles_edge_cases_and_very_long_texts(spark):
    docs = with_edge_case_rows(["line\n" * 30_000])
    df = make_corpus(spark, [*docs, (99, " " * 1_200_000 + "x")])
    result_df = count_tokens(df, line_sections(df.text), TOKENIZER).select(
        "doc_id", "n_tokens"
    )
    assert rows(result_df) == ordered(
        [*(expected_digests(*doc)[:2] for doc in docs), (99, 1_200_000)]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert rows(bpe.round_trip(docs_df, TOKENIZER)) == []
    assert rows(count_tokens(docs_df, line_sections(docs_df.text), TOKENIZER)) == []
