"""Tests for exact deduplication against SQL and Python reference implementations."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickweir.llm.exact_dedup import (
    RepeatFilter,
    find_exact_duplicates,
    drop_exact_duplicates,
)
from clickweir.llm.queries import exact_copy_groups
from tests.llm.support import (
    assert_matches_reference_sql,
    make_corpus,
    ordered,
    get_physical_plan,
    with_edge_case_rows,
)
from tests.support import rows

DOCS = with_edge_case_rows(
    ["hot"] * 60 + ["Hot", "hot ", "y" * 10**6, "y" * 10**6, *map(str, range(90))]
)
DOCS += [(900, "tied"), (900, "tied"), (None, "nameless"), (None, "nameless")]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ordered(DOCS):
        ids_by_text[text or ""].append(doc_id)
    return ids_by_text


def test_query_matches_reference_sql(spark, medium_dir):
    result = exact_copy_groups(spark, medium_dir)
    assert "Python" not in get_physical_plan(result)
    assert_matches_reference_sql(result, "exact_copy_groups", medium_dir)


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_keeps_exactly_one_row_with_largest_id(spark, either_join, max_filter_words):
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            position == len(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups().items()
        for position, doc_id in enumerate(ids, 1)
    ]
    assert rows(
        find_exact_duplicates(make_corpus(spark, DOCS), max_filter_words)
    ) == ordered(expected)


def test_deduplication_preserves_schema(spark):
    docs = make_corpus(spark, DOCS).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = rows(deduplicated.selectExpr("doc_id", "nvl(text, '')"))
    assert actual == ordered((ids[-1], text) for text, ids in groups().items())


def test_filter_has_few_false_positives_and_unique_rows_skip_shuffle(spark):
    digests = spark.range(20_000).selectExpr(
        "sha2(string(greatest(id, 999)), 256) as digest"
    )
    unique, candidates = RepeatFilter.of(digests).split(digests)
    assert 1000 <= candidates.count() < 1000 + 0.01 * 19_000
    assert "hashpartitioning" not in get_physical_plan(unique)


def test_empty_table(spark):
    assert rows(find_exact_duplicates(make_corpus(spark, []))) == []
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
