"""Tests for winnowing-based decontamination against a brute-force passage search."""

from random import Random

import regex
from pyspark.sql import functions as F

from clickweir.llm import decontamination
from clickweir.llm.decontamination import (
    Winnowing,
    detect_contamination,
    without_contaminated,
)
from clickweir.llm.queries import contamination_report
from tests.llm.support import (
    assert_matches_reference_sql,
    make_corpus,
    ordered,
    random_words,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_dataframe, rows


def benchmark(spark, items):
    return add_conflicting_columns(
        make_dataframe(spark, "item_id bigint, text string", items)
    )


def words(text):
    return regex.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id, text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        width = min(len(item), 13)
        passages = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)}
        for start in range(len(doc_words) if item else 0):
            if tuple(doc_words[start : start + width]) in passages:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_words
    )
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        is_contaminated,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(
        contamination_report(spark, medium_dir), "benchmark_overlap", medium_dir
    )


def test_detects_items_of_varying_length_in_repetitive_texts(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", 17)
    rng = Random(3)
    sources = [random_words(rng, length, 40) for length in range(1, 30)]
    sources += [
        random_words(rng, 30, 2),
        ["w0"] * 15,
        ["w1", "w0"] * 5,
        ["ÀÉÎ", "İstanbul"],
    ]
    texts = []
    for source in rng.choices(sources, k=200):
        start, vocab_size = rng.choice([0, 0, 1, 3]), rng.choice([1, 2, 999])
        prefix, suffix = (
            random_words(rng, rng.randrange(30), vocab_size) for _ in range(2)
        )
        excerpt = source[start : start + rng.choice([12, 13, 14, 99])]
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(prefix + excerpt + suffix).upper()
        )
    items = [
        *enumerate(map(" ".join, sources)),
        (50, None),
        (51, "?!"),
        (None, "nul"),
        (3, "x"),
    ]
    items.append(items[20])
    docs = with_edge_case_rows(texts)
    tokenized_items = [(item_id, words(text)) for item_id, text in items]
    actual = detect_contamination(make_corpus(spark, docs), benchmark(spark, items))
    assert rows(actual.drop("passages")) == ordered(
        reference_contamination(*doc, tokenized_items) for doc in docs
    )


def test_flags_five_percent_overlap_and_scans_long_texts_fully(spark):
    item = random_words(Random(4), 13)
    texts = [" ".join(["pad"] * padding + item) for padding in (247, 248, 200_000)]
    docs = make_corpus(spark, enumerate(texts))
    items = benchmark(spark, [(1, " ".join(item))])
    actual = detect_contamination(docs, items).selectExpr(
        "doc_id", "passages.start", "contaminated"
    )
    assert rows(actual) == [(0, [247], True), (1, [248], False), (2, [200_000], False)]
    clean_docs = without_contaminated(
        docs.union(make_corpus(spark, [(0, "clean"), (None, texts[0])])), items
    )
    assert (clean_docs.dtypes, rows(clean_docs.select("doc_id"))) == (
        docs.dtypes,
        [(0,), (1,), (2,)],
    )


def test_winnowing_density_is_about_two_ninths(spark):
    df = make_dataframe(
        spark, "words array<string>", [(random_words(Random(5), 9000),)]
    )
    assert (
        1800 < df.select(F.size(Winnowing(13).fingerprints(df.words))).first()[0] < 2200
    )


def test_empty_tables(spark):
    assert (
        rows(detect_contamination(make_corpus(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    actual = detect_contamination(
        make_corpus(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert rows(actual) == [(1, 2, 0, [], [], False)]
