"""Tests for quality scoring: held-out accuracy and agreement with a per-document k-NN reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweir.llm.columns import in_fold
from clickweir.llm.quality import QualityModel, score_quality
from clickweir.llm.queries import read_corpus_table, quality_scores
from tests.llm.support import (
    make_corpus,
    ordered,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_dataframe, rows


def labels(spark, values):
    return add_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, quality int", values)
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    true_labels = dict(rows(labels_df.select("doc_id", "quality")))
    predictions = rows(quality_scores(spark, medium_dir))
    label_pairs = np.array(
        [
            (true_labels[row[0]], row[3])
            for row in predictions
            if row[1] and row[0] in true_labels
        ]
    )
    assert (label_pairs[:, 0] == label_pairs[:, 1]).mean() > 0.95
    assert label_pairs[label_pairs[:, 0] == 0, 1].mean() < 0.25

    flipped_label = F.when(in_fold(0, 5), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == predictions


def test_batched_scores_match_per_document_reference(spark, medium_dir):
    corpus = read_corpus_table(spark, medium_dir, "documents")
    model = QualityModel.fit(
        corpus, read_corpus_table(spark, medium_dir, "labels"), max_examples=150
    )
    assert len(model.labels) == 150

    def compute_reference_score(text):
        similarities = model.vectors @ model.embed(pa.array([text or ""]))[0]
        threshold = sorted(similarities)[-7] - 1e-9
        weights = [
            value if value >= threshold and value > 0 else 0 for value in similarities
        ]
        return np.average(model.labels, weights=weights if any(weights) else None)

    docs = with_edge_case_rows(
        [*(text for (text,) in rows(corpus.select("text"))[::9]), "go " * 10**6]
    )
    actual = rows(score_quality(make_corpus(spark, docs), model, neighbours=7))
    expected = ordered((doc_id, compute_reference_score(text)) for doc_id, text in docs)
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-8)) for doc_id, score in expected
    ]


def test_includes_tied_neighbours_and_handles_conflicting_or_invalid_labels(spark):
    docs = make_corpus(
        spark, [(1, "a b"), (2, "a b"), (2, "a b"), (3, "a b"), (4, None), (None, "c")]
    )
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (3, 1),
        (3, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    model = QualityModel.fit(docs, labels(spark, edge_case_labels))
    assert sorted(model.labels) == [0, 0.5, 1]
    assert {score for _, score in rows(score_quality(docs, model, neighbours=1))} == {
        0.5
    }


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, "a b")])
    model = QualityModel.fit(docs, labels(spark, []))
    assert rows(score_quality(docs, model)) == [(1, 0.5)]
    assert rows(score_quality(make_corpus(spark, []), model)) == []
