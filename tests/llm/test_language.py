"""Tests for language identification: held-out accuracy and error-correcting output codes."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.llm.columns import in_fold
from clickweir.llm.language import (
    LanguageModel,
    build_codewords,
    identify_language,
    drop_rejected_language,
)
from clickweir.llm.queries import read_corpus_table, language_predictions
from tests.llm.support import make_corpus, add_conflicting_columns, with_edge_case_rows
from tests.support import make_dataframe, rows

# One alphabet per synthetic language.
ALPHABETS = [
    "abcde",
    "cdefg",
    "fghij",
    "klmno",
    "αβγδε",
    "абвгд",
    "日本語文字",
    "ñóíáé",
    "uvwxy",
]


def random_text(rng, alphabet, length=40):
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(length))


def fit(spark, examples, **fit_kwargs):
    training_docs = add_conflicting_columns(
        make_dataframe(spark, "lang string, text string", examples)
    )
    return LanguageModel.fit(training_docs, **fit_kwargs)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    examples = [
        (alphabet, random_text(rng, alphabet))
        for alphabet in ALPHABETS * 20 + ALPHABETS[:1] * 1500
    ]
    return fit(
        spark, [*examples, examples[0], (None, "abc"), ("mute", None), ("mute", "1 2")]
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_corpus_table(spark, medium_dir, "documents")
    true_labels = dict(rows(docs.select("doc_id", "lang")))
    predictions = rows(language_predictions(spark, medium_dir))
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, *_ in predictions
        if held_out
    ]
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert np.mean([row[-1] for row in predictions]) < 0.01

    relabelled = docs.withColumn(
        "lang", F.when(in_fold(2, 4), "xx").otherwise(docs.lang)
    )
    relabelled.drop("source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(language_predictions(spark, str(tmp_path))) == predictions


def test_identifies_rare_languages_and_uses_full_text(spark, model):
    rng = Random(10)
    texts = [random_text(rng, alphabet, 8).upper() for alphabet in ALPHABETS]
    texts.append(
        random_text(rng, ALPHABETS[0], 5000) + random_text(rng, ALPHABETS[4], 60_000)
    )
    predictions = rows(identify_language(make_corpus(spark, enumerate(texts)), model))
    assert [row[1] for row in predictions] == [*ALPHABETS, ALPHABETS[4]]


def test_mixed_text_is_ambiguous_and_non_alphabetic_text_is_undetermined(spark, model):
    rng = Random(11)
    greek = random_text(rng, ALPHABETS[4])
    cyrillic = random_text(rng, ALPHABETS[5])
    docs = make_corpus(
        spark, enumerate([greek, f"{greek} {cyrillic}", None, "", "12 ?! 🙂"])
    )
    predictions = (
        identify_language(docs, model, min_margin=0.2).orderBy("doc_id").collect()
    )
    assert [row.ambiguous for row in predictions] == [False, True, False, False, False]
    assert [(row.lang_pred, row.score) for row in predictions[2:]] == [("und", 0.0)] * 3
    filtered = drop_rejected_language(docs, model, min_margin=0.2)
    assert (filtered.dtypes, rows(filtered.select("doc_id"))) == (docs.dtypes, [(0,)])


def test_edge_case_rows_and_empty_tables(spark, model):
    docs = with_edge_case_rows(["abcde abc"])
    assert len(rows(identify_language(make_corpus(spark, docs), model))) == len(docs)
    assert rows(identify_language(make_corpus(spark, []), model)) == []


def test_models_trained_on_zero_or_one_language(spark):
    docs = make_corpus(spark, [(1, "abc")])
    for examples, expected in (
        ([], ("und", 0, False)),
        ([("en", "the")], ("en", 1, False)),
    ):
        predictions = identify_language(docs, fit(spark, examples))
        assert rows(predictions.select("lang_pred", "score", "rejected")) == [expected]


def test_training_sample_is_bounded_and_balanced(spark):
    examples = [("big", f"a {n}") for n in range(500)] + [("small", "b"), ("tiny", "c")]
    assert fit(spark, examples, max_examples=2).languages == ["big", "small"]


@pytest.mark.parametrize("count", [4, 6, 7, 20])
def test_decode_corrects_single_error_and_picks_first_language_on_ties(count):
    codewords = build_codewords(count)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    model = LanguageModel(
        list(range(count)),
        codewords,
        codewords.T,
        np.ones(codewords.shape) / codewords.shape[1],
    )
    single_bit_errors = codewords[-1] * (1 - 2 * np.eye(codewords.shape[1]))
    assert set(model.decode(single_bit_errors)[0]) == {count - 1}
    assert [
        output[0] for output in model.decode(0 * single_bit_errors)
    ] == pytest.approx([0, 1 / count, 0])
