"""End-to-end pipeline tests with injected bad documents, generated from the corpus vocabulary."""

from random import Random

import corpus_pipeline
from clickweir import storage
from clickweir.llm.queries import read_corpus_table
from clickweir.llm.tokenizer import Tokenizer
from tests.llm.support import add_conflicting_columns
from tests.support import make_dataframe, rows

SCHEMA = "doc_id bigint, text string, lang string"


def write_corpus(spark, data_dir, docs, items):
    add_conflicting_columns(make_dataframe(spark, SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_dataframe(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_drops_injected_documents_and_keeps_clean_ones(spark, small_dir, tmp_path):
    rng, words_by_lang = Random(13), {}
    for lang, text in rows(
        read_corpus_table(spark, small_dir, "documents").select("lang", "text")
    ):
        words_by_lang.setdefault(lang, []).extend(text.split())
    clean_docs = [
        (100 + n, " ".join(rng.choices(words_by_lang[lang], k=200)), lang)
        for n, lang in enumerate(list(words_by_lang) * 15)
    ]
    item, filler = (
        " ".join(rng.choices(words_by_lang["en"], k=length)) for length in (20, 100)
    )
    injected_docs = [
        (1, None, "en"),
        (2, "123 ?!", None),
        (3, *clean_docs[0][1:]),
        (None, *clean_docs[1][1:]),
        clean_docs[2],
        (900, clean_docs[3][1] + " the end", clean_docs[3][2]),
        (901, f"{filler} {item}", "en"),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, clean_docs + injected_docs, [(1, item)])
    )
    encode = Tokenizer.load().text_encoding().encode_ordinary
    assert rows(result.select("doc_id", "ids")) == [
        (doc_id, encode(text)) for doc_id, text, _ in clean_docs
    ]

    temp_dir = storage.new_temp_path(spark, "unused").rpartition("/")[0]
    stored_names = {
        name.rpartition("-")[0] for name in storage.list_folder(spark, temp_dir)
    }
    assert stored_names.intersection(dict(corpus_pipeline.STAGES)) == {"bpe_encoding"}
    assert read_corpus_table(spark, str(tmp_path), "documents").count() == len(
        clean_docs + injected_docs
    )


def test_stages_handle_empty_tables_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs = read_corpus_table(spark, data_dir, "documents")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert all(result.isEmpty() for result in results)
