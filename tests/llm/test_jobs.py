"""CLI tests for the corpus jobs. All texts and addresses are synthetic."""

from random import Random

import pytest

from clickweir.llm.__main__ import main
from clickweir.llm.queries import read_corpus_table
from tests.llm.support import make_corpus, random_words
from tests.support import make_dataframe, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and saves output under the command name."""

    def run_command(command: str):
        args = command.replace("~", str(tmp_path)).split()
        main([*args, "--save", f"{tmp_path}/{args[0]}"])
        return spark.read.parquet(f"{tmp_path}/{args[0]}")

    return run_command


def test_jobs_can_be_chained(spark, run, tmp_path):
    base_text, item = (" ".join(random_words(Random(seed), 14)) for seed in (1, 2))
    texts = [
        None,
        "write to ann@example.org",
        base_text,
        base_text,
        f"{base_text} and so on and on",
        item,
    ]
    docs = make_corpus(spark, enumerate(texts))
    docs.write.parquet(f"{tmp_path}/raw")
    make_dataframe(spark, "item_id bigint, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/items"
    )

    run("mask-personal-data --documents ~/raw")
    run("drop-exact-copies --documents ~/mask-personal-data")
    run("drop-near-duplicates --documents ~/drop-exact-copies --threshold 0.6")
    clean_docs = run(
        "drop-contaminated --documents ~/drop-near-duplicates --benchmark ~/items"
    )
    assert clean_docs.dtypes == docs.dtypes
    assert rows(clean_docs.select("doc_id", "text")) == [
        (0, None),
        (1, "write to <EMAIL>"),
        (3, base_text),
    ]

    tokens = run("encode-documents --documents ~/drop-contaminated")
    counts = run("count-line-tokens --documents ~/drop-contaminated")
    expected_counts = tokens.selectExpr("doc_id", "size(ids)")
    assert rows(counts.select("doc_id", "n_tokens")) == rows(expected_counts)
    decoded = run("decode-tokens --tokens ~/encode-documents").select(
        "doc_id", "decoded"
    )
    assert rows(decoded) == [
        (0, b""),
        (1, b"write to <EMAIL>"),
        (3, base_text.encode()),
    ]


def test_applies_url_rules_and_archives_pages(spark, run, tmp_path):
    urls = [
        "http://a.example.net/en/x",
        "http://a.example.net/de/x",
        "http://example.org/",
    ]
    pages = make_dataframe(
        spark, PAGE_SCHEMA, [(n, url, f"<p>{n}") for n, url in enumerate(urls)]
    )
    pages.write.parquet(f"{tmp_path}/pages")
    pages.selectExpr("url", "false as bad").write.parquet(f"{tmp_path}/seen")

    verdicts = run(
        "judge-pages --pages ~/pages --outcomes ~/seen --block NET --allow example.net/en"
    )
    assert rows(verdicts.select("page_id", "rule", "verdict")) == [
        (0, "example.net/en", "allow"),
        (1, "net", "block"),
        (2, None, "allow"),
    ]
    assert rows(run("archive-pages --pages ~/pages --archives ~/warc")) == [(3,)]
    records = run("unpack-archives --archives ~/warc --split-bytes 100")
    assert rows(records.selectExpr("url", "string(payload)")) == rows(
        pages.drop("page_id")
    )


def test_models_train_and_predict_on_separate_tables(spark, run, small_dir, tmp_path):
    training_docs = read_corpus_table(spark, small_dir, "documents")
    examples_path = f"{small_dir}/documents.parquet"
    text = " ".join(
        text for (text,) in rows(training_docs.filter("lang = 'en'").select("text"))
    )
    make_corpus(spark, [(-1, text), (-2, "404")]).write.parquet(f"{tmp_path}/new")

    filtered = run(f"filter-language --documents ~/new --examples {examples_path}")
    assert rows(filtered.select("doc_id")) == [(-1,)]
    training_args = f"--examples {examples_path} --labels {small_dir}/labels.parquet"
    scores = dict(rows(run(f"rate-quality --documents ~/new {training_args}")))
    assert scores.keys() == {-1, -2} and all(
        0 <= score <= 1 for score in scores.values()
    )
