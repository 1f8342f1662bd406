"""Helpers for building small corpora with edge-case rows. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.definitions import load_definition
from tests.support import make_dataframe, rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size digest word bits document score spans words position label ids sections host "
    "path rule verdict payload original ticket bucket block lang_pred kept n_words stays"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00 nul \x00",
    "ÀÉÎ İstanbul ß 中文 العربية 🙂👍🏽 e\u0301",
    "it's  they'LL\u00a0go\u2028\x1c\x85 1234567 ...\n\n\n  end  ",
    "<|endoftext|>",
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could cause collisions or resolution errors in the operators."""
    extra_columns = [
        F.lit("extra").alias(name)
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_corpus(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs and add conflicting columns."""
    return add_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", docs)
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Number the texts from 0 and append edge-case texts, a duplicate row, a duplicate id and null ids."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *docs,
        docs[0],
        (0, "another text under the same id"),
        (None, docs[0][1]),
        (None, None),
    ]


def random_words(rng: Random, length: int, vocab_size: int = 10**6) -> list[str]:
    """Generate ``length`` random words from a vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def ordered(values: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``rows``."""
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the columns and rows match those of the named SQL query run in DuckDB."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    cursor = connection.execute(load_definition(query_name))
    assert result.columns == [column[0] for column in cursor.description]
    assert rows(result) == ordered(cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
