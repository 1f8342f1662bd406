"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

from clickweir.llm.pii import detect_pii
from clickweir.llm.queries import (
    COUNTED_PII_KINDS,
    read_corpus_table,
    personal_data_report,
)
from tests.llm.support import (
    make_corpus,
    ordered,
    get_physical_plan,
    with_edge_case_rows,
)
from tests.support import rows


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        n * (1 + position % 2)
        for position, n in enumerate(reversed(extract_digits(match)))
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_results(spark, texts):
    return detect_pii(make_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()


def assert_pii_report(spark, data_dir):
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        spans = reference_pii_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in COUNTED_PII_KINDS
        )
        serialized_spans = ",".join(spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert rows(personal_data_report(spark, data_dir)) == ordered(expected)


def test_report_matches_reference_on_corpus(spark, medium_dir):
    assert not re.search(
        "Python|Exchange", get_physical_plan(personal_data_report(spark, medium_dir))
    )
    assert_pii_report(spark, medium_dir)


def test_report_matches_reference_on_random_fragments_and_edge_cases(spark, tmp_path):
    fragments = [
        *"0159.-+@ ()_%aZ\n🙂é",
        *(
            "4111 1111 1111 1111",
            "a.b@mail.example.org",
            "10.0.0.255",
            "256",
            "000000000001",
        ),
        *("+1 (555) 555-0100", "9" * 30, "x@y.z"),
    ]
    rng = Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    make_corpus(spark, with_edge_case_rows(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_pii_report(spark, str(tmp_path))


def test_validates_matches_by_checksum_and_context(spark):
    expected_kinds = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB82WEST12345698765433 now": [],
        "my SSN is 123-45-6789": ["ssn"],
        "it is 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "routing 123456780": ["routing"],
        "routing 123456781": [],
        "call (555) 555-0100": ["localphone"],
        "call about order 555-555-0100": [],
        "call +1 (555) 555-0100": ["phone"],
    }
    actual_kinds = [
        [span.kind for span in row.spans]
        for row in collect_pii_results(spark, expected_kinds)
    ]
    assert actual_kinds == [*expected_kinds.values()]
    texts = ["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is the client"]
    assert [row.spans[0].score for row in collect_pii_results(spark, texts)] == [
        0.5,
        0.75,
        1.0,
    ]


def test_masking_merges_overlaps(spark):
    texts = ["🙂 a@example.org, 10.0.0.1!", "x 10.0.0.1@example.org y", "clean", None]
    expected = ["🙂 <EMAIL>, <IP>!", "x <IP> y", "clean", ""]
    assert [row.masked_text for row in collect_pii_results(spark, texts)] == expected


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é 1.2.3.4" * 20_000,
    ]
    actual = collect_pii_results(spark, texts)
    assert [len(row.spans) for row in actual] == [0, 0, 1, 20_000]
    assert actual[3].spans[-1].end == len(texts[3])
    assert actual[3].masked_text == "é <IP>" * 20_000


def test_empty_table(spark):
    assert collect_pii_results(spark, []) == []
