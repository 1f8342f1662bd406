"""Test URL rules and host reputation. All hosts are synthetic."""

import re

import numpy as np
import pytest

from clickweir.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from clickweir.llm.url_reputation import beta_quantile, host_reputation, classify_urls
from tests.llm.support import ordered, add_conflicting_columns
from tests.support import make_dataframe, rows


def pages(spark, records):
    return add_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string", records)
    )


def outcomes(spark, host_counts):
    """Build labelled URLs from a mapping of host to (bad page count, total page count)."""
    records = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, total) in host_counts.items()
        for i in range(total)
    ]
    records.append(("http://a.test/", None))
    return add_conflicting_columns(
        make_dataframe(spark, "url string, bad boolean", records)
    )


def reference_url_verdict(page_id, url):
    after_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", after_scheme).groups()
    host = host.encode().lower().decode()
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return page_id, host, path, rule and str(rule), rule and rule.verdict


def collect_url_verdicts(df):
    return rows(
        df.selectExpr("page_id", "host", "path", "rule", "nvl2(rule, verdict, null)")
    )


def test_url_verdicts_apply_rules_and_label_based_reputation(spark, medium_dir):
    result_df = url_verdicts(spark, medium_dir)
    urls = rows(read_corpus_table(spark, medium_dir, "pages").select("page_id", "url"))
    assert collect_url_verdicts(result_df) == [
        reference_url_verdict(*page) for page in urls
    ]
    assert (
        result_df.filter("n_labelled > 0 and bad_share_bound < bad_share").count() > 100
    )


def test_classifies_edge_case_urls_without_labels(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://NET/",
            "http://net",
            "http://internet/",
        ),
        *(
            "HTTP://A.Example.NET/en/x?y#z",
            "http://example.net/EN/",
            "http://myexample.net/en/",
        ),
        *(
            "a://example.com?x=/de/",
            "http://É.org/fr/",
            "x?u=b://example.com/de/\n://c",
            "a://.",
        ),
        *("http://u@example.net:80/", "http://[::1]/"),
        "http://" + "a." * 50_000 + "net/" + "b" * 10**5,
    ]
    records = [*enumerate(urls), (4, urls[4]), (None, urls[7])]
    result_df = classify_urls(pages(spark, records), outcomes(spark, {}), URL_RULES)
    assert collect_url_verdicts(result_df) == ordered(
        reference_url_verdict(*page) for page in records
    )
    unmatched_df = result_df.filter("rule is null").select(
        "verdict", "bad_share", "bad_share_bound"
    )
    assert set(rows(unmatched_df)) == {("allow", 0.5, 0.0)}


def test_domain_prior_applies_until_host_labels_outweigh_it(spark, either_join):
    host_counts = {
        f"h{n}.good{d}.test": (n % 5, 30) for n in range(40) for d in range(6)
    }
    host_counts |= {f"h{n}.spam.test": (24 + n % 6, 30) for n in range(40)}
    host_counts |= {"rogue.good0.test": (380, 400), "honest.spam.test": (2, 300)}
    host_counts["one.good1.test"] = 1, 1
    expected_verdicts = {
        "new.spam.test": "block",
        "user@H1.spam.test.:8080": "block",
        "rogue.good0.test": "block",
        "new.good0.test": "allow",
        "honest.spam.test": "allow",
        "one.good1.test": "allow",
        "unknown.invalid": "allow",
    }
    pages_df = pages(spark, enumerate(f"https://{host}/" for host in expected_verdicts))
    actual = (
        classify_urls(pages_df, outcomes(spark, host_counts))
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in actual] == list(expected_verdicts.values())
    assert actual[1].n_labelled == 30
    assert actual[3].bad_share < 0.3 and 0.1 < actual[5].bad_share < 0.7


def test_extracts_registered_domains(spark):
    expected_domains = {
        "a.b.example.com": "example.com",
        "www.example.co.uk": "example.co.uk",
        "www.me.pages.test": "me.pages.test",
        "192.0.2.7:80": "192.0.2.7",
        "localhost": "localhost",
    }
    hosts_df = make_dataframe(spark, "host string", zip(expected_domains))
    result_df = host_reputation(hosts_df, outcomes(spark, {}), suffixes=["pages.test"])
    assert dict(rows(result_df.select("host", "domain"))) == expected_domains


@pytest.mark.parametrize(
    ("alpha", "beta"), [(1, 1), (0.3, 9), (4, 0.5), (20, 300), (3e8, 7e8)]
)
def test_beta_quantiles_match_random_samples(alpha, beta):
    samples = np.random.default_rng(1).beta(alpha, beta, 400_000)
    for probability in (0.05, 0.5):
        quantile = beta_quantile(np.array([alpha]), np.array([beta]), probability)
        assert (samples < quantile).mean() == pytest.approx(probability, abs=0.003)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(classify_urls(pages(spark, []), outcomes(spark, {"a.test": (1, 2)}))) == []
    )
