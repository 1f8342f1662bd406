"""Tests for the signature-tree join against an all-pairs comparison of shingle sets."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from clickweir.llm import jaccard, shingles
from clickweir.llm.jaccard import (
    find_near_duplicates,
    find_similar_pairs,
    without_near_duplicates,
)
from clickweir.llm.queries import near_duplicate_groups
from clickweir.llm.signature_tree import Node, Signature, DualTreeTraversal
from tests.llm.support import (
    assert_matches_reference_sql,
    make_corpus,
    ordered,
    random_words,
    with_edge_case_rows,
)
from tests.support import rows


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent=75):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def reference_components(docs):
    """Return the connected components of similar documents as lists of row indices."""
    components = [[index] for index in range(len(docs))]
    for i, j in brute_force_similar_pairs([shingle_set(text) for _, text in docs]):
        if components[i] is not components[j]:
            merged = components[i] + components[j]
            for index in merged:
                components[index] = merged
    return [
        component for index, component in enumerate(components) if index == component[0]
    ]


def min_doc_id(docs, component):
    return min((docs[n][0] for n in component if docs[n][0] is not None), default=None)


def make_near_duplicate_texts():
    """Generate borderline near duplicates, a chain of edits, a shared passage and exact duplicates."""
    rng = Random(6)

    def mutate(words, num_edits, vocab_size=10**6):
        words = list(words)
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = random_words(rng, 1, vocab_size)[0]
        return words

    base = random_words(rng, 90)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 60)]
    for _ in range(40):
        chain.append(mutate(chain[-1], 1))
    variant = mutate(base, 5)
    long_doc = random_words(rng, 30_000)
    texts = [
        *(mutate(base, rng.randrange(5), 2) for _ in range(120)),
        *(mutate(variant, rng.randrange(2)) for _ in range(50)),
        *(passage + random_words(rng, rng.randrange(25)) for _ in range(60)),
        *chain,
        *[random_words(rng, 20)] * 70,
        *(
            list("abcdefgh"),
            list("ABCDEFG"),
            list("abcdef"),
            ["É"],
            ["é"],
            ["x", "y"],
            ["X\ty"],
        ),
        *(
            ["z"] * 5,
            ["z"] * 50,
            ["z"] * 4,
            long_doc,
            long_doc[:24_000],
            long_doc[:15_000],
        ),
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.fixture
def tall_trees(monkeypatch, tiny_batches):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(shingles, "MAX_TASKS_PER_CORE", 1)
    for name, value in {"PART_SETS": 8, "FAN_OUT": 3, "NODE_BITS": 1024}.items():
        monkeypatch.setattr(jaccard, name, value)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(
        near_duplicate_groups(spark, medium_dir), "near_duplicate_groups", medium_dir
    )


@pytest.mark.parametrize("fixtures", [(), ("tall_trees", "no_broadcasts")])
def test_connected_components_match_brute_force(spark, request, fixtures):
    for fixture in fixtures:
        request.getfixturevalue(fixture)
    docs = with_edge_case_rows(make_near_duplicate_texts())
    expected = [
        (
            docs[n][0],
            len(shingle_set(docs[n][1])),
            min_doc_id(docs, component),
            len(component),
        )
        for component in reference_components(docs)
        for n in component
    ]
    assert rows(find_near_duplicates(make_corpus(spark, docs))) == ordered(expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, tall_trees):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, 3) for text in texts]
    canonical_ids = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    pairs, membership = find_similar_pairs(make_corpus(spark, enumerate(texts)), 3, 0.8)
    assert rows(membership) == list(enumerate(canonical_ids))
    assert rows(pairs) == [
        pair
        for pair in brute_force_similar_pairs(shingle_sets, 80)
        if set(pair) <= set(canonical_ids)
    ]


def test_keeps_one_row_per_component(spark):
    docs = with_edge_case_rows(make_near_duplicate_texts()[:80])
    corpus = make_corpus(spark, docs)
    deduplicated = without_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert rows(deduplicated.select("doc_id")) == ordered(
        (min_doc_id(docs, c),) for c in reference_components(docs)
    )


@pytest.mark.parametrize("shift", [0, 20], ids=["copies", "disjoint"])
def test_traversal_makes_linear_number_of_comparisons(monkeypatch, shift):
    calls, original_may_link = [], Signature.may_link
    monkeypatch.setattr(
        Signature, "may_link", lambda *args: calls.append(1) or original_may_link(*args)
    )
    tree = Node.over(
        [Signature((2**20 - 1) << (shift * n), 0, 20, 20, n) for n in range(1000)]
    )
    pairs = DualTreeTraversal(Fraction(3, 4), connecting=True).links(tree, tree)
    assert sorted(pairs) == ([] if shift else [(0, n) for n in range(1, 1000)])
    assert len(calls) < 5000


def test_empty_table_and_invalid_threshold(spark):
    assert rows(find_near_duplicates(make_corpus(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_corpus(spark, []), threshold=0)
