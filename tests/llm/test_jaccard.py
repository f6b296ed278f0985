"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from strongroom.llm import linking
from strongroom.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    make_documents_df,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def jaccard_predicate(similarity):
    threshold = Fraction(str(similarity))
    return (
        lambda a, b: bool(a and b)
        and Fraction(len(a & b), len(a) + len(b) - len(a & b)) >= threshold
    )


def build_corpus():
    """Build near-duplicate clusters, a chain of edits, pairs at the threshold, and short two-word-vocabulary texts."""
    rng, documents = random.Random(2), []
    for group in range(4):
        documents += [
            replace_random_words(
                generate_text(group, 120), 100 * group + n, rng.randrange(5)
            )
            for n in range(15)
        ]
    documents.append(generate_text(10, 150))
    for step in range(25):
        documents.append(replace_random_words(documents[-1], 1000 + step, 2))
    unique_words = [f"w{n}" for n in range(102)]
    documents += [
        " ".join(unique_words),
        " ".join(unique_words[:92]).upper(),
        " ".join(unique_words[11:]),
    ]
    documents += [
        " ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(60)
    ]
    rng.shuffle(documents)
    return [*enumerate(documents), *make_edge_case_documents()]


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_components_match_brute_force(spark_at_scale, monkeypatch, width, similarity):
    monkeypatch.setattr(linking, "POSTINGS_PER_BLOCK", 4)
    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in build_corpus()
        if doc_id is not None
    }
    components = brute_force_components(sets, jaccard_predicate(similarity))
    expected = Counter(
        (doc_id, len(shingles(text, width)), components.get(doc_id))
        for doc_id, text in build_corpus()
    )
    assert (
        to_multiset(
            JaccardJoin(width, similarity).components(
                make_documents_df(spark_at_scale, build_corpus())
            )
        )
        == expected
    )


def test_links_returns_all_similar_pairs_of_representatives(spark):
    sets = {
        doc_id: shingles(text, 3)
        for doc_id, text in build_corpus()
        if doc_id is not None
    }
    representatives = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    pairs_df, members_df = JaccardJoin(3, 0.8).links(
        make_documents_df(spark, build_corpus())
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(representatives.values())), 2)
        if jaccard_predicate(0.8)(sets[a], sets[b])
    ]
    assert sorted(pairs_df.collect()) == expected
    assert dict(members_df.collect()) == {**representatives, None: None}


@pytest.mark.parametrize(
    ("changes", "n_groups", "each"),
    [(1, 1, 3), (6, 600, 10)],
    ids=["linked", "just apart"],
)
def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch, changes, n_groups, each
):
    pair_counts = []
    original_verified = linking.verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    def make_near_duplicate(n):
        """Build variant ``n``. Edits are spaced apart, and any two variants share at most two edit positions."""
        edit_positions = {
            55 * i + 5 * ((n + n // 11 * i + n // 121 * i * i) % 11) + 4
            for i in range(changes)
        }
        return " ".join(
            f"edit{n}" if position in edit_positions else f"w{position}"
            for position in range(340)
        )

    monkeypatch.setattr(linking, "verified", spy_verified)
    components_df = JaccardJoin().components(
        make_documents_df(spark, [(n, make_near_duplicate(n)) for n in range(600)])
    )
    assert len({row.component_id for row in components_df.collect()}) == n_groups
    assert sum(pair_counts) <= each * 600


def test_deduplicate_keeps_one_row_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            (7, replace_random_words(generate_text(1, 200), 1, 1)),
            (3, generate_text(1, 200)),
            (5, generate_text(1, 200)),
            *make_edge_case_documents(),
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [3, -5, 9001, 9002, 9003, 9004, 9006, 9007, 9008, 9009, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(make_documents_df(spark, [])).count() == 0
