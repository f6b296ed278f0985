"""Tests for domain classification on held-out data, and for sampling rates against targets and a closed form."""

from collections import Counter

import numpy as np
import pytest

from strongroom.llm.mixing import DomainClassifier, MixtureConfig
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
)

TARGET_SHARES = {"de": 0.3, "en": 0.4, "fr": 0.3}
LANGUAGE_BY_DOC_ID = {
    n: ("en", "en", "en", "en", "de", "de", "fr")[n % 7] for n in range(700)
}
MONOLINGUAL_DOCS = [
    (n, generate_text(n, 20 + n % 60, lang)) for n, lang in LANGUAGE_BY_DOC_ID.items()
]
MIXED_LANGUAGE_DOCS = [
    (
        1000 + n,
        f"{generate_text(n, 3, 'en')} {generate_text(n, 3, ('de', 'fr')[n % 2])}",
    )
    for n in range(300)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *[(n, LANGUAGE_BY_DOC_ID[n]) for n in range(140)],
        (0, "en"),
        (1, None),
        (None, "en"),
    ]
    return DomainClassifier.train(
        make_documents_df(spark, MONOLINGUAL_DOCS),
        spark.createDataFrame(labels, "doc_id long, domain string"),
        20,
    )


def collect_arrays(rates_df):
    rows = rates_df.collect()
    return (
        np.array([row[name] for row in rows], float)
        for name in ("n_tokens", "posteriors", "rate", "copies")
    )


def test_classifies_held_out_docs_and_gives_mixed_docs_soft_posteriors(
    spark, classifier
):
    rows = classifier.classify(
        make_documents_df(
            spark, [*MONOLINGUAL_DOCS[140:], *MIXED_LANGUAGE_DOCS, (2000, None)]
        )
    ).collect()
    posteriors = {row.doc_id: row.posteriors for row in rows}
    is_correct = [
        classifier.domains[np.argmax(posteriors[n])] == LANGUAGE_BY_DOC_ID[n]
        for n in range(140, 700)
    ]
    assert np.mean(is_correct) >= 0.99
    assert sum(max(posteriors[doc_id]) < 0.9 for doc_id, _ in MIXED_LANGUAGE_DOCS) > 100
    assert posteriors[2000] == pytest.approx([1 / 3] * 3)


def test_rates_match_least_squares_solution_and_meet_targets(spark, classifier):
    rates_df = MixtureConfig(TARGET_SHARES, tolerance=1e-6).rates(
        make_documents_df(spark, MONOLINGUAL_DOCS + MIXED_LANGUAGE_DOCS), classifier
    )
    tokens, posteriors, rates, copies = collect_arrays(rates_df)
    domain_tokens = tokens[:, None] * posteriors
    target_tokens = tokens.sum() * np.array(list(TARGET_SHARES.values()))
    expected_rates = 1 + posteriors @ np.linalg.solve(
        domain_tokens.T @ posteriors, target_tokens - domain_tokens.sum(axis=0)
    )
    assert rates == pytest.approx(expected_rates, abs=1e-3)
    assert np.all(np.abs(copies - rates) < 1)
    assert copies @ domain_tokens == pytest.approx(target_tokens, rel=0.1)
    assert not has_python_operator(rates_df)


def test_rates_respect_bounds_and_drop_unlisted_domain(spark, classifier):
    mixture = MixtureConfig(
        {"en": 1, "fr": 1, "unheard of": 5}, max_rate=1, tolerance=1e-3
    )
    tokens, posteriors, rates, copies = collect_arrays(
        mixture.rates(make_documents_df(spark, MONOLINGUAL_DOCS), classifier)
    )
    assert rates.min() >= 0 and rates.max() == copies.max() == 1
    expected_tokens = (rates * tokens) @ posteriors
    assert expected_tokens / expected_tokens.sum() == pytest.approx(
        [0, 0.5, 0.5], abs=0.02
    )


def test_sample_replicates_full_rows_regardless_of_partitioning(spark, classifier):
    documents = MONOLINGUAL_DOCS[:200] + make_edge_case_documents()
    mixture = MixtureConfig(TARGET_SHARES, tolerance=1e-2)
    docs_df = make_documents_df(spark, documents)
    sample_df = mixture.sample(docs_df, classifier)
    copies = dict(
        mixture.rates(make_documents_df(spark, documents, partitions=1), classifier)
        .select("doc_id", "copies")
        .collect()
    )
    assert sample_df.dtypes == docs_df.dtypes and max(copies.values()) > 1
    assert to_multiset(sample_df) == +Counter(
        {row: count * copies[row[0]] for row, count in to_multiset(docs_df).items()}
    )


def test_sample_handles_empty_input_and_untrained_classifier(spark, classifier):
    assert (
        MixtureConfig(TARGET_SHARES)
        .sample(make_documents_df(spark, []), classifier)
        .count()
        == 0
    )
    docs_df = make_documents_df(spark, make_edge_case_documents())
    untrained_classifier = DomainClassifier.train(
        docs_df, spark.createDataFrame([], "doc_id long, domain string")
    )
    assert to_multiset(
        MixtureConfig(TARGET_SHARES).sample(docs_df, untrained_classifier)
    ) == to_multiset(docs_df)
