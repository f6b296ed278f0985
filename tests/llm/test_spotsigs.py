"""Test spot signatures against a pure-Python reference, and their matching against an all-pairs comparison."""

import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from strongroom.llm.spotsigs import SpotSigs, format_signatures, jaccard_similarity
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    make_documents_df,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
)


def reference_spot_signatures(text, settings):
    words = [word.lower() for word in regex.findall(r"[\p{L}\p{Nd}\p{M}]+", text or "")]
    stopwords = {*settings.anchors, *settings.skipped}

    def build_chain(position, skip_words):
        next_words = [
            word
            for word in words[position + 1 : position + 60]
            if word not in skip_words
        ]
        return (
            words[position],
            *next_words[settings.distance - 1 :: settings.distance][: settings.chain],
        )

    anchored_chains = {
        build_chain(position, stopwords)
        for position, word in enumerate(words)
        if word in settings.anchors
    }
    return (
        anchored_chains
        or {build_chain(position, ()) for position in range(len(words))}
        or {text or ""}
    )


@pytest.mark.parametrize("settings", [SpotSigs(), SpotSigs(chain=3, distance=2)])
def test_jaccard_similarity_of_signatures_matches_reference(spark, settings):
    original = generate_text(1, 80)
    documents = [
        (n, replace_random_words(original, n, 3 * n)) for n in range(12)
    ] + make_edge_case_documents()
    doc_signatures = settings.signatures(col("text"))
    original_signatures = settings.signatures(lit(original))
    similarity_df = make_documents_df(spark, documents).select(
        "text",
        F.size(doc_signatures),
        jaccard_similarity(doc_signatures, original_signatures),
    )
    assert not has_python_operator(similarity_df)
    for text, size, similarity in similarity_df.collect():
        a = reference_spot_signatures(text, settings)
        b = reference_spot_signatures(original, settings)
        assert (size, similarity) == (len(a), pytest.approx(len(a & b) / len(a | b)))


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = "The quick fox is over a lazy dog tonight"
    texts = [
        article,
        f"Home | Login | Shop\n{article.upper()}!\nContact | Imprint",
        "The slow fox is here",
        None,
        "",
    ]
    signatures = SpotSigs().signatures(col("text"))
    fingerprints = dict(
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", format_signatures(signatures))
        .collect()
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] == fingerprints[4] != ""


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_near_duplicate_clusters_match_brute_force(spark_at_scale, similarity):
    rng = random.Random(4)
    texts = [
        replace_random_words(
            generate_text(n % 6, rng.randrange(40, 200)), n, rng.randrange(8)
        )
        for n in range(120)
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    signatures_by_id = {
        doc_id: reference_spot_signatures(text, SpotSigs())
        for doc_id, text in documents
        if doc_id is not None
    }
    component_by_id = brute_force_components(
        signatures_by_id,
        lambda a, b: 10 * len(a & b) >= round(10 * similarity) * len(a | b),
    )
    expected = Counter(
        (
            doc_id,
            len(reference_spot_signatures(text, SpotSigs())),
            component_by_id.get(doc_id),
        )
        for doc_id, text in documents
    )
    assert (
        to_multiset(
            SpotSigs().near_duplicates(
                make_documents_df(spark_at_scale, documents), similarity
            )
        )
        == expected
    )


def test_fingerprints_report_similarity_to_other_text_versions(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "the red fox and the old dog"),
            (2, "The red fox, and the old dog."),
            (3, None),
        ],
    )
    earlier_text = when(col("doc_id") == 1, "the red fox and the new cat")
    fingerprints_df = SpotSigs().fingerprints(
        docs_df.withColumn("earlier", earlier_text), ["earlier"]
    )
    rows = sorted(
        fingerprints_df.select(
            "doc_id", "n_chars", "near_earlier", "class_id"
        ).collect()
    )
    assert rows == [(1, 27, 1 / 3, 1), (2, 29, 0, 1), (3, 0, 1, 3)]


def test_handles_empty_input(spark):
    assert SpotSigs().near_duplicates(make_documents_df(spark, [])).count() == 0
