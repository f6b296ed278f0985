"""Test quality ledger metrics against a pure-Python reference, and the quality policies."""

import random
from collections import Counter

import pytest

from strongroom.llm import quality
from strongroom.llm.quality import (
    MINIMAL_POLICY,
    STANDARD_POLICY,
    QualityPolicy,
    rules_to_bitmask,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
    tokenize,
)

# Synthetic low-quality documents.
LOW_QUALITY_DOCS = {
    101: " | ".join(generate_text(1, 40).split()),
    102: generate_text(2, 40).upper(),
    103: "\n".join([generate_text(3, 8)] * 6),
    104: " ".join(str(number) for number in range(1000, 1040)),
    105: "too short to keep.",
}


def reference_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    clean_docs = [(n, f"{generate_text(n, 50)}.") for n in range(5)]
    return quality.build_ledger(
        make_documents_df(spark, [*clean_docs, *LOW_QUALITY_DOCS.items()]),
        str(tmp_path_factory.mktemp("q") / "ledger"),
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(1)
    noisy_docs = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#é\t", "\n", " \r\n"], k=n)))
        for n in range(80)
    ]
    documents = noisy_docs + make_edge_case_documents()
    ledger = quality.build_ledger(
        make_documents_df(spark, documents), str(tmp_path / "ledger")
    )
    metrics_df = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(metrics_df) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in documents
    )


def test_policies_evaluate_stored_rule_bitmask(ledger):
    def get_rejected_ids(policy):
        return {
            row.doc_id
            for row in quality.apply_policy(ledger, policy).filter("NOT kept").collect()
        }

    assert get_rejected_ids(STANDARD_POLICY) == set(LOW_QUALITY_DOCS)
    assert get_rejected_ids(MINIMAL_POLICY) == {103, 105}
    assert get_rejected_ids(
        QualityPolicy(3, fatal=(), warnings=("duplicate_lines", "no_sentences"))
    ) == {103}
    with pytest.raises(ValueError, match="spelling"):
        get_rejected_ids(QualityPolicy(4, fatal=("spelling",)))


def test_ablations_report_removals_unique_to_each_rule(ledger):
    by_rule = {
        row.rule: row for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert set(by_rule) == set(quality.RULES)
    assert by_rule["shouting"][1:4] == (1, 1, 40)
    assert by_rule["repeated_phrases"][1:4] == (1, 0, 0)
    assert by_rule["repeated_phrases"].always_with == rules_to_bitmask(
        ["repeated_phrases", "duplicate_lines", "no_sentences"]
    )
    assert by_rule["short_lines"][1:] == (0, 0, 0, None, None)


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and not has_python_operator(filtered_df)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        9008: 1,
        9009: 2,
        None: 1,
    }
    assert quality.filter_by_policy(make_documents_df(spark, [])).count() == 0
