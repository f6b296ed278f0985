"""Test secret patterns, sliding-window entropy and redaction. All credentials here are fake."""

import base64
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strongroom.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_documents

API_KEY = "q7Zt3LmX9vB2nRc8KpW4yHs6JdF1gAe5"
HEX_DIGEST = "04dbebab91ab85687d33eeaaf9ac699e1188f962"


def scan_secrets(text):
    return [
        (kind, text[start:end]) for kind, start, end, _ in SecretScanner().scan(text)
    ]


@given(st.text("abcdef", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_reports_overlapping_matches_and_ignores_short_ones():
    text = f'😀 Token = "{HEX_DIGEST}" passwd: short AKIA123456789012 AKIA12345678901 ſecret=12345678 {HEX_DIGEST[:19]}'
    token_matches = [
        ("assign", f'Token = "{HEX_DIGEST}'),
        ("hex", HEX_DIGEST),
        ("entropy", HEX_DIGEST),
    ]
    assert scan_secrets(text) == [*token_matches, ("access", "AKIA123456789012")]


def test_rejected_match_is_not_rescanned():
    assert scan_secrets("token=token =abcdefgh") == []


def test_entropy_detects_nearly_all_random_keys_in_full():
    rng = random.Random(3)
    for encode in (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ):
        keys = [encode(rng.randbytes(30)).decode() for _ in range(200)]
        assert (
            sum(scan_secrets(f"use {key} here") == [("entropy", key)] for key in keys)
            >= 196
        )


def test_sliding_window_detects_key_in_low_entropy_string():
    ((kind, secret),) = scan_secrets("x1" * 5000 + API_KEY + "y2" * 5000)
    assert kind == "entropy" and API_KEY in secret and len(secret) < len(API_KEY) + 20


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b04e6-7c89-41d5-9a0c-6b35e82c7f01",
        "Zwischenpruefungsordnungsparagraph",
        "AbstractSingletonProxyFactoryBean",
        "docs/guides/2024/quick-start_with-python3",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "9807915762804490123654",
        f"{API_KEY}EXAMPLE",
    ],
)
def test_allowlist_suppresses_false_positives(harmless):
    assert scan_secrets(harmless) == []
    assert SecretScanner(allowed=()).scan(harmless) != []


def test_scans_every_row_and_redacts_only_secrets(spark):
    docs_with_secrets = [
        (1, f"😀 password = '{HEX_DIGEST}' and {API_KEY}."),
        (1, "api_key:12345678"),
        (None, f"{API_KEY} " * 2000),
    ]
    docs_df = make_documents_df(spark, docs_with_secrets + make_edge_case_documents())
    expected = Counter(
        (i, tuple(SecretScanner().scan(text or "")))
        for i, text in docs_with_secrets + make_edge_case_documents()
    )
    assert to_multiset(find_secrets(docs_df)) == expected

    redacted_df = redact_secrets(docs_df)
    expected_redacted = [
        (1, "😀 password = '[SECRET]' and [SECRET]."),
        (1, "api_key:[SECRET]"),
        (None, "[SECRET] " * 2000),
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df.select("doc_id", "text", "n_chars")) == Counter(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_redacted + make_edge_case_documents()
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").count() == 0
    assert redact_secrets(make_documents_df(spark, [])).count() == 0
