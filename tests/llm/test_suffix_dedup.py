"""Test two-stage suffix sorting, and repeated string removal against a brute-force substring count."""

from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.suffix_array import build_lcp_array, s_type_mask, build_suffix_array
from strongroom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=150).map(bytes),
    st.sampled_from([1, 5, 8, 200]),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    assert list(s_type_mask(data)) == [
        text[i:] < text[i + 1 :] for i in range(len(text))
    ]
    suffix_array = build_suffix_array(data, depth)
    prefixes = [(text + bytes(depth))[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert list(build_lcp_array(data, suffix_array, depth)) == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def reference_suffix_dedup(documents, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        text[i : i + length]
        for _, text in encoded_docs
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        removed_runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained_bytes


def build_corpus():
    passage = generate_text(1, 60, "de")
    original = generate_text(2, 300)
    text_to_split = generate_text(3, 45)
    return [
        *[
            (
                n,
                f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 40 - n)}",
            )
            for n in range(40)
        ],
        *[(50 + n, replace_random_words(original, n, n % 3)) for n in range(12)],
        (70, "<" + "x" * 3 + generate_text(4, 90)[:197] + ">"),
        (71, "[" + "x" * 3 + generate_text(4, 90)[:197] + "]"),
        (72, f"<{generate_text(5, 90)[:199]}>"),
        (72, f"[{generate_text(5, 90)[:199]}]"),
        (74, text_to_split[:150]),
        (75, text_to_split[150:]),
        (76, text_to_split),
        (77, "z" * 201),
        (78, "y" * 200),
        (79, "\0" * 450),
        (80, generate_text(9008, 30_000)[32_600:33_000]),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("length", "crowd_bytes"), [(200, 1 << 21), (200, 1000), (13, 1 << 21)]
)
def test_dedup_matches_brute_force(spark_at_scale, length, crowd_bytes):
    deduped_df = remove_repeated_strings(
        make_documents_df(spark_at_scale, build_corpus()),
        length,
        crowd_bytes=crowd_bytes,
    )
    assert to_multiset(deduped_df) == Counter(
        reference_suffix_dedup(build_corpus(), length)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).count() == 0
