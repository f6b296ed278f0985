"""Test De Bruijn graph compaction, and repeated passage removal against a sequential reference scan."""

import random
from collections import Counter

import pytest

from strongroom.llm.substring_dedup import remove_repeated_passages, find_repeated_paths
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tokenize,
)


def reference_substring_dedup(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda document: (document[0] is None, document[0])
    ):
        words, removed_positions = tokenize(text), set()
        for i in range(len(words) - window + 1):
            if tuple(words[i : i + window]) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(tuple(words[i : i + window]))
        results[doc_id] = (
            doc_id,
            len(words),
            " ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ),
        )
    return Counter(results[doc_id] for doc_id, _ in documents)


def build_corpus():
    rng = random.Random(1)
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    return [
        *[
            (
                n,
                f"{generate_text(100 + n, n)}\n{passage}\t{generate_text(200 + n, 30 - n)}",
            )
            for n in range(31)
        ],
        *[(70 - n, replace_random_words(original, n, n % 4)) for n in range(20)],
        *[
            (100 + n, " ".join(rng.choices("aaaaaaab", k=10 + 5 * n)))
            for n in range(20)
        ],
        (130, generate_text(3, 20)),
        (131, generate_text(3, 20).replace(" ", "  ")),
        (132, generate_text(3, 19)),
        (133, f"{generate_text(4, 25)} {generate_text(4, 25)}"),
        (134, generate_text(9010, 60)),
        (135, " ".join(generate_text(9008, 30_000).split()[20_000:20_100])),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("window", [20, 2])
def test_dedup_matches_sequential_reference(spark_at_scale, window):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark_at_scale, build_corpus()), window
    )
    assert to_multiset(
        deduped_df.select("doc_id", "n_words", "kept")
    ) == reference_substring_dedup(build_corpus(), window)


def test_long_repeat_is_compacted_and_split_only_at_branches(spark):
    words = generate_text(1, 5000).split()
    documents = [
        (1, " ".join(["preface", *words])),
        (2, " ".join(words)),
        (3, " ".join([*words[:100], "elsewhere"])),
    ]
    paths_df = find_repeated_paths(make_documents_df(spark, documents)).drop("version")
    assert sorted(paths_df.collect()) == [
        (2, 0, 100, 1, 1),
        (2, 81, 5000, 1, 82),
        (3, 0, 100, 1, 1),
    ]


def test_keeps_one_occurrence_when_texts_share_doc_id(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(
            spark,
            [(1, f"left {generate_text(1, 30)}"), (1, f"{generate_text(1, 30)} right")],
        )
    )
    assert sorted(len(row.kept.split()) for row in deduped_df.collect()) == [1, 31]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
