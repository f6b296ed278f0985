"""Test packing plans against lower bounds and a best-fit baseline, and packed sequences against the tokenizer."""

import os
import random
import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm.packing import assemble_sequences, pack_pieces
from strongroom.llm.packing_plan import build_linear_groups, plan_layouts
from strongroom.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(histogram, capacity, groups, small):
    layouts = plan_layouts(histogram, capacity, groups, small)
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.used <= capacity and layout.count > 0
        packed_counts.update(
            {length: count * layout.count for length, count in layout.lengths.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**6)),
    st.integers(1, 30),
    st.integers(0, 20),
)
def test_plan_assigns_every_piece_exactly_once(histogram, groups, small):
    count_sequences(histogram, 40, groups, small)


def test_linear_groups_have_equal_size_and_round_lengths_up():
    groups = build_linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_configuration_packing_beats_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_sequences(histogram, 100, groups=5, small=10) == 9000
    assert count_sequences(histogram, 100, groups=5, small=99) == 11000


def test_trillion_pieces_pack_within_one_percent_of_lower_bound():
    rng = random.Random(5)
    lengths = Counter(
        min(2048, 1 + int(rng.lognormvariate(6.3, 0.9))) for _ in range(50_000)
    )
    histogram = {length: count * 20_000_000 for length, count in lengths.items()}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_sequences(histogram, 2048, groups=400, small=256)
        <= 1.01 * total_tokens / 2048
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    edge_case_text = "It's, <|endoftext|>. <|EndOfText|> Twice\u00a0CUT, we'll. é. 12.5% \u0301x\x1cy\x85z"
    documents = [(1, edge_case_text), *make_edge_case_documents()]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for piece, start in enumerate(range(0, len(ids), 100)):
            piece_ids = ids[start : start + 100]
            expected[
                doc_id,
                piece,
                start,
                len(piece_ids),
                struct.pack(f"<{len(piece_ids)}I", *piece_ids),
            ] += 1
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, documents),
        tokenizer_path(name),
        100,
        7,
        by_word=by_word,
    )
    assert to_multiset(pieces_df) == expected


def test_sequences_are_contiguous_and_preserve_every_piece(spark_at_scale):
    docs_df = make_documents_df(
        spark_at_scale,
        [(n, generate_text(n, 3 * (n % 30))) for n in range(300)]
        + make_edge_case_documents(),
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path(), 128, 0, by_word=True)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS rank", "'x' AS offset"), 128, groups=40
    )
    assert to_multiset(packed_df.select(pieces_df.columns)) == to_multiset(pieces_df)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 128


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []), tokenizer_path(), 128, 0
            ),
            128,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 129 AS length"), 128)
