"""Test Hilbert curve indexing, shard balance and file pruning."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, shiftright

from strongroom.llm.ranking import with_global_rank
from strongroom.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
)

DIMENSIONS = ["source", "lang", "n_chars"]
DOCUMENTS = [
    (n, "same text" if n % 3 == 0 else generate_text(n, n % 40)) for n in range(300)
] + make_edge_case_documents()


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, width, bits):
    coordinates = [
        (shiftright("id", axis * bits) % (1 << bits)).cast("int")
        for axis in range(width)
    ]
    path = sorted(
        spark.range(1 << width * bits)
        .select(hilbert_index(coordinates, bits), array(*coordinates))
        .collect()
    )
    assert [index for index, _ in path] == list(range(len(path)))
    assert all(
        sum(abs(a - b) for a, b in zip(p[1], q[1], strict=True)) == 1
        for p, q in pairwise(path)
    )


def test_ranks_and_running_totals_are_global_across_partitions(spark_at_scale):
    df = spark_at_scale.range(500).selectExpr("id", "id % 2 AS hot", "id % 7 AS weight")
    ranked_rows = sorted(
        with_global_rank(df, ["hot", "id"], "weight").collect(),
        key=lambda row: (row.hot, row.id),
    )
    assert [row.rank for row in ranked_rows] == list(range(500))
    assert all(
        b.weight_before == a.weight_before + a.weight for a, b in pairwise(ranked_rows)
    )


def test_shards_are_balanced_contiguous_hilbert_ranges(spark):
    sharded_df = assign_shards(make_documents_df(spark, DOCUMENTS), DIMENSIONS, 16)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in DOCUMENTS]
    assert Counter(row[:3] for row in rows) == Counter(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded_docs
    )
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert [row.slot for row in rows] == [
        slot for shard in range(16) for slot in range(counts[shard])
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    assert not has_python_operator(sharded_df)
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(make_documents_df(spark, DOCUMENTS, partitions=1), DIMENSIONS, 16)
    )


def test_bytes_strategy_balances_shard_sizes(spark):
    documents = DOCUMENTS[:300]
    shard_sizes = defaultdict(int)
    for row in assign_shards(
        make_documents_df(spark, documents), DIMENSIONS, 4, "bytes"
    ).collect():
        shard_sizes[row.shard] += row.size
    max_doc_size = max(len(text) + 1 for _, text in documents)
    assert all(
        abs(size - sum(shard_sizes.values()) / 4) <= max_doc_size
        for size in shard_sizes.values()
    )


def test_written_files_allow_data_skipping_on_every_dimension(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'' AS text", "id % 64 AS x", "id div 64 AS y", "1 AS shard"
    )
    write_shards(
        grid_df,
        str(tmp_path / "out"),
        ["x", "y"],
        shards=4,
        law="rows",
        rows_per_file=256,
    )
    files = [
        pq.read_table(path, columns=["x", "y"]).to_pydict()
        for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert sum(len(file["x"]) for file in files) == 4096
    for axis in "xy":
        assert (
            sum(min(file[axis]) <= 20 <= max(file[axis]) for file in files)
            <= len(files) / 3
        )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), DIMENSIONS, 16).count() == 0
