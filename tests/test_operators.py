"""Test skew-resistant operators against brute-force results, and check the physical plans that matter at scale."""

import random
from collections import defaultdict, deque
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from strongroom.operators import deltas
from strongroom.operators.deltas import SourceBatch
from strongroom.operators.frames import estimate_size_bytes
from strongroom.operators.graphs import connected_components, compute_hop_counts
from strongroom.operators.joins import selective_semi_join, lookup_join
from strongroom.operators.records import thinned
from strongroom.operators.timelines import detect_state_changes, with_preceding_max
from strongroom.operators.versions import build_history, build_merged_history
from strongroom.plans.loads.appending import append_deliveries
from strongroom.plans.loads.loader import append_extracts
from strongroom.plans.loads.table_queries import slice_orders, slice_region
from strongroom.plans.marts.queries import mart_top_customers
from strongroom.plans.serving.views import dimension, entity_rows
from strongroom.sources.landing import Extracts
from strongroom.sources.scratch import ScratchSpace
from strongroom.wholesale import HUB_ORDER, ORDERS, SAT_ORDER, SAT_ORDER_STATUS
from tests.building import (
    make_arrow_table,
    make_extract_row,
    make_source_df,
    make_vault,
    week_ts,
)
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    sorted_rows,
    find_unshuffled_scans,
)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    conf = df.sparkSession.conf
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    conf.set(coalesce_key, "false")
    try:
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        conf.unset(coalesce_key)
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed_facts(spark_at_scale):
    """A fact DataFrame in which a third of the rows share one hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 8 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark_at_scale.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark_at_scale, skewed_facts, how):
    dimension_df = spark_at_scale.range(4000).selectExpr(
        "id % 3000 AS key", "id AS payload"
    )
    salted_df = lookup_join(skewed_facts, dimension_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed_facts.join(dimension_df, ["key"], how))


def test_salted_lookup_join_distributes_hot_and_null_keys(spark_at_scale, skewed_facts):
    joined_df = lookup_join(
        skewed_facts,
        spark_at_scale.range(6000).selectExpr("id AS key"),
        ["key"],
        "left",
    )
    assert max_partition_share(joined_df) < 1 / 5


def test_semi_join_above_broadcast_threshold_uses_bloom_filter_and_stays_exact(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 4000)
    df = session.range(-20_000, 20_000).selectExpr("id", "nullif(id DIV 2, 7) AS key")
    keys_df = session.range(-10_000, 10_000, 20).selectExpr("nullif(id, 0) AS key")
    matched_df = selective_semi_join(df, keys_df)
    assert "bit_or" in get_physical_plan(matched_df)
    assert_same_rows(matched_df, df.filter("key % 20 = 0 AND key != 0"))


def test_hot_key_is_deduplicated_before_shuffle_by_key(spark_at_scale):
    rows = [make_extract_row(i % 2, o_orderkey=0) for i in range(300)] + [
        make_extract_row(1, o_orderkey=1) for _ in range(2)
    ]
    reduced_df = thinned(make_source_df(spark_at_scale, ORDERS, rows), ORDERS)
    assert sorted_rows(reduced_df, "row_id") == [(row["row_id"],) for row in rows[-4:]]


@pytest.fixture(scope="module")
def events():
    """Events with timestamps unique per key, ranging from dense bursts to long gaps. Two of the keys are hot."""
    rng = random.Random(3)
    return [
        {
            "key": key,
            "at": week_ts(0) + timedelta(seconds=second),
            "state": rng.choice([None, 1, 1, 2]),
            "n": second,
        }
        for key, (count, span) in enumerate(
            [(1, 10), (300, 600), (300, 20_000), (30, 10**6)]
        )
        for second in sorted(rng.sample(range(span), count))
    ]


EVENT_COLUMNS = {"key": "int", "at": "timestamp", "state": "int", "n": "int"}


@pytest.mark.parametrize(
    "period", [timedelta(seconds=5), timedelta(minutes=10), timedelta(days=9999)]
)
def test_state_changes_are_independent_of_period(spark_at_scale, events, period):
    expected, last_change_by_key = [], {}
    for row in events:
        previous = last_change_by_key.get(row["key"])
        if previous is None or previous["state"] != row["state"]:
            expected.append((row["key"], row["n"], previous and previous["n"]))
            last_change_by_key[row["key"]] = row
    events_df = spark_at_scale.createDataFrame(make_arrow_table(EVENT_COLUMNS, events))
    changes_df = detect_state_changes(
        events_df, "key", "at", "state", ["n"], max_period=period
    )
    assert "_period" in get_physical_plan(changes_df)
    assert (
        sorted_rows(changes_df.selectExpr("key", "n", "previous.n AS earlier"))
        == expected
    )


@pytest.mark.parametrize("period", [timedelta(seconds=5), timedelta(minutes=10)])
def test_preceding_max_is_independent_of_period(spark_at_scale, events, period):
    expected, max_by_key = [], {}
    for row in events:
        expected.append((row["key"], row["n"], max_by_key.get(row["key"])))
        max_by_key[row["key"]] = max(
            max_by_key.get(row["key"], 0), row["n"] * (row["n"] % 7)
        )
    events_df = spark_at_scale.createDataFrame(
        make_arrow_table(EVENT_COLUMNS, events)
    ).selectExpr("*", "n * (n % 7) AS value")
    result_df = with_preceding_max(
        events_df, "key", ["at"], "value", "most", max_period=period
    )
    assert "_period" in get_physical_plan(result_df)
    assert sorted_rows(result_df, "key", "n", "most") == expected


def test_approximate_semi_join_keeps_all_matches_without_shuffling_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 4000)
    filtered_df = selective_semi_join(
        session.range(100_000), session.range(0, 100_000, 100), exactly=False
    )
    (input_scan,) = find_unshuffled_scans(filtered_df)
    assert "step=1," in input_scan
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < 3000
    )


def test_single_key_burst_is_distributed_across_partitions(spark_at_scale):
    burst_df = spark_at_scale.range(6000).selectExpr(
        "1 AS key", "timestamp_millis(id) AS at", "id"
    )
    assert (
        max_partition_share(detect_state_changes(burst_df, "key", "at", "id", ["id"]))
        < 1 / 4
    )


def test_bursts_months_apart_are_both_distributed_across_partitions(spark_at_scale):
    timestamp_expr = "timestamp_millis(id + id % 2 * 10000000000) AS at"
    bursts_df = spark_at_scale.range(6000).selectExpr("1 AS key", timestamp_expr, "id")
    assert (
        max_partition_share(detect_state_changes(bursts_df, "key", "at", "id", ["id"]))
        < 1 / 4
    )


def test_hot_key_histories_are_partitioned_by_period_and_match_baseline(
    spark, spark_at_scale, events
):
    def build_histories(session):
        events_df = session.createDataFrame(make_arrow_table(EVENT_COLUMNS, events))
        versions_df = events_df.selectExpr(
            "key", "at AS valid_from", "timestamp(NULL) AS valid_to", "n"
        )
        satellite_dfs = {
            "rare": versions_df.filter("n % 41 = 0"),
            "even": versions_df.filter("n % 2 = 0"),
        }
        return build_history(versions_df, "key"), build_merged_history(
            satellite_dfs, "key"
        ).select("*", "rare.n", "even.n").drop(*satellite_dfs)

    for partitioned_df, baseline_df in zip(
        build_histories(spark_at_scale), build_histories(spark), strict=True
    ):
        assert "_period" in get_physical_plan(
            partitioned_df
        ) and "_period" not in get_physical_plan(baseline_df)
        assert_same_rows(partitioned_df, baseline_df)


def reference_distances(edges, start):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def create_edges_df(spark, edges):
    rows = [{"one": src, "other": dst} for src, dst in edges]
    return spark.createDataFrame(
        make_arrow_table({"one": "bigint", "other": "bigint"}, rows)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(120), 120)),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    edges += [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(50)]
    roots = {
        node: min(reference_distances(edges, node)) for edge in edges for node in edge
    }
    with ScratchSpace(spark, "test") as scratch:
        actual = sorted_rows(
            connected_components(create_edges_df(spark, edges), scratch)
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_hop_counts_on_cyclic_graph(spark):
    edges = [*pairwise([*range(9), 0]), (4, 20), (20, 21), (21, 21), (30, 31)]
    directed_edges_df = create_edges_df(spark, edges + [edge[::-1] for edge in edges])
    directed_edges_df = directed_edges_df.selectExpr(
        "one AS id", "named_struct('id', other) AS neighbour"
    )
    with ScratchSpace(spark, "test") as scratch:
        assert sorted_rows(
            compute_hop_counts(directed_edges_df, spark.range(1), scratch)
        ) == sorted(reference_distances(edges, 0).items())


def test_bucketed_vault_does_not_shuffle_history(spark_at_scale, tmp_path, sample_dir):
    vault = make_vault(
        spark_at_scale, tmp_path, HUB_ORDER, *ORDERS.satellites, buckets=3
    )
    extracts = Extracts.read(spark_at_scale, sample_dir, [ORDERS])
    append_extracts(vault, extracts)
    candidates_df = deltas.build_candidate_versions(
        SourceBatch(ORDERS, extracts[ORDERS], "erp"), SAT_ORDER, buckets=3
    )
    delta_df = deltas.detect_changed_versions(
        candidates_df, SAT_ORDER, vault.read_by_key(SAT_ORDER)
    )
    assert get_physical_plan(vault.arrange(SAT_ORDER, delta_df)).count("Exchange") == 1
    delta_with_deletes_df = deltas.detect_snapshot_changes(
        candidates_df, SAT_ORDER, vault.read_by_key(SAT_ORDER), extracts.all_times
    )
    assert (
        get_physical_plan(vault.arrange(SAT_ORDER, delta_with_deletes_df)).count(
            "Exchange"
        )
        == 1
    )
    for build_view in (entity_rows, dimension):
        assert "Exchange" not in get_physical_plan(
            build_view(vault, HUB_ORDER, ORDERS.satellites)
        )


def test_slice_too_large_to_broadcast_uses_shuffled_hash_join_with_history(
    spark, tmp_path, sample_dir, monkeypatch
):
    session = spark.newSession()
    vault = make_vault(session, tmp_path, SAT_ORDER, buckets=4)
    extracts = Extracts.read(session, sample_dir, [ORDERS])
    append_extracts(vault, extracts)
    batch = SourceBatch(
        vault.model.source_of(SAT_ORDER), extracts[ORDERS], "erp", is_slice=True
    )
    keys_df = deltas.build_key_rows(batch, HUB_ORDER).select(HUB_ORDER.key)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(keys_df) // 2
    )
    appended_dfs = []
    monkeypatch.setattr(vault, "append", lambda _, df, _bytes: appended_dfs.append(df))
    append_deliveries(vault, [batch])
    assert (
        "ShuffledHashJoin" in get_physical_plan(appended_dfs[0])
        and appended_dfs[0].isEmpty()
    )


def test_satellite_load_prunes_columns_and_shuffles_once(spark, sample_dir):
    batch = SourceBatch(
        ORDERS, Extracts.read(spark, sample_dir, [ORDERS])[ORDERS], "erp"
    )
    plan = get_physical_plan(deltas.build_initial_versions(batch, SAT_ORDER_STATUS))
    assert plan.count("Exchange") == 1 and "o_comment" not in plan


def test_extract_and_date_filters_are_pushed_down_to_scan(spark, sample_dir):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(slice_orders(verbose_session, sample_dir))
    assert "EqualTo(extract_ts," in plan and "EqualTo(o_orderdate,1998-04-22)" in plan


def test_slice_does_not_recompute_upstream_slices(spark_at_scale, sample_dir):
    scanned_files = {
        file.split("/")[-1]
        for file in slice_region(spark_at_scale, sample_dir).inputFiles()
    }
    assert {name for name in scanned_files if name.startswith("erp_")} == {
        "erp_region.parquet"
    }


def test_top_customers_limit_is_applied_before_shuffle(spark_at_scale, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        mart_top_customers(spark_at_scale, sample_dir)
    )
