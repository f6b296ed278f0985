"""Tests for approximate aggregates against exact results, and for the quality of the ML models."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from strongroom.plans.analytics import late_delivery, queries, segments
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    ORDERS,
    WHOLESALE_MODEL,
)
from tests.building import (
    make_extract_row,
    make_source_df,
    write_landing_file,
    md5,
    make_change_message,
)
from tests.comparing import as_tuples, select, sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact, num_exact_columns):
    """Assert that the leading columns match exactly and the rest are within 5% or an absolute error of 2."""
    exact_by_key = {row[:num_exact_columns]: row[num_exact_columns:] for row in exact}
    assert len(estimated) == len(exact_by_key)
    for row in estimated:
        assert row[num_exact_columns:] == pytest.approx(
            exact_by_key[row[:num_exact_columns]], rel=0.05, abs=2
        )


def test_key_growth(spark, tables):
    exact = select(
        tables,
        """SELECT source_table, extract_ts, count(*), count(DISTINCT key_text),
            (SELECT count(DISTINCT key_text) FROM landed
                WHERE source_table = l.source_table AND extract_ts <= l.extract_ts)
        FROM landed l GROUP BY 1, 2""",
    )
    assert_estimates_close(
        as_tuples(queries.approx_key_growth(spark, tables)), exact, 3
    )


def test_key_growth_with_cardinality_above_sketch_capacity(spark, tmp_path):
    rows = [
        make_extract_row(week, o_orderkey=key + 20_000 * week)
        for week in (1, 2)
        for key in range(40_000)
    ]
    for source in WHOLESALE_MODEL.sources:
        write_landing_file(tmp_path, source, rows if source == ORDERS else [])
    growth = sorted_rows(queries.approx_key_growth(spark, str(tmp_path)))
    assert [count for row in growth for count in row[3:]] == pytest.approx(
        [40_000] * 3 + [60_000], rel=0.05
    )


def test_geo_distinct_counts(spark, tables):
    exact = select(
        tables,
        """SELECT s_nationkey, date_trunc('month', l_shipdate)::DATE AS month, count(*),
            count(DISTINCT l_orderkey), count(DISTINCT o_custkey), count(DISTINCT l_partkey)
        FROM last_line JOIN last_order ON l_orderkey = o_orderkey JOIN last_supplier ON l_suppkey = s_suppkey
        WHERE l_shipdate IS NOT NULL AND s_nationkey IS NOT NULL
        GROUP BY s_nationkey, ROLLUP (month)""",
    )
    assert_estimates_close(
        as_tuples(queries.approx_geo_distinct_counts(spark, tables)), exact, 3
    )


def test_order_value_quantiles(spark, tables):
    totals_by_nation = dict(
        select(
            tables,
            """SELECT c_nationkey, list(o_totalprice ORDER BY o_totalprice)
            FROM last_order JOIN last_customer ON o_custkey = c_custkey WHERE o_totalprice IS NOT NULL GROUP BY 1""",
        )
    )
    estimated = as_tuples(queries.approx_order_value_quantiles(spark, tables))
    assert {row[0]: row[1] for row in estimated} == {
        nation: len(values) for nation, values in totals_by_nation.items()
    }
    for nation, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, total in enumerate(totals_by_nation[nation], start=1)
                if total == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def assert_hot_keys(spark, landing_dir):
    hot_keys = {
        row[:2]: row[2:]
        for row in as_tuples(queries.approx_hot_link_keys(spark, str(landing_dir)))
    }
    for column, source in queries.SKEW_PRONE_KEYS.items():
        counts = dict(
            select(
                landing_dir,
                f"SELECT {column}, count({column}) FROM {source.name} GROUP BY 1",
            )
        )
        total = sum(counts.values())
        for value, count in counts.items():
            if (column, value) in hot_keys:
                assert count >= 0.005 * total
                assert hot_keys.pop((column, value)) == (
                    pytest.approx(count, abs=0.005 * total),
                    total,
                )
            else:
                assert count < 0.01 * total
    assert not hot_keys


def test_hot_link_keys(spark, tables):
    assert_hot_keys(spark, tables)


def test_hot_link_keys_with_cardinality_above_sketch_capacity(spark, tmp_path):
    keys = [-1] * 610 + [-2] * 290 + list(range(59_100))
    random.Random(1).shuffle(keys)
    write_landing_file(
        tmp_path, ORDERS, [make_extract_row(1, o_custkey=key) for key in keys]
    )
    write_landing_file(tmp_path, LINE_ITEMS, [])
    write_landing_file(tmp_path, CUSTOMER_FEED, [])
    assert_hot_keys(spark, tmp_path)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def test_clustering_cost_is_close_to_best_of_ten_reference_kmeans_runs(spark, tmp_path):
    rng = random.Random(2)
    orders = [
        make_extract_row(
            1,
            o_orderkey=key,
            o_custkey=int(400 * rng.random() ** 3),
            o_orderdate=date(1998, 1, 1) + timedelta(rng.randrange(200)),
            o_totalprice=rng.choice(
                [None, -5.0, *[round(rng.lognormvariate(5, 2), 2)] * 20]
            ),
        )
        for key in range(2000)
    ]
    write_landing_file(tmp_path, ORDERS, orders)
    result = sorted_rows(queries.customer_value_clusters(spark, str(tmp_path)))
    assert [row[:4] for row in result] == select(
        tmp_path,
        """SELECT o_custkey, max(max(o_orderdate)) OVER () - max(o_orderdate), count(*),
            sum(o_totalprice::DECIMAL(18, 2))::DOUBLE
        FROM erp_orders WHERE o_totalprice IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )

    log_features = np.log1p(np.maximum([row[1:4] for row in result], 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row[4] for row in result])
    costs = []
    for _ in range(10):
        centroids = points[rng.sample(range(len(points)), 5)]
        for _ in range(100):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    distances = squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 1.25 * min(costs)


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_or_no_customers_produce_at_most_one_cluster(spark, store, customers):
    common_values = {"o_orderdate": date(1998, 1, 1), "o_totalprice": 0.1}
    orders_df = make_source_df(
        spark,
        ORDERS,
        [
            make_extract_row(1, o_orderkey=key, o_custkey=key, **common_values)
            for key in range(customers)
        ],
    )
    assert (
        sorted_rows(segments.segment_customers(orders_df, store), "cluster_id")
        == [(0,)] * customers
    )
    assert store.read(segments.CENTRES_TABLE).count() == min(customers, 1)


@pytest.mark.parametrize("totals", [[1.0, 2.0], [1.0, 1.0, 1.0, 9.0, 70.0]])
def test_few_distinct_customers_get_one_cluster_each(spark, store, totals):
    order_date = date(1998, 1, 1)
    rows = [
        make_extract_row(
            1, o_orderkey=n, o_custkey=n, o_orderdate=order_date, o_totalprice=total
        )
        for n, total in enumerate(totals)
    ]
    clusters = sorted_rows(
        segments.segment_customers(make_source_df(spark, ORDERS, rows), store),
        "orders_amount",
        "cluster_id",
    )
    assert (
        len(set(clusters))
        == len({cluster for _, cluster in clusters})
        == len(set(totals))
    )


def roc_area(scores_and_labels):
    late_scores, on_time_scores = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (np.sign(late_scores[:, None] - on_time_scores[None]).mean() + 1) / 2


def write_shipment_data(landing_dir, *, hide_outcomes=False):
    """Write orders and line items with delays driven by ship mode and supplier. Odd order keys are in the scoring period."""
    rng, orders, line_items = random.Random(4), [], []
    for key in range(3000):
        order_date = date(1998, 4, 1) if key % 2 else date(1998, 1, 1)
        ship_mode = rng.choice([None, "VAN", "WAGON", "BARGE"])
        supplier_key = rng.randrange(20)
        delivery_days = (
            {"WAGON": 16, "BARGE": 20}.get(ship_mode, 12)
            + supplier_key % 4
            + rng.randrange(8)
        )
        receipt_date = (
            None
            if rng.random() < 0.1 or (hide_outcomes and key % 2)
            else order_date + timedelta(delivery_days)
        )
        commit_date = order_date + timedelta(rng.randrange(15, 30))
        orders.append(make_extract_row(1, o_orderkey=key, o_orderdate=order_date))
        keys = {
            "l_orderkey": key,
            "l_partkey": 1,
            "l_suppkey": supplier_key,
            "l_linenumber": 1,
        }
        line_items.append(
            make_extract_row(
                1,
                **keys,
                l_shipmode=ship_mode,
                l_commitdate=commit_date,
                l_receiptdate=receipt_date,
            )
        )
    write_landing_file(landing_dir, ORDERS, orders)
    write_landing_file(landing_dir, LINE_ITEMS, line_items)
    return line_items


def test_late_delivery_model_beats_ship_mode_baseline_without_label_leakage(
    spark, tmp_path
):
    line_items = write_shipment_data(tmp_path / "all")
    scored_df = queries.late_delivery_model(spark, str(tmp_path / "all"))
    rows = sorted_rows(scored_df, "l_orderkey", "late_probability", "is_late")
    assert [key for key, _, _ in rows] == list(range(1, 3000, 2))

    labels_by_ship_mode = defaultdict(list)
    for item in line_items[::2]:
        if item["l_receiptdate"]:
            labels_by_ship_mode[item["l_shipmode"]].append(
                item["l_receiptdate"] > item["l_commitdate"]
            )
    baseline_auc = roc_area(
        [
            (np.mean(labels_by_ship_mode[line_items[key]["l_shipmode"]]), is_late)
            for key, _, is_late in rows
        ]
    )
    model_auc = roc_area([row[1:] for row in rows])
    assert model_auc > baseline_auc + 0.1
    assert late_delivery.compute_metrics(scored_df)["roc_area"] == pytest.approx(
        model_auc, abs=0.001
    )

    write_shipment_data(tmp_path / "hidden", hide_outcomes=True)
    unlabelled_rows = sorted_rows(
        queries.late_delivery_model(spark, str(tmp_path / "hidden")),
        "l_orderkey",
        "late_probability",
    )
    assert [row[1] for row in unlabelled_rows] == pytest.approx(
        [row[1] for row in rows]
    )


def test_lead_days_feature_stays_distinct_and_ordered_for_extreme_values(spark):
    order_date = date(1998, 1, 1)
    lead_times = (-400, -1, 0, 90, 91, 40_000)
    keys = {"l_orderkey": 1, "l_partkey": 1, "l_suppkey": 1}
    line_items = [
        make_extract_row(
            1, **keys, l_linenumber=days, l_commitdate=order_date + timedelta(days)
        )
        for days in lead_times
    ]
    orders = [make_extract_row(1, o_orderkey=1, o_orderdate=order_date)]
    labelled_df = late_delivery.build_labelled_lines(
        make_source_df(spark, LINE_ITEMS, line_items),
        make_source_df(spark, ORDERS, orders),
    )
    features = [
        feature for _, feature in sorted_rows(labelled_df, "l_linenumber", "lead_days")
    ]
    assert (
        features == sorted(set(features))
        and len(features) == len(lead_times)
        and features[-1] < 300
    )


def test_late_probability_is_one_half_without_training_data(spark, odd_dir):
    scored_df = queries.late_delivery_model(
        spark, odd_dir, training_end=date(1990, 1, 1)
    )
    assert sorted_rows(scored_df.select("late_probability").distinct()) == [
        (pytest.approx(0.5),)
    ]


def test_balance_anomalies_are_scored_against_per_customer_baseline(spark, tmp_path):
    minutes_per_day = 24 * 60
    typical_changes = {1: 10.0, 2: 10.0, 3: 10.0, 4: 5000.0}
    messages = [
        make_change_message(
            n * 100, c_custkey=key, c_acctbal=n % 2 * typical_changes[key]
        )
        for key in typical_changes
        for n in range(101)
    ]
    latest_balances = {1: 5000.0, 2: 12.0, 3: None, 4: 5000.0, 5: 9000.0}
    messages += [
        make_change_message(30 * minutes_per_day, c_custkey=key, c_acctbal=balance)
        for key, balance in latest_balances.items()
    ]
    # A message dated a year ahead must not shift the scoring period past the other messages.
    messages.append(
        make_change_message(365 * minutes_per_day, c_custkey=6, c_acctbal=1.0)
    )
    write_landing_file(
        tmp_path,
        CUSTOMERS,
        [
            *(make_extract_row(1, c_custkey=key, c_acctbal=0.0) for key in (5, 6)),
            make_extract_row(1),
        ],
    )
    write_landing_file(
        tmp_path,
        CUSTOMER_FEED,
        [
            *messages,
            messages[-1],
            make_change_message(30 * minutes_per_day + 1, c_custkey=2, deleted=True),
        ],
    )
    scores_df = queries.balance_anomaly_scores(spark, str(tmp_path))
    expected = {1: True, 2: False, 4: False, 5: True, 6: False}
    assert dict(sorted_rows(scores_df, "hk_customer", "is_anomaly")) == {
        md5(key).hex().upper(): is_anomaly for key, is_anomaly in expected.items()
    }
