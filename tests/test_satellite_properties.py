"""Property-based tests comparing set-based satellite deltas with a row-by-row reference implementation."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from strongroom.functions.instants import instant
from strongroom.operators import deltas
from strongroom.operators.deltas import SourceBatch
from strongroom.wholesale import ORDER_FEED, ORDERS, SAT_ORDER_STATUS
from tests.building import make_extract_row, make_source_df, md5, week_ts
from tests.comparing import sorted_rows

DELETED = "gone"
WEEKS = range(1, 7)
COMPARED_COLUMNS = ("hk_order", "valid_from", "hashdiff", "is_deleted", "o_orderstatus")

timeline_strategy = st.lists(
    st.sampled_from(["A", "B", "", None, DELETED]),
    min_size=len(WEEKS),
    max_size=len(WEEKS),
)
# Each example runs several Spark jobs, so use few examples with many keys each.
given_any_history = given(
    timelines=st.lists(timeline_strategy, min_size=30, max_size=40),
    cut=st.sampled_from(WEEKS),
)
fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def reference_satellite_rows(timelines, *, record_deletes):
    versions = defaultdict(list)
    for key, statuses in enumerate(timelines):
        for week, status in zip(WEEKS, statuses, strict=True):
            *_, latest_hashdiff, is_deleted, latest_status = (
                versions[key][-1] if versions[key] else (None, True, None)
            )
            if status != DELETED and (
                is_deleted or md5(status or "") != latest_hashdiff
            ):
                versions[key].append(
                    (md5(key), week_ts(week), md5(status or ""), False, status)
                )
            elif status == DELETED and record_deletes and not is_deleted:
                versions[key].append(
                    (md5(key), week_ts(week), latest_hashdiff, True, latest_status)
                )
    return sorted(row for rows in versions.values() for row in rows)


def timelines_to_rows(timelines):
    return [
        make_extract_row(week, o_orderkey=key, o_orderstatus=status)
        for key, statuses in enumerate(timelines)
        for week, status in zip(WEEKS, statuses, strict=True)
    ]


def split_into_deliveries(spark, source, rows, cutoff_week):
    source_df = make_source_df(spark, source, rows)
    is_before_cutoff = col(source.envelope.time) < instant(week_ts(cutoff_week))
    return SourceBatch(source, source_df.filter(is_before_cutoff), "test"), SourceBatch(
        source, source_df.filter(~is_before_cutoff), "test"
    )


def build_snapshot_deliveries(spark, timelines, cutoff_week):
    return split_into_deliveries(
        spark,
        ORDERS,
        [
            row
            for row in timelines_to_rows(timelines)
            if row["o_orderstatus"] != DELETED
        ],
        cutoff_week,
    )


@fast_settings
@given_any_history
def test_extract_deltas_match_reference(spark, timelines, cut):
    first_batch, second_batch = build_snapshot_deliveries(spark, timelines, cut)
    existing_df = deltas.build_initial_versions(first_batch, SAT_ORDER_STATUS)
    delta_df = deltas.detect_changed_versions(
        deltas.build_candidate_versions(second_batch, SAT_ORDER_STATUS),
        SAT_ORDER_STATUS,
        existing_df,
    )
    assert sorted_rows(
        existing_df.unionByName(delta_df), *COMPARED_COLUMNS
    ) == reference_satellite_rows(timelines, record_deletes=False)


@fast_settings
@given_any_history
def test_snapshot_deltas_match_reference(spark, timelines, cut):
    earlier_df, later_df = (
        deltas.build_candidate_versions(batch, SAT_ORDER_STATUS)
        for batch in build_snapshot_deliveries(spark, timelines, cut)
    )
    existing_df = deltas.detect_snapshot_changes(
        earlier_df,
        SAT_ORDER_STATUS,
        None,
        [week_ts(week) for week in WEEKS if week < cut],
    )
    delta_df = deltas.detect_snapshot_changes(
        later_df,
        SAT_ORDER_STATUS,
        existing_df,
        [week_ts(week) for week in WEEKS if week >= cut],
    )
    assert sorted_rows(
        existing_df.unionByName(delta_df), *COMPARED_COLUMNS
    ) == reference_satellite_rows(timelines, record_deletes=True)


@fast_settings
@given_any_history
def test_cdc_deltas_match_reference(spark, timelines, cut):
    messages = [
        row
        | {
            "msg_id": row["row_id"],
            "change_ts": row["extract_ts"],
            "deleted": row["o_orderstatus"] == DELETED,
        }
        for row in timelines_to_rows(timelines)
    ]
    existing_df = None
    for batch in split_into_deliveries(spark, ORDER_FEED, messages, cut):
        delta_df = deltas.detect_cdc_changes(
            deltas.build_candidate_versions(batch, SAT_ORDER_STATUS),
            SAT_ORDER_STATUS,
            existing_df,
            batch,
        )
        existing_df = (
            delta_df if existing_df is None else existing_df.unionByName(delta_df)
        )
    assert sorted_rows(existing_df, *COMPARED_COLUMNS) == reference_satellite_rows(
        timelines, record_deletes=True
    )
