"""Tests that every landing file's schema is validated, and only once when a file manifest is kept."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strongroom.plans.loads.table_queries import stage_order
from strongroom.sources import landing
from strongroom.sources.landing import Extracts, SourceSchemaError
from strongroom.streaming.runner import Landing, await_streams
from strongroom.wholesale import ORDERS
from tests.building import (
    make_arrow_table,
    make_extract_row,
    write_landing_file,
    week_ts,
)


def write_malformed_extracts(landing_dir, **type_overrides):
    columns = {
        name: data_type
        for name, data_type in (ORDERS.landed_columns | type_overrides).items()
        if data_type
    }
    pq.write_table(
        make_arrow_table(columns, [make_extract_row(2)]),
        landing_dir / "erp_orders.parquet" / "later 100%.parquet",
    )


@pytest.mark.parametrize(
    "few_files", [64, 1], ids=["opened singly", "scanned in parallel"]
)
@pytest.mark.parametrize(
    ("kind", "complaint"), [(None, "is missing"), ("string", "is string, not bigint")]
)
def test_schema_error_names_later_file_with_invalid_key_column(
    spark, tmp_path, store, monkeypatch, few_files, kind, complaint
):
    monkeypatch.setattr(landing, "FEW_FILES", few_files)
    write_landing_file(tmp_path, ORDERS, [make_extract_row(1, o_orderkey=1)])
    write_malformed_extracts(tmp_path, o_orderkey=kind)
    for read in (
        lambda: Extracts.read(spark, str(tmp_path), [ORDERS], record_in=store),
        lambda: stage_order(spark, str(tmp_path)),
    ):
        with pytest.raises(
            SourceSchemaError,
            match=f"key column o_orderkey {complaint} in .*later 100%",
        ):
            read()


def test_stream_validates_each_file_before_processing_batch(spark, tmp_path, store):
    batches = []

    def run_stream():
        await_streams(
            Landing(spark, str(tmp_path)).start(
                ORDERS, store, "checked", lambda batch_df, _: batches.append(batch_df)
            )
        )

    write_landing_file(tmp_path, ORDERS, [make_extract_row(1, o_orderkey=1)])
    run_stream()
    write_malformed_extracts(tmp_path, o_comment=None)
    with pytest.raises(StreamingQueryException, match="column o_comment is missing"):
        run_stream()
    assert [batch.columns for batch in batches] == [list(ORDERS.landed_columns)]


def test_files_in_manifest_are_not_reread_until_modified(
    spark, tmp_path, store, monkeypatch
):
    checked_file_counts = []
    original_check_files = landing.check_files

    def spy_check_files(session, source, files):
        checked_file_counts.append(len(files))
        original_check_files(session, source, files)

    def read_row_counts():
        return Extracts.read(
            spark, str(tmp_path), [ORDERS], record_in=store
        ).row_counts[ORDERS]

    monkeypatch.setattr(landing, "check_files", spy_check_files)
    write_landing_file(
        tmp_path,
        ORDERS,
        [make_extract_row(1), make_extract_row(1), make_extract_row(2)],
    )
    (first_file,) = tmp_path.glob("erp_orders.parquet/*")
    assert read_row_counts() == {week_ts(1): 2, week_ts(2): 1}
    write_landing_file(tmp_path, ORDERS, [make_extract_row(2)])
    assert read_row_counts() == read_row_counts() == {week_ts(1): 2, week_ts(2): 2}
    assert checked_file_counts == [1, 1]

    pq.write_table(
        make_arrow_table(ORDERS.landed_columns, [make_extract_row(3)]), first_file
    )
    assert read_row_counts() == {week_ts(2): 1, week_ts(3): 1}
