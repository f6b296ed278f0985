"""Tests for vault loading, using small datasets that can be verified by hand."""

import json
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from strongroom.functions.instants import OPEN_END
from strongroom.plans.loads.backfill import compute_growth_per_date
from strongroom.plans.loads.day_by_day import backfill_keys
from strongroom.plans.loads.inventory import row_counts
from strongroom.plans.loads.loader import (
    LoadOptions,
    append_extracts,
    load_by_date,
    load_full,
    load_pending,
)
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.loads.runs import (
    RUN_CONTROL_TABLE,
    Run,
    StaleLoadError,
    read_finished_runs,
    parse_load_date,
)
from strongroom.plans.loads.schedule import run_schedule
from strongroom.sources.landing import Extracts, SourceSchemaError
from strongroom.sources.tables import MissingTableError
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMERS,
    HUB_CUSTOMER,
    HUB_NATION,
    HUB_ORDER,
    LINE_ITEMS,
    LNK_ORDER_CUSTOMER,
    NATIONS,
    PART_SUPPLIERS,
    ORDERS,
    REGIONS,
    SAT_ORDER,
    SAT_ORDER_STATUS,
    SUPPLIERS,
    WHOLESALE_MODEL,
)
from tests.building import (
    make_arrow_table,
    make_extract_row,
    make_extracts,
    to_local_path,
    md5,
    make_vault,
    week_ts,
)
from tests.comparing import assert_same_vault, sorted_rows
from tests.failing import stopping_at

DAY = date(1998, 4, 22)
DETECT_DELETES_OPTIONS = LoadOptions(detect_deletes=True)


def orders(spark, *rows):
    return make_extracts(spark, {ORDERS: rows})


@pytest.fixture
def two_days(spark):
    """Extracts with one customer's orders on two days. The first day's line items reference only some other rows."""
    return make_extracts(
        spark,
        {
            ORDERS: [
                make_extract_row(
                    1, o_orderkey=n, o_custkey=1, o_orderdate=DAY + timedelta(n - 1)
                )
                for n in (1, 2)
            ],
            LINE_ITEMS: [
                make_extract_row(
                    1, l_orderkey=1, l_partkey=n, l_suppkey=n, l_linenumber=n
                )
                for n in (1, 2)
            ],
            PART_SUPPLIERS: [
                make_extract_row(1, ps_partkey=1, ps_suppkey=n) for n in (1, 2)
            ],
            CUSTOMERS: [
                make_extract_row(1, c_custkey=1),
                make_extract_row(1, c_custkey=2, c_nationkey=8),
            ],
            SUPPLIERS: [make_extract_row(1, s_suppkey=2, s_nationkey=7)],
            NATIONS: [
                make_extract_row(1, n_nationkey=7),
                make_extract_row(1, n_nationkey=8),
            ],
        },
    )


def test_full_load_adds_load_metadata_and_publishes_run_state(spark, tmp_path):
    vault = make_vault(spark, tmp_path, *ORDERS.tables)
    rows = [
        make_extract_row(1, o_orderkey=9),
        make_extract_row(2, o_orderkey=1, o_orderstatus="NEW"),
        make_extract_row(2, o_clerk="keyless"),
    ]
    extracts = orders(spark, *rows, rows[2])
    for _ in range(2):
        load_full(vault, extracts)

    assert sorted_rows(vault.read(HUB_ORDER)) == [(md5(1), 1, week_ts(2), "erp")]
    assert sorted_rows(vault.read(SAT_ORDER_STATUS)) == [
        (md5(1), week_ts(2), md5("NEW"), "NEW", "erp", week_ts(2), OPEN_END, False)
    ]
    assert vault.read(LNK_ORDER_CUSTOMER).isEmpty()
    assert sorted_rows(vault.store.read(RUN_CONTROL_TABLE)) == [
        (1, week_ts(2), None, OPEN_END, "erp")
    ]
    ((reason, record),) = sorted_rows(
        vault.store.read(QUARANTINE_TABLE), "reason", "record"
    )
    assert (reason, json.loads(record)["o_clerk"]) == (
        "null key: o_orderkey",
        "keyless",
    )
    assert spark.table("v_src_order").count() == 3


def test_explicit_load_timestamp_selects_extract_and_sets_load_dts(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    load_ts = week_ts(1) + timedelta(hours=1)
    load_full(
        vault,
        orders(
            spark, make_extract_row(1, o_orderkey=1), make_extract_row(2, o_orderkey=2)
        ),
        LoadOptions("night", load_ts),
    )
    assert sorted_rows(vault.read(HUB_ORDER)) == [(md5(1), 1, load_ts, "night")]


def test_only_changes_create_versions_and_superseded_rows_still_create_links(
    spark, tmp_path
):
    vault = make_vault(spark, tmp_path, *ORDERS.tables)
    extracts = orders(
        spark,
        make_extract_row(1, o_orderkey=1, o_custkey=5, o_orderstatus="corrected"),
        make_extract_row(1, o_orderkey=1, o_custkey=6, o_orderstatus="A"),
        make_extract_row(2, o_orderkey=1, o_custkey=5, o_orderstatus="B", o_comment=""),
        make_extract_row(3, o_orderkey=1, o_orderstatus="A"),
        make_extract_row(4, o_orderkey=1, o_orderstatus="A"),
    )
    assert [run.run_id for run in load_pending(vault, extracts)] == [1, 2, 3, 4]
    assert load_pending(vault, extracts) == []
    statuses = sorted_rows(vault.read(SAT_ORDER_STATUS), "valid_from", "o_orderstatus")
    assert statuses == [(week_ts(1), "A"), (week_ts(2), "B"), (week_ts(3), "A")]
    assert sorted_rows(vault.read(SAT_ORDER), "valid_from", "o_comment") == [
        (week_ts(1), None)
    ]
    assert (
        sorted_rows(vault.read(LNK_ORDER_CUSTOMER), "load_dts") == [(week_ts(1),)] * 2
    )


@pytest.mark.parametrize(
    "options", [LoadOptions(), DETECT_DELETES_OPTIONS], ids=["plain", "with deletes"]
)
@pytest.mark.parametrize("buckets", [None, 3])
def test_single_pass_load_matches_incremental_loads(
    spark, tmp_path, odd_dir, options, buckets
):
    tables = (LNK_ORDER_CUSTOMER, SAT_ORDER)
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    single_pass_vault = make_vault(spark, tmp_path, *tables)
    incremental_vault = make_vault(spark, tmp_path, *tables, buckets=buckets)
    append_extracts(single_pass_vault, extracts, options)
    for batch in (slice(0, 1), slice(1, 2), slice(1, 5), slice(5, 6), slice(0, 6)):
        append_extracts(
            incremental_vault,
            extracts.choose(lambda _, timestamps, batch=batch: timestamps[batch]),
            options,
        )
    assert_same_vault(incremental_vault, single_pass_vault)


def test_deleted_key_is_reinstated_when_it_reappears_unchanged(spark, tmp_path):
    vault = make_vault(spark, tmp_path, SAT_ORDER)
    load_full(
        vault,
        orders(spark, make_extract_row(1, o_orderkey=1, o_clerk="x")),
        DETECT_DELETES_OPTIONS,
    )
    load_full(vault, orders(spark, make_extract_row(2)), DETECT_DELETES_OPTIONS)
    assert vault.current(SAT_ORDER).isEmpty()
    load_full(vault, orders(spark, make_extract_row(3, o_orderkey=1, o_clerk="x")))
    versions = sorted_rows(vault.read(SAT_ORDER), "valid_from", "o_clerk", "is_deleted")
    assert versions == [
        (week_ts(1), "x", False),
        (week_ts(2), "x", True),
        (week_ts(3), "x", False),
    ]


def test_rerun_completes_interrupted_multi_extract_load(spark, tmp_path, odd_dir):
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    vault, uninterrupted_vault = (
        make_vault(spark, tmp_path, *ORDERS.tables) for _ in range(2)
    )
    with stopping_at(SAT_ORDER_STATUS.name):
        load_pending(vault, extracts)
    assert vault.store.read(RUN_CONTROL_TABLE).count() == len(extracts.all_times)
    assert vault.has_files(SAT_ORDER) and not read_finished_runs(vault.store)
    load_pending(Vault(spark, vault.store.root, vault.model), extracts)
    load_pending(uninterrupted_vault, extracts)
    assert_same_vault(vault, uninterrupted_vault)


def test_rerun_completes_partially_committed_append(spark, tmp_path, odd_dir):
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    complete_vault, partial_vault = (
        make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER, buckets=3) for _ in range(2)
    )
    append_extracts(complete_vault, extracts)
    for table in complete_vault.model.tables:
        data_file = next(
            to_local_path(complete_vault.store.location(table.name)).glob("*.parquet")
        )
        shutil.copy(data_file, to_local_path(partial_vault.store.location(table.name)))
    append_extracts(partial_vault, extracts)
    assert_same_vault(partial_vault, complete_vault)


def test_rejects_stale_loads(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    first, second, third = (
        make_extract_row(week, o_orderkey=week) for week in (1, 2, 3)
    )
    load_pending(vault, orders(spark, first, third))
    with pytest.raises(StaleLoadError):
        load_full(vault, orders(spark, second))
    with pytest.raises(StaleLoadError, match="repair_late_extract"):
        load_pending(vault, orders(spark, first, second, third))
    assert vault.read(HUB_ORDER).count() == 2


@pytest.mark.parametrize("buckets", [None, 2])
def test_corrupt_table_fails_load_even_with_ignore_corrupt_files(
    spark, tmp_path, buckets
):
    lenient_session = spark.newSession()
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    vault = make_vault(lenient_session, tmp_path, HUB_ORDER, buckets=buckets)
    table_dir = to_local_path(vault.store.location(HUB_ORDER.name))
    # Write a deliberately corrupt Parquet file.
    (table_dir / "part-00000-broken_00000.c000.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="broken"):
        load_full(
            vault,
            orders(
                lenient_session,
                *(make_extract_row(1, o_orderkey=key) for key in range(9))
            ),
        )


def test_load_fails_if_vault_was_not_created(spark, tmp_path):
    with pytest.raises(MissingTableError):
        load_full(
            Vault(spark, str(tmp_path), WHOLESALE_MODEL.only(HUB_ORDER)),
            orders(spark, make_extract_row(1, o_orderkey=1)),
        )


def test_scheduled_loads_by_date_overwrite_slices_and_run_once(
    spark, tmp_path, two_days
):
    vault = make_vault(spark, tmp_path)
    schedule = [
        Run(1, week_ts(2), "first", DAY),
        Run(2, week_ts(3), "empty day", date(1990, 1, 1)),
    ]
    run_schedule(vault, two_days, schedule[:1])
    assert sorted_rows(vault.read(HUB_ORDER)) == [(md5(1), 1, week_ts(2), "first")]
    assert sorted_rows(vault.read(HUB_NATION), "nation_key") == [(7,)]
    assert sorted_rows(vault.store.read("src_partsupp"), *PART_SUPPLIERS.key) == [
        (1, 1)
    ]
    assert vault.store.read("src_lineitem").columns == list(LINE_ITEMS.landed_columns)
    assert spark.table("v_src_lineitem").count() == 2

    counts = row_counts(vault)
    assert run_schedule(vault, two_days, schedule) == schedule[1:]
    assert sorted_rows(vault.store.read(RUN_CONTROL_TABLE), "run_id", "load_date") == [
        (2, date(1990, 1, 1))
    ]
    assert all(
        vault.store.read(source.slice_name).isEmpty()
        for source in WHOLESALE_MODEL.sources
    )
    assert row_counts(vault) == counts


def test_load_by_date_rejects_delete_detection(spark, tmp_path, two_days):
    with pytest.raises(ValueError, match="cannot detect deletes"):
        load_by_date(
            Vault(spark, str(tmp_path), WHOLESALE_MODEL),
            two_days,
            DAY,
            DETECT_DELETES_OPTIONS,
        )


@pytest.mark.parametrize(
    "malformed",
    ["1998-02-30", "19980422", "22.04.1998", "", datetime(1998, 4, 22, 1), 19980422],
)
def test_rejects_malformed_load_dates(malformed):
    with pytest.raises(ValueError):
        parse_load_date(malformed)


def test_overlapping_backfills_do_not_duplicate_keys(spark, tmp_path, two_days):
    vault = make_vault(spark, tmp_path)
    next_day = DAY + timedelta(1)
    backfill_keys(vault, two_days, first=next_day)
    backfill_keys(vault, two_days, last="1998-12-31")
    growth = sorted_rows(
        compute_growth_per_date(vault),
        "table_name",
        "load_date",
        "rows_added",
        "rows_total",
    )
    assert [row[1:] for row in growth if row[0] == HUB_ORDER.name] == [
        (DAY, 1, 1),
        (next_day, 1, 2),
    ]
    assert [row[1:] for row in growth if row[0] == HUB_CUSTOMER.name] == [
        (next_day, 1, 1)
    ]
    assert sorted_rows(vault.read(HUB_ORDER), "record_source") == [("erp",)] * 2
    assert [run.load_date for run in read_finished_runs(vault.store)] == [
        next_day,
        DAY,
        next_day,
    ]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"r_regionkey": None}, "key column r_regionkey is missing"),
        ({"r_regionkey": "string"}, "key column r_regionkey is string, not bigint"),
        ({"r_comment": None}, "column r_comment is missing"),
    ],
)
def test_validates_source_schemas(spark, tmp_path, changes, complaint):
    columns = {
        name: data_type
        for name, data_type in (REGIONS.landed_columns | changes).items()
        if data_type
    }
    pq.write_table(make_arrow_table(columns, []), tmp_path / "erp_region.parquet")
    with pytest.raises(SourceSchemaError, match=complaint):
        Extracts.read(spark, str(tmp_path), [REGIONS])


def test_naive_extract_timestamps_are_read_as_utc(spark, tmp_path):
    rows = [
        {"row_id": week, "extract_ts": week_ts(week).replace(tzinfo=None)}
        for week in (1, 2)
    ]
    columns = REGIONS.landed_columns | {"extract_ts": "timestamp_ntz"}
    pq.write_table(make_arrow_table(columns, rows), tmp_path / "erp_region.parquet")
    latest_df = Extracts.read(spark, str(tmp_path), [REGIONS]).newest()[REGIONS]
    assert sorted_rows(latest_df, "row_id", "extract_ts") == [(2, week_ts(2))]
