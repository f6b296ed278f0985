"""End-to-end tests for the command-line interface."""

import pytest

from strongroom import Extracts, Vault
from strongroom.cli import main
from strongroom.plans.loads.inventory import summarize_tables
from strongroom.plans.loads.queries import vault_load_all_dates
from strongroom.plans.marts.queries import mart_orders_by_geo_customer
from strongroom.queries import discover_queries
from strongroom.wholesale import WHOLESALE_MODEL
from tests.comparing import assert_result_matches_sql, select


def test_load_report_and_query(spark, sample_dir, tmp_path, capsys):
    source_args = ["--source", sample_dir]
    vault_args = ["--vault", str(tmp_path / "vault")]
    report_path = str(tmp_path / "report")
    main(["load-pending", *source_args, *vault_args])
    main(["load-pending", *source_args, *vault_args])
    assert capsys.readouterr().out.endswith("nothing to load\n")

    main(
        [
            "compact",
            *vault_args,
            "--table",
            "sat_order",
            "--table",
            "hub_order",
            "--buckets",
            "2",
        ]
    )
    assert capsys.readouterr().out.count("retired: ") == 2
    main(["mart", *vault_args, "--output", report_path])
    assert_result_matches_sql(
        spark.read.parquet(report_path), mart_orders_by_geo_customer, sample_dir
    )

    main(["serve", *vault_args])
    pit_join = "pit_order p JOIN sat_order s ON p.hk_order = s.hk_order AND order_valid_from = valid_from"
    main(
        [
            "sql",
            f"SELECT count(DISTINCT s.hk_order, valid_from) AS versions FROM {pit_join}",
            *vault_args,
        ]
    )
    ((version_count,),) = select(sample_dir, "SELECT count(*) FROM stable_order")
    assert f" {version_count}|" in capsys.readouterr().out

    main(["publish", *vault_args, "--schema", "from_the_command_line"])
    main(["retract", "1998-05-21T02:00", *source_args, *vault_args])
    counts_sql = (
        "SELECT (SELECT count(*) FROM sat_order), (SELECT count(*) FROM v_src_order)"
    )
    reader_session = spark.newSession()
    reader_session.sql("USE from_the_command_line")
    expected_sql = "SELECT (SELECT count(*) FROM stable_order WHERE extract_ts < '1998-05-21'), count(*) FROM erp_orders"
    assert reader_session.sql(counts_sql).collect() == select(sample_dir, expected_sql)


def test_loads_full_plain_database_from_catalog(spark, sample_dir, tmp_path):
    latest_extracts = Extracts.read(spark, sample_dir, WHOLESALE_MODEL.sources).newest()
    for source, df in latest_extracts.items():
        unprefixed_df = df.selectExpr(
            *(f"{column} AS {column.partition('_')[2]}" for column in source.columns)
        )
        unprefixed_df.createOrReplaceGlobalTempView(source.subject)
    main(
        [
            "load-date",
            "--plain",
            "catalog",
            "--source",
            "global_temp",
            "--vault",
            str(tmp_path),
        ]
    )
    assert_result_matches_sql(
        summarize_tables(Vault(spark, str(tmp_path), WHOLESALE_MODEL)),
        vault_load_all_dates,
        sample_dir,
    )


def test_runs_predefined_query_by_name(spark, sample_dir, capsys):
    main(["query", "stage_region", "--source", sample_dir, "--rows", "1"])
    assert "hk_region" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["mart_geo_rollup", "stream_feed_lateness"])
def test_query_rerun_overwrites_or_resumes_its_tables(
    spark, sample_dir, tmp_path, name
):
    for output in ("first", "second"):
        main(
            [
                "query",
                name,
                "--source",
                sample_dir,
                "--into",
                str(tmp_path),
                "--output",
                str(tmp_path / output),
            ]
        )
    assert_result_matches_sql(
        spark.read.parquet(str(tmp_path / "second")),
        discover_queries()[name],
        sample_dir,
    )


def test_rejects_malformed_date_before_writing(sample_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "load-date",
                "--source",
                sample_dir,
                "--vault",
                str(tmp_path),
                "--date",
                "1998-13-01",
            ]
        )
    assert not list(tmp_path.iterdir())


def test_missing_vault_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no table"):
        main(["status", "--vault", str(tmp_path)])
