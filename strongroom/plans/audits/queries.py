"""Entry points that each run one audit on a directory of source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Hub, Link, Source
from strongroom.operators.frames import union_all
from strongroom.plans.audits import source_checks, vault_checks
from strongroom.plans.loads.loader import load_pending
from strongroom.plans.workbench import (
    create_empty_vault,
    build_loaded_vault,
    open_store,
)
from strongroom.session import map_concurrently
from strongroom.sources.landing import Extracts, read_source
from strongroom.wholesale import (
    CONTROL_TOTAL_COLUMNS,
    MANY_TO_ONE_LINKS,
    ORDERS,
    WHOLESALE_MODEL,
)


def _for_each_source(
    spark: SparkSession,
    source_dir: str,
    check: Callable[[DataFrame, Source], DataFrame],
) -> DataFrame:
    return union_all(
        map_concurrently(
            spark,
            lambda source: check(read_source(spark, source_dir, source), source),
            WHOLESALE_MODEL.sources,
        )
    )


def source_validation(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every landed extract, quarantine rows with null keys and report row counts by outcome."""
    return source_checks.validate_extracts(
        Extracts.read(spark, source_dir, WHOLESALE_MODEL.sources),
        open_store(spark, root),
    )


def extract_diff(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Diff consecutive full extracts into inserts, updates and deletes, and report the counts per extract."""
    return source_checks.diff_extracts(
        Extracts.read(spark, source_dir, WHOLESALE_MODEL.sources),
        open_store(spark, root),
    )


def attribute_change_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the change rate of each source column, to help decide how to split satellites."""
    return _for_each_source(spark, source_dir, source_checks.change_rates)


def hashdiff_blind_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find changes to stable attributes that leave the hashdiff unchanged and so create no satellite version."""
    return _for_each_source(
        spark,
        source_dir,
        lambda df, source: source_checks.find_hashdiff_collisions(
            df, source, source.satellites[0]
        ),
    )


def reload_dates_needed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order dates to reload because orders arrived late, changed or were deleted after the daily load."""
    extracts = Extracts.read(spark, source_dir, [ORDERS])
    return source_checks.find_stale_dates(
        extracts[ORDERS], ORDERS, WHOLESALE_MODEL.slice_column, extracts.times[ORDERS]
    )


def link_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys with multiple parents in a many-to-one link, which the main mart counts more than once."""
    sources_by_link = {
        link: WHOLESALE_MODEL.source_of(link) for link in MANY_TO_ONE_LINKS
    }
    return union_all(
        vault_checks.find_link_fanout(
            read_source(spark, source_dir, source), source, link
        )
        for link, source in sources_by_link.items()
    )


def vault_orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count link rows with a missing or late-arriving parent, per link and parent."""
    return vault_checks.check_link_parents(
        build_loaded_vault(
            spark, source_dir, *WHOLESALE_MODEL.tables_of_kind(Hub, Link)
        )
    )


def vault_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all extracts, then check the stored tables for unique keys, valid hashes and complete load metadata."""
    return vault_checks.check_invariants(build_loaded_vault(spark, source_dir))


def source_vault_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild each past extract from the vault, and compare keys, values and control totals with the source."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_pending(vault, extracts)
    return vault_checks.reconcile(vault, extracts, CONTROL_TOTAL_COLUMNS)
