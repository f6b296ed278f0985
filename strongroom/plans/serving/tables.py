"""Rebuild the stored PIT, dimension and bridge tables of the wholesale vault."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.plans.serving.views import (
    dimension,
    build_order_line_bridge,
    build_pit_table,
)
from strongroom.vault import Vault
from strongroom.wholesale import CUSTOMERS, HUB_CUSTOMER, SAT_ORDER, SAT_ORDER_STATUS


def rebuild_order_pit(vault: Vault, snapshots: Sequence[datetime]) -> DataFrame:
    """Overwrite ``pit_order`` with pointers to the effective version in both order satellites at each snapshot time."""
    satellites_by_column = {
        "order_valid_from": SAT_ORDER,
        "status_valid_from": SAT_ORDER_STATUS,
    }
    return vault.store.replace(
        "pit_order", build_pit_table(vault, satellites_by_column, snapshots)
    )


def rebuild_customer_dimension(vault: Vault) -> DataFrame:
    """Overwrite ``dim_customer`` with the merged history of profiles and balances."""
    return vault.store.replace(
        "dim_customer", dimension(vault, HUB_CUSTOMER, CUSTOMERS.satellites)
    )


def rebuild_order_line_bridge(vault: Vault) -> DataFrame:
    """Recompute and overwrite ``bridge_order_lines``."""
    return vault.store.replace("bridge_order_lines", build_order_line_bridge(vault))
