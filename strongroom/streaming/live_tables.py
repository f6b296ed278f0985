"""Current-state tables and a mart, updated incrementally from the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.money import to_decimal, round_to_whole_units
from strongroom.operators.frames import first_per_group
from strongroom.operators.joins import selective_semi_join, lookup_join
from strongroom.operators.merging import MergedTable, RunningTotals
from strongroom.operators.records import drop_null_keys, get_latest_records
from strongroom.plans.marts.sales import join_geography
from strongroom.plans.serving.current_state import CurrentStateTable
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore
from strongroom.streaming.runner import Landing
from strongroom.wholesale import CUSTOMERS, NATIONS, ORDER_FEED, REGIONS


def start_upserts(landing: Landing, state_table: CurrentStateTable) -> StreamingQuery:
    """Start a stream that upserts each micro-batch of a change feed into a current-state table."""
    return landing.start(
        state_table.feed,
        state_table.store,
        state_table.name,
        lambda batch_df, _: state_table.merge(batch_df),
    )


def build_customer_geo_lookup(
    customers_df: DataFrame, nations_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Return the latest ``region`` and ``customer_country`` for each ``o_custkey``, from the full extract history."""
    latest_customers_df = get_latest_records(customers_df, CUSTOMERS).selectExpr(
        "c_custkey AS o_custkey", "c_nationkey"
    )
    geo_df = join_geography(
        latest_customers_df,
        "c_nationkey",
        get_latest_records(nations_df, NATIONS),
        get_latest_records(regions_df, REGIONS),
    )
    return geo_df.selectExpr("o_custkey", "region", "country AS customer_country")


class LiveOrdersByGeo:
    """Order counts and amounts per region and country, updated incrementally from the order feed.

    Each batch subtracts its orders' previous contributions and adds their new ones, so the totals are
    never recomputed from all orders. ``customer_geo_df`` is a stored result of ``build_customer_geo_lookup``.
    Each order retains the geography it was counted under, so the correct group is decremented even if
    the lookup is refreshed between runs.
    """

    NAME = "mart_orders_by_geo_live"
    PLACE = ("region", "customer_country")
    ORDER_COLUMNS = {
        "o_orderkey": "bigint",
        "change_ts": "timestamp",
        "msg_id": "bigint",
        "is_counted": "boolean",
        "region": "string",
        "customer_country": "string",
        "o_totalprice": "double",
    }
    SUMS = {"orders": "bigint", "priced_orders": "bigint", "amount": "decimal(38,2)"}

    def __init__(self, store: TableStore, customer_geo_df: DataFrame):
        self._store = store
        self._places = customer_geo_df
        self._orders = MergedTable(
            store,
            f"{self.NAME}_orders",
            self.ORDER_COLUMNS,
            lambda df: first_per_group(
                df, ["o_orderkey"], ["change_ts DESC", "msg_id DESC"]
            ),
        )
        self._totals = RunningTotals(
            store, self.NAME, dict.fromkeys(self.PLACE, "string"), sums=self.SUMS
        )

    def start(self, landing: Landing) -> StreamingQuery:
        """Start consuming the order feed from this mart's last checkpoint."""

        def prepare_messages(df: DataFrame) -> DataFrame:
            messages_df = drop_null_keys(df, ORDER_FEED)
            return messages_df.select(
                "o_orderkey",
                "change_ts",
                "msg_id",
                "deleted",
                "o_custkey",
                "o_totalprice",
            )

        return landing.start(
            {ORDER_FEED: prepare_messages}, self._store, self.NAME, self.load
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the messages in a micro-batch that are newer than the stored state of their orders."""
        with ScratchSpace(self._store.spark, "batch") as scratch:
            latest_df = scratch.keep(self._orders.fold(batch_df))
            enriched_df = (
                lookup_join(
                    latest_df,
                    self._places.withColumn("is_placed", lit(True)),
                    ["o_custkey"],
                    "left",
                )
                .withColumn(
                    "is_counted", expr("is_placed IS TRUE AND deleted IS NOT TRUE")
                )
                .select("o_orderkey", struct(*self.ORDER_COLUMNS).alias("new"))
            )
            existing_df = self._orders.read(
                lambda df: selective_semi_join(df, latest_df.select("o_orderkey"))
            )
            joined_df = enriched_df.join(
                existing_df.select("o_orderkey", struct("*").alias("old")),
                "o_orderkey",
                "left",
            )
            is_newer = "old IS NULL OR (new.change_ts, new.msg_id) > (old.change_ts, old.msg_id)"
            changes_df = scratch.keep(joined_df.filter(is_newer))
            deltas_df = (
                changes_df.selectExpr("stack(2, 1, new, -1, old) AS (sign, state)")
                .filter("state.is_counted")
                .select(
                    *(f"state.{column}" for column in self.PLACE),
                    col("sign").alias("orders"),
                    expr("if(state.o_totalprice IS NULL, 0, sign) AS priced_orders"),
                    (col("sign") * to_decimal("state.o_totalprice")).alias("amount"),
                )
            )
            # Update the totals first: once the orders are merged, a replay could not recover their previous state.
            self._totals.add(batch_id, deltas_df, keep="orders > 0")
            self._orders.merge(changes_df.select("new.*"))

    def read(self) -> DataFrame:
        """Return the mart as of the last processed batch."""
        return self._totals.read().select(
            *self.PLACE,
            col("orders").alias("orders_cnt"),
            when(expr("priced_orders > 0"), round_to_whole_units("amount")).alias(
                "orders_amount"
            ),
        )
