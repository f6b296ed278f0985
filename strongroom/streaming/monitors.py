"""Monitors for change feed volume, lag and arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.instants import period_start, seconds_between
from strongroom.model import Source
from strongroom.operators.joins import lookup_join
from strongroom.operators.merging import MergedTable, RunningTotals
from strongroom.operators.records import all_not_null
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore
from strongroom.streaming.runner import Landing
from strongroom.wholesale import CUSTOMER_FEED, ORDER_FEED


class FeedLatenessMonitor:
    """Tracks change feed volume and lag per hour of event time. Each message is counted once, however late."""

    NAME = "mon_feed_lateness"
    SEEN = f"{NAME}_messages"
    MESSAGE = ("feed_name", "msg_id")
    WINDOW = timedelta(hours=1)
    LATE_AFTER = timedelta(minutes=10)

    def __init__(self, store: TableStore, *feeds: Source):
        self._store = store
        self._feeds = feeds
        store.create(self.SEEN, {"feed_name": "string", "msg_id": "bigint"})
        self._totals = RunningTotals(
            store,
            self.NAME,
            {"feed_name": "string", "window_start": "timestamp"},
            sums=dict.fromkeys(
                ("messages", "deletes", "null_keys", "late_messages"), "bigint"
            ),
            maxima={"max_lag_seconds": "double"},
        )

    def start(self, landing: Landing) -> StreamingQuery:
        """Start consuming all feeds as one stream, from this monitor's last checkpoint."""
        lag_seconds = seconds_between("change_ts", "arrived_ts")

        def compute_metrics(feed: Source, df: DataFrame) -> DataFrame:
            return df.select(
                lit(feed.name).alias("feed_name"),
                "msg_id",
                period_start("change_ts", self.WINDOW).alias("window_start"),
                expr("int(deleted IS TRUE) AS deletes"),
                (~all_not_null(feed.key)).cast("int").alias("null_keys"),
                (lag_seconds > self.LATE_AFTER.total_seconds())
                .cast("int")
                .alias("late_messages"),
                lag_seconds.alias("max_lag_seconds"),
            )

        return landing.start(
            {feed: partial(compute_metrics, feed) for feed in self._feeds},
            self._store,
            self.NAME,
            self.load,
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch against previously seen messages and add the new ones to the totals."""
        store = self._store
        with ScratchSpace(store.spark, "batch") as scratch:
            unseen_df = scratch.keep(batch_df.distinct())
            if store.has_files(self.SEEN):
                # Message IDs increase over time, so file statistics let this scan skip most of the history.
                (min_msg_id,) = unseen_df.agg(F.min("msg_id")).first()
                seen_df = store.read(self.SEEN).filter(col("msg_id") >= min_msg_id)
                unseen_df = scratch.keep(
                    unseen_df.join(seen_df, list(self.MESSAGE), "left_anti")
                )
            # Update the totals first: once the messages are recorded as seen, a replay would not count them.
            self._totals.add(batch_id, unseen_df.withColumn("messages", lit(1)))
            store.append(self.SEEN, unseen_df)

    def read(self) -> DataFrame:
        """Return one row for each feed and hour with at least one message."""
        return self._totals.read()


class EarlyOrderMonitor:
    """Tracks orders that arrive before their customer record, and how long they wait.

    Both arrival times of an order-customer pair are minimums, which can only decrease, so the result does not
    depend on which feed is read faster. ``known_customers_df`` lists the ``o_custkey`` values known from the start.
    """

    NAME = "orders_awaiting_customer"
    PAIR = ("o_orderkey", "o_custkey")
    IS_WAITING = "customer_arrived_ts IS NULL OR customer_arrived_ts > order_arrived_ts"

    def __init__(self, store: TableStore, known_customers_df: DataFrame):
        self._store = store
        self._known = known_customers_df
        self._arrivals = self._earliest(
            f"{self.NAME}_arrivals", ["o_custkey"], ["customer_arrived_ts"]
        )
        self._pairs = self._earliest(
            self.NAME, self.PAIR, ["order_arrived_ts", "customer_arrived_ts"]
        )

    def start(self, landing: Landing) -> StreamingQuery:
        """Start consuming both feeds as one stream, in which a null order key marks a customer arrival."""
        transforms = {
            ORDER_FEED: lambda df: df.select(*self.PAIR, "arrived_ts").dropna(),
            CUSTOMER_FEED: lambda df: df.selectExpr(
                "c_custkey AS o_custkey", "arrived_ts"
            ).dropna(),
        }
        return landing.start(transforms, self._store, self.NAME, self.load)

    def load(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Record a micro-batch's customer arrivals, store its waiting orders and resolve earlier ones."""
        with ScratchSpace(self._store.spark, "batch") as scratch:
            first_seen_df = scratch.keep(
                batch_df.groupBy(*self.PAIR).agg(
                    F.min("arrived_ts").alias("arrived_ts")
                )
            )
            unmatched_df = scratch.keep(
                lookup_join(first_seen_df, self._known, ["o_custkey"], "left_anti")
            )
            customer_arrivals_df = unmatched_df.filter("o_orderkey IS NULL").selectExpr(
                "o_custkey", "arrived_ts AS customer_arrived_ts"
            )
            self._arrivals.merge(customer_arrivals_df)

            orders_df = unmatched_df.filter("o_orderkey IS NOT NULL").withColumnRenamed(
                "arrived_ts", "order_arrived_ts"
            )
            waiting_df = lookup_join(
                orders_df, self._arrivals.read(), ["o_custkey"], "left"
            ).filter(self.IS_WAITING)
            resolved_df = lookup_join(
                self._pairs.read().drop("customer_arrived_ts"),
                customer_arrivals_df,
                ["o_custkey"],
            )
            self._pairs.merge(waiting_df.unionByName(resolved_df))

    def read(self) -> DataFrame:
        """Return the order-customer pairs that had to wait. ``wait_seconds`` is null until the customer arrives."""
        wait_seconds = seconds_between("order_arrived_ts", "customer_arrived_ts")
        return (
            self._pairs.read()
            .filter(self.IS_WAITING)
            .withColumn("wait_seconds", wait_seconds)
        )

    def _earliest(
        self, name: str, key_columns: Sequence[str], time_columns: Sequence[str]
    ) -> MergedTable:
        columns = {
            **dict.fromkeys(key_columns, "bigint"),
            **dict.fromkeys(time_columns, "timestamp"),
        }
        min_exprs = [F.min(column).alias(column) for column in time_columns]
        return MergedTable(
            self._store,
            name,
            columns,
            lambda df: df.groupBy(*key_columns).agg(*min_exprs),
        )
