SELECT feed_name, to_timestamp(floor(epoch_us(change_ts) / 36e8) * 3600) AS window_start, count(*) AS messages,
    count(*) FILTER (deleted) AS deletes, count(*) FILTER (own_key IS NULL) AS null_keys,
    count(*) FILTER (epoch_us(arrived_ts) - epoch_us(change_ts) > 600e6) AS late_messages,
    max(epoch_us(arrived_ts) - epoch_us(change_ts)) / 1e6 AS max_lag_seconds
FROM (
    SELECT 'feed_customer' AS feed_name, msg_id, change_ts, arrived_ts, deleted, c_custkey AS own_key FROM feed_customer
    UNION SELECT 'feed_orders', msg_id, change_ts, arrived_ts, deleted, o_orderkey FROM feed_orders
)
GROUP BY feed_name, window_start
