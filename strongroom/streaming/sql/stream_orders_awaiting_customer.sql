SELECT o_orderkey, o_custkey, order_arrived_ts, customer_arrived_ts,
    (epoch_us(customer_arrived_ts) - epoch_us(order_arrived_ts)) / 1e6 AS wait_seconds
FROM (SELECT o_orderkey, o_custkey, min(arrived_ts) AS order_arrived_ts FROM feed_orders GROUP BY ALL)
ANTI JOIN erp_customer ON erp_customer.c_custkey = o_custkey
LEFT JOIN (SELECT c_custkey, min(arrived_ts) AS customer_arrived_ts FROM feed_customer GROUP BY ALL) arrivals
    ON arrivals.c_custkey = o_custkey
WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND (customer_arrived_ts <= order_arrived_ts) IS NOT TRUE
