SELECT upper(md5(cust_key::VARCHAR)) AS hk_customer, cust_key, min(seen_ts) AS load_dts,
    first(source_table ORDER BY seen_ts, source_rank) AS record_source, bool_and(source_rank IN (2, 4)) AS is_inferred
FROM (
    SELECT c_custkey AS cust_key, extract_ts AS seen_ts, 'erp_customer' AS source_table, 1 AS source_rank
        FROM erp_customer
    UNION ALL SELECT o_custkey, extract_ts, 'erp_orders', 2 FROM erp_orders
    UNION ALL SELECT c_custkey, arrived_ts, 'feed_customer', 3 FROM feed_customer
    UNION ALL SELECT o_custkey, arrived_ts, 'feed_orders', 4 FROM feed_orders
)
WHERE cust_key IS NOT NULL
GROUP BY cust_key
