SELECT r_name AS region, n_name AS customer_country, c_name AS customer_name, count(*) AS orders_cnt,
    round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM last_order o
JOIN last_customer c ON o_custkey = c_custkey
JOIN last_nation n ON c_nationkey = n_nationkey
JOIN last_region r ON n_regionkey = r_regionkey
WHERE o.extract_ts = (SELECT max(extract_ts) FROM erp_orders)
    AND c.extract_ts = (SELECT max(extract_ts) FROM erp_customer)
    AND n.extract_ts = (SELECT max(extract_ts) FROM erp_nation)
    AND r.extract_ts = (SELECT max(extract_ts) FROM erp_region)
GROUP BY ALL
